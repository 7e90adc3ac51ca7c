"""Fetch paginated responses from a live API on the executors.

A transport is any picklable callable that takes a pull and a cursor and returns an HTTP status and
body. This module only logs the raw responses. :mod:`adledger.sources.paging` interprets them, the
same way it does recorded responses.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adledger.operators.platforms import FACEBOOK
from adledger.session import materialize
from adledger.sources.inputs import SCHEMAS
from adledger.sources.paging import INSIGHTS_API, PULL_KEY, ApiConfig

# Status code to log when the server is unreachable.
UNREACHABLE_STATUS = 503

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Pull:
    """An extraction run for one account over an inclusive date range."""

    account_id: str
    run_at: datetime
    start_date: date
    end_date: date


Transport = Callable[[Pull, str | None], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """A transport that requests a pull's date range from ``url``, substituting ``{account}``."""

    url: str
    parameters: Mapping[str, str | int] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    open_url: Callable = urlopen

    def __call__(self, pull: Pull, cursor: str | None) -> tuple[int, str]:
        time_range = {"since": str(pull.start_date), "until": str(pull.end_date)}
        query = {**self.parameters, "time_range": json.dumps(time_range)}
        if cursor:
            query["after"] = cursor
        url = f"{self.url.format(account=quote(pull.account_id, safe=''))}?{urlencode(query)}"
        request = Request(url, headers=dict(self.headers))
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")
        except (OSError, HTTPException) as connection_error:
            return UNREACHABLE_STATUS, str(connection_error)


def insights_transport(url: str, token: str) -> HttpTransport:
    """Build a Facebook Insights transport that requests the declared fields per ad and day."""
    # Request one record per ad and day, using the maximum page size.
    parameters = {"level": "ad", "time_increment": 1, "limit": 500}
    parameters["fields"] = ",".join(
        field_spec.path for field_spec in FACEBOOK.fields.values()
    )
    return HttpTransport(url, parameters, {"Authorization": f"Bearer {token}"})


def _get_nested_value(document: object, *path: str) -> object:
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document


def _next_cursor(page: object, onward: tuple[str, ...]) -> str | None:
    values = [_get_nested_value(page, *path.split(".")) for path in onward]
    return (
        values[0] if all(isinstance(value, str) and value for value in values) else None
    )


def fetch_responses(
    pulls: DataFrame,
    transport: Transport,
    api: ApiConfig = INSIGHTS_API,
    first_wait_seconds: float = 60,
    connections: int | None = None,
) -> DataFrame:
    """Execute ``pulls`` (rows with the fields of :class:`Pull`) and return the response log.

    Pulls run in parallel across at most ``connections`` tasks, each holding one page at a time.
    Retries use exponential backoff. The log is materialized, so later actions never call the API.
    """
    (max_attempts, retry_statuses, retry_codes), onward = (
        astuple(api.retries),
        api.onward,
    )
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_pages(pull: Pull) -> Iterator[dict]:
        cursor, seen_cursors, attempt = None, {None}, 1
        while True:
            status, body = transport(pull, cursor)
            now = datetime.now(UTC)
            yield {
                "after_cursor": cursor,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            try:
                document = json.loads(body or "")
            except ValueError:
                document = None
            if status == 200:
                cursor = _next_cursor(document, onward)
                attempt = 1
                if cursor in seen_cursors:
                    return
                seen_cursors.add(cursor)
                continue
            is_retryable = (
                status in retry_statuses
                or _get_nested_value(document, "error", "code") in retry_codes
            )
            if not is_retryable or attempt == max_attempts:
                return
            time.sleep(first_wait_seconds * 2 ** (attempt - 1))
            attempt += 1

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pulls = (pull for batch in batches for pull in batch.to_pylist())
        log_entries = (
            pull | response
            for pull in partition_pulls
            for response in fetch_pages(Pull(**pull))
        )
        for response_id, entry in enumerate(
            log_entries, TaskContext.get().partitionId() << 40
        ):
            yield pa.RecordBatch.from_pylist(
                [entry | {"response_id": response_id}], arrow_schema
            )

    num_partitions = connections or pulls.sparkSession.sparkContext.defaultParallelism
    distinct_pulls_df = (
        pulls.selectExpr(*PULL_KEY, "start_date", "end_date")
        .distinct()
        .repartition(num_partitions, *PULL_KEY)
    )
    return materialize(distinct_pulls_df.mapInArrow(fetch_partition, schema))
