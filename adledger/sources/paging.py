"""Read a paginated, rate-limited API from its response log.

A pull is one run for one account. It starts with the request that has no cursor and follows each
page's cursor. The log is either replayed from a recording or fetched live by
:mod:`adledger.sources.transport`; it uses the ``api_responses`` schema.

Cursors are traversed using small response summaries. Bodies are parsed in place to avoid a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions import json_values
from adledger.functions.identifiers import add_account_prefix
from adledger.functions.json_source import source_elements
from adledger.functions.sql import literal, is_in
from adledger.functions.times import utc_date
from adledger.operators.chains import traverse_chains
from adledger.operators.json_objects import field_at, parse_fields, parse_object
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    top_n_per_key,
    aggregate_by,
    union_all,
    semi_join,
)
from adledger.session import materialize, limit_arrow_batch_size

PULL_KEY = ("account_id", "run_at")

# Takes pulls, each with a ``start_date`` and an ``end_date``, and returns their response log.
Source = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum attempts per request, and the retryable HTTP statuses and error codes."""

    attempts: int
    statuses: tuple[int, ...]
    error_codes: tuple[int, ...] = ()


@dataclass(frozen=True)
class ApiConfig:
    """An API's page structure and retry policy."""

    retries: RetryPolicy
    # The JSON field that holds a page's array of records.
    records: str
    # The path of the next cursor, then of other fields that must be non-empty strings to continue.
    onward: tuple[str, ...]
    # Whether a cursor that is neither a string nor null fails the pull instead of ending it.
    strict_cursor: bool = False


# The insights API signals rate limiting with one HTTP status and three error codes.
INSIGHTS_API = ApiConfig(
    RetryPolicy(attempts=4, statuses=(429,), error_codes=(17, 32, 613)),
    records="data",
    onward=("paging.cursors.after", "paging.next"),
)

# CRM requests are retried on transient server errors as well as on throttling.
CRM_API = ApiConfig(
    RetryPolicy(attempts=3, statuses=(429, 500, 502, 503, 504)),
    records="leads",
    onward=("next_cursor",),
    strict_cursor=True,
)


@dataclass(frozen=True)
class PullResults:
    """The pull outcomes and pages resolved from a response log.

    ``outcomes`` has one row per pull, with a ``failure`` that is null if the pull is complete.
    ``pages`` has the ``page_no`` and ``body`` of each page in the completed pulls.
    """

    outcomes: DataFrame
    pages: DataFrame
    api: ApiConfig

    @property
    def records(self) -> DataFrame:
        """One row per parsed ``element`` in ``pages``, with its ``position``."""
        elements = flatten_pages(self.pages, self.api)
        return elements.selectExpr(*PULL_KEY, "page_no", "position", "element")

    @property
    def payloads(self) -> DataFrame:
        """One row per element in ``pages``, with its raw JSON ``payload`` exactly as received."""
        # The Python worker holds several copies of each batch in memory while splitting pages.
        limit_arrow_batch_size(self.pages.sparkSession)
        exploded = F.posexplode(source_elements("body", self.api.records)).alias(
            "position", "payload"
        )
        elements = self.pages.select(*PULL_KEY, "page_no", exploded)
        return with_columns(elements, position="position + 1")


def build_daily_pulls(runs: DataFrame, lookback_days: int) -> DataFrame:
    """Build one pull per ``account_id`` and ``run_at``, covering the run date and lookback window."""
    run_date = utc_date("run_at")
    date_range = (
        f"date_sub({run_date}, {lookback_days}) AS start_date",
        f"{run_date} AS end_date",
    )
    return runs.selectExpr(*PULL_KEY, *date_range).distinct()


def build_range_pulls(ranges: DataFrame, as_of: datetime) -> DataFrame:
    """Build one pull per ``account_id``, ``start_date`` and ``end_date``.

    ``run_at`` is part of the pull key, so an account's pulls start a second apart, from ``as_of`` on.
    """
    row_number = (
        "row_number() OVER (PARTITION BY account_id ORDER BY start_date, end_date)"
    )
    distinct_ranges = ranges.selectExpr(
        "account_id", "start_date", "end_date"
    ).distinct()
    return with_columns(
        distinct_ranges,
        run_at=f"{literal(as_of)} + ({row_number} - 1) * INTERVAL 1 SECOND",
    )


def create_replay_source(responses: DataFrame) -> Source:
    """Create a source that replays each pull's recorded responses, ignoring its date range."""
    return lambda pulls: semi_join(
        responses, broadcast_if_small(pulls.selectExpr(*PULL_KEY)), PULL_KEY
    )


def normalize_account_ids(responses: DataFrame) -> DataFrame:
    """Normalize ad account IDs to their prefixed form."""
    return with_columns(responses, account_id=add_account_prefix("account_id"))


def classify_responses(
    responses: DataFrame, api: ApiConfig = INSIGHTS_API
) -> DataFrame:
    """Replace each body with a ``reply`` type (``page``, ``retry`` or ``fatal``) and ``next_cursor``.

    With ``strict_cursor``, a page with an invalid cursor is classified as ``dead end``.
    """
    cursor, *other_fields = (field_at(path) for path in api.onward)
    has_next_page = " AND ".join(
        f"{json_values.text(value)} != ''" for value in (cursor, *other_fields)
    )
    is_valid_cursor = f"{json_values.is_missing_or_null(cursor)} OR {json_values.text(cursor)} IS NOT NULL"
    page_type = (
        f"IF({is_valid_cursor}, 'page', 'dead end')" if api.strict_cursor else "'page'"
    )
    error_code = field_at("error.code")
    is_rate_limited = is_in(
        f"try_cast({error_code} AS double)", api.retries.error_codes
    )
    return with_columns(
        parse_fields(responses, "body", [*api.onward, "error"]),
        reply=f"""CASE WHEN http_status = 200 THEN IF(fields IS NULL, 'fatal', {page_type})
                       WHEN {is_in("http_status", api.retries.statuses)} THEN 'retry'
                       WHEN {json_values.is_number(error_code)} AND {is_rate_limited} THEN 'retry'
                       ELSE 'fatal' END""",
        next_cursor=f"IF(http_status = 200 AND {has_next_page}, {json_values.text(cursor)}, NULL)",
    ).drop("body", "fields")


def flatten_pages(responses: DataFrame, api: ApiConfig = INSIGHTS_API) -> DataFrame:
    """Explode each successful page into one row per ``element``, with its 1-based ``position``."""
    successful = responses.filter("http_status = 200")
    elements = parse_object(
        successful, "body", f"{api.records}: array<variant>", "page"
    ).selectExpr(
        "* EXCEPT (body, page)",
        f"posexplode(page.{api.records}) AS (position, element)",
    )
    return with_columns(elements, position="position + 1")


def _resolve_requests(responses: DataFrame, api: ApiConfig) -> DataFrame:
    """Return one edge per cursor sent: its first non-retry response within the attempt limit, if any."""
    request_key = [*PULL_KEY, "after_cursor"]
    classified = classify_responses(responses, api)
    attempts = top_n_per_key(
        classified, request_key, "response_id", api.retries.attempts, "attempt"
    )
    first_non_retry = "min(IF(reply = 'retry', NULL, struct(response_id, reply, http_status, next_cursor)))"
    return aggregate_by(attempts, request_key, answer=first_non_retry).selectExpr(
        *PULL_KEY,
        "after_cursor AS node",
        "answer.next_cursor AS next_node",
        "answer.response_id",
        """CASE WHEN answer IS NULL THEN 'ran out of attempts'
                WHEN answer.reply = 'page' THEN NULL
                WHEN answer.reply = 'dead end' THEN 'its cursor is not text'
                WHEN answer.http_status = 200 THEN 'body is not a JSON object'
                ELSE concat('HTTP status ', answer.http_status) END AS fault""",
    )


def follow_cursors(responses: DataFrame, api: ApiConfig = INSIGHTS_API) -> PullResults:
    """Resolve every pull in a response log, ignoring responses unreachable from the first page."""
    requests = materialize(_resolve_requests(responses, api))
    reachable = materialize(traverse_chains(requests, PULL_KEY))

    # If the last page reached still has a next cursor, that cursor is repeated or has no response.
    step_outcomes = reachable.selectExpr(
        *PULL_KEY,
        "step",
        """CASE WHEN fault IS NOT NULL THEN concat('page ', step, ': ', fault)
                WHEN next_node IS NOT NULL
                THEN concat('page ', step, ': its cursor was used before or got no response')
           END AS failure""",
    )
    default_outcomes = requests.selectExpr(
        *PULL_KEY, "0 AS step", "'page 1: no response' AS failure"
    )
    outcomes = aggregate_by(
        union_all([step_outcomes, default_outcomes]),
        PULL_KEY,
        failure="max_by(failure, step)",
    )

    completed_pulls = reachable.filter(
        "fault IS NULL AND next_node IS NULL"
    ).selectExpr(*PULL_KEY)
    pages = reachable.join(completed_pulls, list(PULL_KEY)).selectExpr(
        "response_id", "step AS page_no"
    )
    return PullResults(
        outcomes, responses.join(broadcast_if_small(pages), "response_id"), api
    )
