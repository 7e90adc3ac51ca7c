"""Test that jobs limit Arrow batch size when processing large, synthetic API pages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adledger.functions.json_source import source_elements
from adledger.plans.extraction import extract_ads
from adledger.plans.from_source import backfill, run_daily_pipeline
from adledger.plans.spend_fact import SpendFact
from adledger.sources import paging
from tests.support import at, create_df, make_insight, page, collect_sorted

RUN_AT = at("2026-03-11 02:00")
PAGE_COUNT = 60


@pytest.fixture
def responses(spark, monkeypatch):
    """Return 12 MB of pages in one partition and patch parsing to fail on batches over 5 MB."""

    @F.arrow_udf("boolean")
    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 5_000_000:
            raise MemoryError(f"{bodies.nbytes} bytes of pages at once")
        return bodies.is_valid()

    def guarded_source_elements(text, member):
        return F.when(check_batch_size(text), source_elements(text, member))

    monkeypatch.setattr(paging, "source_elements", guarded_source_elements)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    cursors = [None, *map(str, range(1, PAGE_COUNT)), None]
    rows = []
    for n in range(PAGE_COUNT):
        record = make_insight(
            ad_id=str(n), date_start="2026-03-10", spend="1", note="x" * 200_000
        )
        rows.append(
            (
                n,
                "act_1",
                RUN_AT,
                cursors[n],
                RUN_AT,
                200,
                page([record], cursors[n + 1]),
            )
        )
    return create_df(spark, "api_responses", rows).coalesce(1)


def test_extraction_limits_arrow_batch_size(responses, archive, warehouse):
    report = extract_ads(responses, archive, warehouse)
    assert collect_sorted(report, "status", "rows_validated") == [
        ("success", PAGE_COUNT)
    ]
    assert archive.read().count() == PAGE_COUNT


def test_backfill_limits_arrow_batch_size(responses, archive, warehouse):
    pulls = paging.build_daily_pulls(responses, 7)
    backfill(paging.create_replay_source(responses), pulls, archive, warehouse, RUN_AT)
    assert collect_sorted(SpendFact(warehouse).read(), "spend") == [(PAGE_COUNT,)]


def test_daily_pipeline_limits_arrow_batch_size(responses, archive, warehouse):
    run_daily_pipeline(
        paging.create_replay_source(responses), responses, archive, warehouse, RUN_AT
    )
    assert collect_sorted(SpendFact(warehouse).read(), "spend") == [(PAGE_COUNT,)]
