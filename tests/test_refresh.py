from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from adledger.operators.checks import ConditionCheck
from adledger.operators.platforms import FACEBOOK, Field
from adledger.plans import refresh as jobs
from adledger.plans.run_log import record_runs
from adledger.plans.spend_fact import SpendFact
from adledger.sources.tables import SchemaMismatchError
from tests.support import (
    MISSING,
    Stop,
    at,
    make_archive_rows,
    day,
    create_df,
    make_insight,
    stop,
    collect_sorted,
    values,
)

AS_OF = at("2026-03-12 03:00")
OTHER_PLATFORM = replace(FACEBOOK, name="tiktok")


def ad(month_day, spend, **overrides):
    return make_insight(date_start=f"2026-{month_day}", spend=spend, **overrides)


ARCHIVE_HISTORY = make_archive_rows(
    (
        "act_1",
        "2026-03-10",
        [ad("02-27", "1"), ad("03-10", "2"), ad("03-10", "4", ad_id="2")],
    ),
    # The high-water mark is now March 10, so the lookback window includes March 3 but not March 2.
    (
        "act_1",
        "2026-03-11 02:00",
        [ad("03-02", "8"), ad("03-03", "16"), ad("03-10", "32")],
    ),
    ("act_2", "2026-03-11 02:00", [ad("03-03", "64"), ad("03-03", "64")]),
    ("act_1", "2026-03-12 02:00", [ad("03-10", "500"), ad("03-30", "-1")]),
    ("act_2", "2026-03-12 02:00", [ad("03-04", "256")]),
)
EXPECTED_LOADED_ROWS = [("02-27", 1), ("03-03", 128), ("03-04", 256), ("03-10", 32)]


@pytest.fixture
def records(spark):
    return create_df(spark, "archive_records", ARCHIVE_HISTORY)


def spend(warehouse, platform="facebook"):
    fact_df = SpendFact(warehouse).read().filter(f"platform = '{platform}'")
    return collect_sorted(fact_df, "date_format(date, 'MM-dd')", "int(spend)")


def runs(warehouse):
    return collect_sorted(
        warehouse.table("pipeline_runs").read(), "platform", "status", "rows_loaded"
    )


def test_catch_up_refresh_loads_restatements_and_logs_every_batch(records, warehouse):
    assert jobs.refresh(records, warehouse, AS_OF, [FACEBOOK]).passed
    assert spend(warehouse) == EXPECTED_LOADED_ROWS
    assert [run[1:] for run in runs(warehouse)] == [
        ("failed", 0),
        *(("success", row_count) for row_count in (1, 2, 3, 3)),
    ]
    checked_tables = values(warehouse.table("data_quality_log").read(), "table_name")
    assert checked_tables == ["fct_ad_spend"] * 10 + ["stg_facebook_ads"] * 8


def test_daily_refreshes_match_catch_up_refresh(records, warehouse):
    for run_day in map(day, ["2026-03-10", "2026-03-11", "2026-03-12", "2026-03-10"]):
        jobs.refresh(records, warehouse, AS_OF, [FACEBOOK], run_day, run_day)
    assert spend(warehouse) == EXPECTED_LOADED_ROWS
    assert len(runs(warehouse)) == 5
    assert warehouse.staging("facebook").read().count() == 3


def test_rerun_after_crash_is_idempotent(records, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(jobs, "record_runs", stop)
        jobs.refresh(records, warehouse, AS_OF, [FACEBOOK])
    jobs.refresh(records, warehouse, AS_OF, [FACEBOOK])
    assert (spend(warehouse), len(runs(warehouse))) == (EXPECTED_LOADED_ROWS, 5)


def test_failing_platform_is_skipped_without_blocking_others(spark, warehouse):
    failing_platform = replace(
        FACEBOOK, name="zalo", ad_id=Field("ad_id", lambda _: "raise_error('down')")
    )
    rows = make_archive_rows(
        ("facebook", "1", "2026-03-12", [ad("03-10", "1")]),
        ("tiktok", "1", "2026-03-12", [ad("03-10", "9999")]),
        ("zalo", "1", "2026-03-12", [ad("03-10", "1")]),
    )
    records_df = create_df(spark, "archive_records", rows)
    spend_check = ConditionCheck("affordable", "spend < 1000")
    with pytest.raises(jobs.RefreshFailed, match="affordable") as exc_info:
        jobs.refresh(
            records_df,
            warehouse,
            AS_OF,
            [FACEBOOK, OTHER_PLATFORM, failing_platform],
            extra_checks=[spend_check],
        )
    assert exc_info.value.reasons.keys() == {"tiktok", "zalo"}
    assert values(SpendFact(warehouse).read(), "platform") == ["facebook"]
    assert runs(warehouse) == [
        ("facebook", "success", 1),
        ("tiktok", "failed", 0),
        ("zalo", "failed", 0),
    ]


def test_new_platform_uses_its_own_lookback_window(records, warehouse):
    radio = replace(FACEBOOK, name="radio", lookback_days=0)
    combined_df = records.union(records.replace("facebook", "radio", "platform"))
    assert jobs.refresh(combined_df, warehouse, AS_OF, [FACEBOOK, radio]).passed
    assert spend(warehouse) == EXPECTED_LOADED_ROWS
    # The first run has no cutoff. Later runs cannot restate dates before March 10.
    assert spend(warehouse, "radio") == [("02-27", 1), ("03-10", 32)]


def test_fact_schema_mismatch_fails_run_and_is_logged(spark, records, warehouse):
    schema = "date date, platform string, office string"
    warehouse.table("fct_ad_spend").overwrite(create_df(spark, schema, []))
    with pytest.raises(SchemaMismatchError):
        jobs.refresh(records, warehouse, AS_OF, [FACEBOOK])
    assert runs(warehouse) == [("facebook", "failed", 0)]


def test_staging_keeps_latest_valid_batches_and_truncates_on_empty_input(
    records, warehouse
):
    assert jobs.load_staging(records, warehouse, FACEBOOK, AS_OF) == 4
    assert values(warehouse.staging("facebook").read(), "int(spend)") == [
        8,
        16,
        32,
        256,
    ]
    assert jobs.load_staging(records.filter("false"), warehouse, FACEBOOK, AS_OF) == 0
    assert warehouse.staging("facebook").read().isEmpty()


def test_replay_loads_rejected_batch_after_field_mapping_change(spark, warehouse):
    rows = make_archive_rows(
        ("facebook", "1", "2026-03-10", [ad("01-01", "1")]),
        ("facebook", "1", "2026-03-11", [ad("03-10", MISSING, amount="2")]),
        ("tiktok", "1", "2026-03-11", [ad("03-10", "4")]),
    )
    records_df = create_df(spark, "archive_records", rows)
    rejected_df = jobs.replay(records_df, warehouse, [FACEBOOK, OTHER_PLATFORM])
    assert collect_sorted(rejected_df, "platform", "extracted_at") == [
        ("facebook", at("2026-03-11"))
    ]

    remapped_platform = replace(FACEBOOK, spend=replace(FACEBOOK.spend, path="amount"))
    jobs.replay(records_df, warehouse, [remapped_platform])
    assert (spend(warehouse), spend(warehouse, "tiktok")) == (
        [("03-10", 2)],
        [("03-10", 4)],
    )


def test_replay_of_empty_archive_raises_and_preserves_fact_table(records, warehouse):
    jobs.replay(records, warehouse, [FACEBOOK])
    with pytest.raises(ValueError, match="erase"):
        jobs.replay(records.filter("false"), warehouse, [FACEBOOK])
    assert len(spend(warehouse)) == 5


def test_partial_replay_does_not_overwrite_newer_batches(records, warehouse):
    jobs.replay(records, warehouse, [FACEBOOK], first_day=day("2026-03-11"))
    jobs.replay(records, warehouse, [FACEBOOK], last_day=day("2026-03-10"))
    assert spend(warehouse) == sorted([*EXPECTED_LOADED_ROWS, ("03-02", 8)])


def test_high_water_mark_ignores_partition_emptied_by_replay(spark, warehouse):
    rows = make_archive_rows(
        ("1", "2026-02-11", [ad("02-10", "1")]), ("1", "2026-03-11", [ad("03-10", "1")])
    )
    for archive_rows in (rows, rows[:1]):
        jobs.replay(
            create_df(spark, "archive_records", archive_rows), warehouse, [FACEBOOK]
        )
    assert values(SpendFact(warehouse).marks(), "high_water_mark") == [
        day("2026-02-10")
    ]


@pytest.mark.parametrize("status", ["done", None])
def test_run_log_rejects_unknown_status(spark, warehouse, status):
    schema = "dag_id string, platform string, started_at timestamp, status string"
    record_runs(warehouse, create_df(spark, schema, [("job", "crm", AS_OF, "skipped")]))
    with pytest.raises(PySparkException, match="Unknown run status"):
        record_runs(
            warehouse, create_df(spark, schema, [("job", "crm", AS_OF, status)])
        )
    assert runs(warehouse) == [("crm", "skipped", 0)]
