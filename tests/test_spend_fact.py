"""Tests for the spend fact table: data quality checks, office restatement and ingestion jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adledger.operators.platforms import FACEBOOK
from adledger.operators.relational import with_columns
from adledger.operators.spend import stage_ads
from adledger.plans import from_source
from adledger.plans import refresh as jobs
from adledger.plans.spend_fact import SpendFact, restate_offices
from adledger.queries import spend as queries
from adledger.sources.paging import PULL_KEY, create_replay_source
from adledger.sources.tables import Table
from tests.support import (
    Stop,
    at,
    make_archive_rows,
    day,
    create_df,
    make_insight,
    write_input_file,
    page,
    stop,
    collect_sorted,
    values,
)

AS_OF = at("2026-03-12 03:00")


def ad(date, campaign_name="FB_x_CT", campaign_id="1"):
    campaign_fields = {
        "platform": "facebook",
        "campaign_id": campaign_id,
        "campaign_name": campaign_name,
    }
    return campaign_fields | {"date": date and day(date), "ad_set_id": "81", "leads": 1}


@pytest.fixture
def fact(spark, warehouse):
    rows = [ad(None), ad("2025-10-01", "FB_x_HN"), ad("2026-03-10", campaign_id="071")]
    fact = SpendFact(warehouse)
    fact.merge_load(stage_ads(create_df(spark, "raw_ads", rows)), AS_OF)
    return fact


def test_refresh_runs_quality_checks_on_unchanged_partitions(spark, warehouse, fact):
    records_df = create_df(
        spark,
        "archive_records",
        make_archive_rows(("1", "2026-03-13", [make_insight()])),
    )
    report = jobs.refresh(records_df, warehouse, AS_OF, [FACEBOOK])
    assert report.failures == ["fct_ad_spend.not_null_date (1)"]


def test_upserts_and_reruns_check_entire_fact_table(
    spark, tmp_path, monkeypatch, caplog
):
    write_input_file(
        tmp_path, "raw_ads", [ad(None), ad("2025-10-01"), ad("2026-03-10")]
    )
    write_input_file(tmp_path, "raw_ads_next", [ad("2026-03-10")])
    queries.fact_upsert(spark, str(tmp_path))
    assert "not_null_date (1)" in caplog.text

    def merge_then_corrupt(fact, *args):
        original_merge(fact, *args)
        fact.table.update(leads="IF(year(date) = 2025, leads + 1, leads)")

    original_merge = SpendFact.merge_load
    monkeypatch.setattr(SpendFact, "merge_load", merge_then_corrupt)
    rerun_df = queries.idempotent_rerun(spark, str(tmp_path), runs=1)
    assert collect_sorted(rerun_df, "rows_added", "rows_removed") == [(1, 1)]


def make_historical_ads(count):
    return [ad("2025-10-01") | {"ad_set_id": str(i)} for i in range(count)]


def test_reruns_do_not_shuffle_unchanged_partitions(spark, tmp_path, shuffled):
    write_input_file(
        tmp_path, "raw_ads", [*make_historical_ads(1_000), ad("2026-03-10")]
    )
    write_input_file(
        tmp_path, "raw_ads_next", [ad("2026-03-10") | {"leads": 2}, ad("2026-04-01")]
    )
    rerun_df = queries.idempotent_rerun(spark, str(tmp_path))
    assert shuffled(rerun_df.collect)["rows"] < 100
    counts = collect_sorted(
        rerun_df, "run_no", "row_count", "rows_added", "rows_removed"
    )
    assert counts == [(1, 1_002, 2, 1), (2, 1_002, 0, 0), (3, 1_002, 0, 0)]


def test_reruns_compare_rows_with_null_and_duplicate_keys(spark, tmp_path):
    null_key_rows = [
        ad(None, None, None) | {"platform": platform}
        for platform in (None, "", "a/b=c %", "Zalo")
    ]
    write_input_file(
        tmp_path,
        "raw_ads",
        [*null_key_rows, ad("2026-03-10", "old"), ad("2026-03-10", "new")],
    )
    write_input_file(
        tmp_path,
        "raw_ads_next",
        [*null_key_rows, *null_key_rows, ad("2026-03-10", "new")],
    )
    rerun_df = queries.idempotent_rerun(spark, str(tmp_path), runs=2)
    counts = collect_sorted(
        rerun_df, "run_no", "row_count", "leads", "rows_added", "rows_removed"
    )
    assert counts == [(1, 5, 9, 4, 5), (2, 5, 9, 0, 0)]


@pytest.mark.parametrize(
    ("damage", "expected"), [("lost", (0, 3)), ("cut short", (0, 2))]
)
def test_reruns_detect_out_of_band_file_changes(
    spark, tmp_path, monkeypatch, damage, expected
):
    write_input_file(tmp_path, "raw_ads", [*make_historical_ads(3), ad("2026-03-10")])
    write_input_file(tmp_path, "raw_ads_next", [ad("2026-03-10")])

    # Simulate data loss by deleting or truncating a file in a historical partition.
    def corrupt_then_merge(fact, *args):
        for file in list(Path(fact.table.path).glob("year_month=2025-10/*/part-*")):
            file.with_name(f".{file.name}.crc").unlink()
            if damage == "lost":
                file.unlink()
            else:
                truncated_table = pq.ParquetFile(file).read().slice(0, 1)
                pq.write_table(
                    truncated_table, file, use_deprecated_int96_timestamps=True
                )
        original_merge(fact, *args)

    original_merge = SpendFact.merge_load
    monkeypatch.setattr(SpendFact, "merge_load", corrupt_then_merge)
    rerun_df = queries.idempotent_rerun(spark, str(tmp_path), runs=1)
    assert collect_sorted(rerun_df, "rows_added", "rows_removed") == [expected]


def test_office_change_restates_history_and_applies_to_later_loads(
    spark, warehouse, fact, rows_written
):
    before = collect_sorted(fact.read())
    report = restate_offices(warehouse, ["HN", "CT"], AS_OF)
    assert values(fact.read(), "office") == ["CT", "CT", "HN"]
    assert rows_written["fct_ad_spend"] == 2
    assert report.failures == ["fct_ad_spend.not_null_date (1)"]
    assert values(warehouse.table("dim_office").read(), "office") == [
        "CT",
        "HN",
        "UNKNOWN",
    ]

    fact.merge_load(stage_ads(create_df(spark, "raw_ads", [ad("2026-03-11")])), AS_OF)
    assert values(fact.read().filter("date = '2026-03-11'"), "office") == ["CT"]
    restate_offices(warehouse, ["HCM", "HN", "DN"], AS_OF)
    assert collect_sorted(fact.read())[:-1] == before


def test_office_restatement_aggregates_before_join(
    spark, tmp_path, configure, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_input_file(tmp_path, "raw_ads", make_historical_ads(1_000))
    restatement_df = queries.office_restatement(spark, str(tmp_path), ["CT"])
    assert shuffled(restatement_df.collect)["rows"] < 100
    assert collect_sorted(restatement_df, "previous_office", "office", "fact_rows") == [
        ("UNKNOWN", "CT", 1_000)
    ]


def test_office_restatement_counts_unnamed_renamed_and_duplicate_ads(spark, tmp_path):
    unnamed_ads = [ad(None, None, None), ad(None, None), ad(None, ""), ad(None, None)]
    renamed_ads = [
        ad("2026-03-10", "FB_x_HN"),
        ad("2026-03-10"),
        ad("2026-03-11", campaign_id="2"),
    ]
    write_input_file(
        tmp_path,
        "raw_ads",
        [*unnamed_ads, *renamed_ads, ad("2026-03-10") | {"platform": None}],
    )
    restatement_df = queries.office_restatement(spark, str(tmp_path), ["CT"])
    assert collect_sorted(restatement_df.drop("spend")) == [
        (None, "facebook", "UNKNOWN", "UNKNOWN", 3, 4),
        (day("2026-03-01"), None, "UNKNOWN", "CT", 1, 1),
        (day("2026-03-01"), "facebook", "HN", "UNKNOWN", 1, 1),
        (day("2026-03-01"), "facebook", "UNKNOWN", "CT", 2, 2),
    ]


def test_failed_restatement_leaves_fact_table_and_office_config_unchanged(
    warehouse, fact, monkeypatch
):
    before = collect_sorted(fact.read())
    with pytest.raises(ValueError, match="underscore"):
        restate_offices(warehouse, ["H_N"], AS_OF)
    monkeypatch.setattr(Table, "_write", stop)
    with pytest.raises(Stop):
        restate_offices(warehouse, ["CT"], AS_OF)
    assert (collect_sorted(fact.read()), warehouse.offices()) == (
        before,
        ("HCM", "HN", "DN"),
    )


@pytest.fixture
def responses(spark):
    response_by_account = {
        "empty": (200, page([])),
        "good": (200, page([make_insight(), make_insight(date_start="2025-01-01")])),
        "invalid": (200, page([make_insight(leads=-1, spend="1")])),
        "refused": (401, None),
        "rejected": (200, page([make_insight(clicks="901", spend="2")])),
    }
    run_at = at("2026-03-12 02:00")
    rows = [
        (i, account_id, run_at, None, run_at, *response_by_account[account_id])
        for i, account_id in enumerate(response_by_account)
    ]
    return create_df(spark, "api_responses", rows)


def assert_each_pull_is_logged_once(warehouse):
    runs_df = warehouse.table("pipeline_runs").read()
    assert collect_sorted(
        runs_df, "account_id", "status", "rows_loaded", "left(error_message, 9)"
    ) == [
        ("empty", "success", 0, None),
        ("good", "success", 2, None),
        ("invalid", "failed", 0, "1 invalid"),
        ("refused", "failed", 0, "page 1: H"),
        ("rejected", "failed", 0, "rejected:"),
    ]


def test_daily_pipeline_can_be_rerun_after_crash(
    responses, archive, warehouse, monkeypatch
):
    def run_pipeline():
        return from_source.run_daily_pipeline(
            create_replay_source(responses), responses, archive, warehouse, AS_OF
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(jobs, "record_runs", stop)
        run_pipeline()
    assert run_pipeline().unloaded == 3
    assert values(SpendFact(warehouse).read(), "string(spend)") == ["40.25"] * 2
    assert values(archive.read(), "account_id") == [
        "good",
        "good",
        "invalid",
        "rejected",
    ]
    assert_each_pull_is_logged_once(warehouse)


def test_backfill_replaces_only_keys_in_date_range(
    responses, archive, warehouse, fact, rows_written
):
    pull_keys_df = responses.selectExpr(*PULL_KEY)
    pulls_df = with_columns(
        pull_keys_df, start_date="DATE '2025-01-02'", end_date="DATE '2026-03-10'"
    )
    assert (
        from_source.backfill(
            create_replay_source(responses), pulls_df, archive, warehouse, AS_OF
        ).unloaded
        == 3
    )
    assert collect_sorted(fact.read(), "string(date)", "string(spend)") == [
        (None, "0.00"),
        ("2025-10-01", "0.00"),
        ("2026-03-10", "40.25"),
    ]
    assert rows_written["fct_ad_spend"] == 1
    assert_each_pull_is_logged_once(warehouse)
