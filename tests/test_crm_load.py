"""Tests for the incremental CRM loads. All contact details are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from adledger.operators.counselors import postings
from adledger.operators.crm_facts import lead_fact
from adledger.plans import crm_load
from adledger.plans.crm_load import load_leads, load_transfers
from tests.support import at, list_data_files, create_df, collect_sorted, values

JAN, FEB, MAR, APR = (at(f"2026-0{month}-01") for month in range(1, 5))


def make_export(export_id, lead_id, exported_at, created_at, **fields):
    ids = {"export_id": export_id, "lead_id": lead_id}
    return ids | {"exported_at": exported_at, "created_at": created_at} | fields


EXPORTS = [
    make_export(1, 1, JAN, at("2025-11-01"), phone_number="001"),
    make_export(2, 2, JAN, at("2025-12-01"), email="b@x.example"),
    make_export(3, 9, JAN, at("2025-10-01"), phone="009"),
    # Lead 3 links leads 1 and 2 until a later export changes its phone number.
    make_export(4, 3, FEB, JAN, phone="00-1", email="B@x.example"),
    make_export(5, 3, MAR, JAN, phone="003", email="b@x.example"),
]


@pytest.fixture
def load(spark, warehouse):
    def run_load(since, until, forms=create_df(spark, "platform_leads", [])):
        ads = create_df(spark, "raw_ads", [])
        assignments = postings(create_df(spark, "counselor_history", []))
        exports = create_df(spark, "crm_leads", EXPORTS)
        load_leads(exports, forms, ads, assignments, warehouse, until, since, until)
        return collect_sorted(
            warehouse.table("fct_leads").read(), "lead_id", "lead_count"
        )

    return run_load


def test_new_lead_merges_persons_and_update_splits_them(load, warehouse):
    assert load(JAN, FEB) == [(1, 1), (2, 1), (9, 1)]
    october_files = list_data_files(
        f"{warehouse.table('fct_leads').path}/utc_month=2025-10"
    )
    assert load(FEB, MAR) == [(1, 3), (9, 1)]
    assert load(MAR, APR) == [(1, 1), (2, 2), (9, 1)]

    files_before_rerun = list_data_files(warehouse.table("fct_leads").path)
    load(FEB, MAR)
    assert (
        october_files
        < files_before_rerun
        == list_data_files(warehouse.table("fct_leads").path)
    )
    assert values(warehouse.table("crm_exports").read(), "export_id") == [1, 2, 3, 4, 5]
    assert values(warehouse.table("pipeline_runs").read(), "rows_loaded") == [1, 1, 3]


def test_initial_load_includes_all_earlier_exports(load):
    assert load(FEB, MAR) == [(1, 3), (9, 1)]


def test_failed_run_is_logged_and_leaves_fact_unchanged_until_rerun(
    spark, load, warehouse
):
    before = load(JAN, FEB)
    with pytest.raises(AnalysisException):
        load(FEB, MAR, forms=spark.range(1))
    assert (
        collect_sorted(warehouse.table("fct_leads").read(), "lead_id", "lead_count")
        == before
    )
    failed_runs = warehouse.table("pipeline_runs").read().filter("status = 'failed'")
    assert "campaign_id" in values(failed_runs, "error_message")[0]
    assert load(FEB, MAR) == [(1, 3), (9, 1)]


def test_incremental_load_attributes_only_affected_persons(
    spark, warehouse, monkeypatch, rows_written
):
    exports = [
        make_export(n, n, JAN, at("2025-10-01"), counselor_id=7) for n in range(10, 60)
    ]
    exports += [
        make_export(1, 1, JAN, JAN, fb_lead_id="late"),
        make_export(2, 2, JAN, JAN, landing_url="https://x.example/?utm_campaign=New"),
        make_export(3, 3, JAN, JAN, counselor_id=7),
        make_export(4, 4, FEB, JAN),
    ]

    def run_load(since, until, forms, ads, changes):
        tables = {"crm_leads": exports, "platform_leads": forms, "raw_ads": ads}
        assignments = postings(create_df(spark, "counselor_history", changes))
        inputs = (create_df(spark, *table) for table in tables.items())
        load_leads(*inputs, assignments, warehouse, until, since, until)

    def spy_lead_fact(survivors, *args):
        attributed_ids.extend(values(survivors, "lead_id"))
        return lead_fact(survivors, *args)

    attributed_ids = []
    hire_row = (1, 7, "HN", at("2025-01-01"), JAN)
    run_load(JAN, FEB, [], [], [hire_row])
    rows_written.clear()
    monkeypatch.setattr(crm_load, "lead_fact", spy_lead_fact)
    transfer_row = (2, 7, "DN", at("2025-12-01"), FEB)
    run_load(
        FEB,
        MAR,
        [("late", "zalo", "1", "1", JAN)],
        [("google", "2", "New")],
        [hire_row, transfer_row],
    )

    assert attributed_ids == [1, 2, 3, 4]
    fact = warehouse.table("fct_leads").read().filter("lead_id <= 10")
    assert collect_sorted(fact, "lead_id", "source_type", "office") == [
        (1, "form", "UNKNOWN"),
        (2, "website", "UNKNOWN"),
        (3, "organic", "DN"),
        (4, "organic", "UNKNOWN"),
        (10, "organic", "HN"),
    ]
    assert (rows_written["fct_leads"], rows_written["crm_lead_persons"]) == (4, 0)


def test_backdated_transfers_split_and_remove_scd2_versions(spark, warehouse):
    changes = [
        (1, 7, "HN", at("2024-01-01"), JAN),
        (2, 7, "HN", at("2025-06-01"), JAN),
        (3, 7, "DN", at("2026-01-01"), JAN),
        (4, 8, "DN", at("2024-01-01"), JAN),
        (5, 7, "HCM", at("2025-01-01"), FEB),
        (6, 7, "HN", at("2026-01-01"), FEB),
    ]
    history = create_df(spark, "counselor_history", changes)
    for since, until in ((None, FEB), (FEB, None), (FEB, None)):
        load_transfers(history, warehouse, since, until)
    assert collect_sorted(warehouse.table("dim_counselor_scd2").read()) == [
        (7, at("2024-01-01"), at("2025-01-01"), "HN", False),
        (7, at("2025-01-01"), at("2025-06-01"), "HCM", False),
        (7, at("2025-06-01"), None, "HN", True),
        (8, at("2024-01-01"), None, "DN", True),
    ]
