"""Test the CLI jobs end to end, as a scheduler would invoke them."""

import json

import pytest

from adledger import cli
from adledger.plans.spend_fact import SpendFact
from adledger.queries.definitions import get_query_sql
from adledger.sources import transport
from adledger.sources.database import URL_SETTING, Database
from tests.support import (
    assert_results_equal,
    at,
    make_archive_rows,
    day,
    create_df,
    make_insight,
    page,
    run_sql,
    collect_sorted,
)

AS_OF = "--as-of 2026-04-01T09:00+07:00"


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def call(spark, folder, archive, warehouse, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    paths = {"data": folder, "archive": archive.root, "warehouse": warehouse.root}

    def run(command: str, *path_options: str) -> int:
        return cli.main(
            [*command.split(), *(f"--{name}={paths[name]}" for name in path_options)]
        )

    return run


def test_existing_array_files_can_be_imported_and_replayed(call, warehouse, tmp_path):
    partition_dir = tmp_path / "raw/facebook/ads/year=2026/month=03/day=11"
    partition_dir.mkdir(parents=True)
    for time_suffix, spend in (("020000", "1.00"), ("090000", "2.00")):
        batch = json.dumps([make_insight(spend=spend)] * 2)
        (partition_dir / f"facebook_2026-03-11_{time_suffix}.json").write_text(batch)
    call(
        f"import-files --files {tmp_path}/raw --platform facebook --account act_1",
        "archive",
    )
    call("replay", "archive", "warehouse")
    fact_df = SpendFact(warehouse).read()
    assert collect_sorted(fact_df, "spend", "updated_at") == [
        (4, at("2026-03-11 09:00"))
    ]


def test_archived_crm_pulls_are_loaded_to_lead_fact_and_published(
    spark, call, archive, warehouse
):
    lead = {"lead_id": "2", "created_at": "2026-03-10T08:00:00Z"}
    rows = make_archive_rows(
        *(
            ("crm", "main", run_date, [lead])
            for run_date in ("2026-03-11", "2026-03-12")
        )
    )
    archive.append(create_df(spark, "archive_records", rows))
    call(f"load-crm --crm-archive {archive.root} {AS_OF}", "data", "warehouse")
    assert warehouse.table("crm_exports").read().count() == 2

    database = Database.of_session(spark)
    spark.conf.set(URL_SETTING, database.url)
    try:
        call("publish --tables fct_leads", "warehouse")
    finally:
        spark.conf.unset(URL_SETTING)
    published_df = database.read(spark, "fct_leads", "lead_id")
    assert collect_sorted(published_df, "lead_id", "source_type") == [(2, "organic")]


def test_typed_loads_and_lead_exports_are_merged(call, folder, warehouse):
    call("merge --as-of 2026-03-31T02:00", "data", "warehouse")
    call(f"merge --load raw_ads_next {AS_OF}", "data", "warehouse")
    assert_results_equal(
        SpendFact(warehouse).read().toArrow(),
        run_sql(get_query_sql("fact_upsert"), folder),
    )
    assert call(f"load-crm {AS_OF}", "data", "warehouse") == 0
    lead_fact = warehouse.table("fct_leads").read().toArrow()
    assert_results_equal(lead_fact, run_sql(get_query_sql("fct_leads"), folder))


def test_api_pull_is_archived_and_schema_is_recorded(
    call, archive, warehouse, monkeypatch
):
    body = page([{"ad_id": "1", "reach": "5"}])
    # Use a dummy token and stub the transport to avoid network calls.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up")
    monkeypatch.setattr(
        transport, "insights_transport", lambda *_: lambda *_: (200, body)
    )
    call(f"fetch-ads --url unused --accounts 7 act_8 {AS_OF}", "archive", "warehouse")
    assert collect_sorted(archive.read(), "account_id") == [("act_7",), ("act_8",)]
    call("drift", "archive", "warehouse")
    assert collect_sorted(warehouse.table("schema_versions").read(), "fields") == [
        ("ad_id,reach",)
    ]


@pytest.fixture
def live_source(monkeypatch):
    """Set a dummy token and stub the API to return one ad on each pull's start date, or a 401."""

    def respond(pull, cursor):
        if pull.account_id == "act_refused":
            return 401, None
        return 200, json.dumps(
            {"data": [record | {"date_start": str(pull.start_date)}]}
        )

    record = make_insight(campaign_name="FB_Summer_CT_2026Q1_Lead")
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up")
    monkeypatch.setattr(transport, "insights_transport", lambda *_: respond)


def test_failed_pull_exits_nonzero_after_loading_other_accounts(
    call, warehouse, live_source
):
    options = f"--url unused --accounts 7 refused {AS_OF}"
    assert call(f"fetch-ads {options}", "archive", "warehouse") == 1
    assert call(f"daily {options} --offices HN CT", "archive", "warehouse") == 1
    assert collect_sorted(SpendFact(warehouse).read(), "string(date)", "office") == [
        ("2026-03-25", "CT")
    ]


def test_backfill_fetches_date_range_of_each_gap(
    spark, call, warehouse, tmp_path, live_source
):
    gaps = [
        ("act_7", day(f"2025-0{month}-01"), day(f"2025-0{month}-03"))
        for month in (1, 6)
    ]
    create_df(
        spark, "account_id string, gap_start date, gap_end date", gaps
    ).write.parquet(f"{tmp_path}/gaps")
    assert (
        call(f"backfill --url unused --ranges {tmp_path}/gaps", "archive", "warehouse")
        == 0
    )
    assert collect_sorted(SpendFact(warehouse).read(), "date") == [
        (start,) for _, start, _ in gaps
    ]


def test_rejected_batch_fails_refresh(spark, call, archive, warehouse):
    rows = make_archive_rows(
        ("1", "2026-04-01", [make_insight()]),
        ("2", "2026-04-01", [make_insight(spend="-1")]),
    )
    archive.append(create_df(spark, "archive_records", rows))
    assert call(f"refresh --platforms facebook {AS_OF}", "archive", "warehouse") == 1
    assert SpendFact(warehouse).read().count() == 1
    assert (
        warehouse.table("data_quality_log").read().filter("status = 'fail'").isEmpty()
    )


def test_query_uses_as_of_timestamp(spark, call, tmp_path):
    call(
        f"run --query check_recency --as-of 2031-01-01 --output {tmp_path}/recency",
        "data",
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/recency"), "status")
        == [("fail",)] * 9
    )


def test_stream_processes_available_data_and_stops(call, folder, warehouse):
    assert call("watch --stream forms", "data", "warehouse") == 0
    counts = warehouse.table("form_leads_daily").read().toArrow()
    assert_results_equal(counts, run_sql(get_query_sql("stream_form_leads"), folder))


def test_query_result_is_written_to_output_path(spark, call, folder, tmp_path):
    assert call(f"run --query dim_office --output {tmp_path}/offices", "data") == 0
    actual = spark.read.parquet(f"{tmp_path}/offices").toArrow()
    assert_results_equal(actual, run_sql(get_query_sql("dim_office"), folder))


def test_unknown_platform_is_rejected(call, capsys):
    with pytest.raises(SystemExit):
        call("refresh --platforms radio", "archive", "warehouse")
    assert "unknown platform 'radio'" in capsys.readouterr().err
