"""Compare each built-in query with its reference SQL on realistic, edge-case and empty input."""

import json
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path
from threading import Lock

import pytest
from adledger.queries.catalog import discover_queries
from adledger.queries.definitions import SQL_FILES, get_query_sql, inline_dependencies
from tests import awkward
from tests.support import assert_results_equal, at, write_input_file, run_sql

QUERIES = discover_queries()

# Maps each query with nondeterministic columns to the SQL that covers its deterministic columns.
STATIC_SQL_BY_QUERY = {
    "failed_pulls": "incomplete_pulls",
    "page_flatten": "page_elements",
    "paged_source": "pull_elements",
    "quality_log": "data_test_verdicts",
    "raw_compact": "archived_days",
    "run_log": "logged_batches",
    "schema_drift": "field_set_versions",
}

# Exclude the data dictionary because it returns rows even when the models are empty.
QUERIES_WITHOUT_SQL = (
    QUERIES.keys()
    - SQL_FILES.keys()
    - STATIC_SQL_BY_QUERY.keys()
    - {"warehouse_catalog"}
)


@dataclass
class QueryResults:
    folder: Path
    of: dict[str, Future]


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    data_dir = data_root / "sf0.001"
    if request.param != "realistic":
        data_dir = tmp_path_factory.mktemp(request.param)
        for table, rows in awkward.tables().items():
            write_input_file(
                data_dir, table, rows if request.param == "awkward" else []
            )

    # Warehouse builds register the same catalog names, so they must run serially.
    catalog_lock = Lock()

    def run_query(name: str):
        with catalog_lock if name.startswith("warehouse_") else nullcontext():
            return QUERIES[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield QueryResults(
            data_dir, {name: pool.submit(run_query, name) for name in sorted(QUERIES)}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATIC_SQL_BY_QUERY)
def test_deterministic_columns_match_reference_sql(results, name):
    expected = run_sql(get_query_sql(STATIC_SQL_BY_QUERY[name]), results.folder)
    assert_results_equal(
        results.of[name].result().select(expected.column_names), expected
    )


def fetch_rows(sql: str, data_dir: Path) -> list[dict]:
    return run_sql(inline_dependencies(sql), data_dir).to_pylist()


def copy_with_replaced_table(
    source_dir: Path, target_dir: Path, table: str, rows: list
) -> Path:
    write_input_file(target_dir, table, rows)
    for table_path in source_dir.glob("*.parquet"):
        if table_path.stem != table:
            (target_dir / table_path.name).symlink_to(table_path)
    return target_dir


def test_crm_refresh_matches_diff_between_full_builds(results, tmp_path):
    exports = fetch_rows("FROM crm_leads", results.folder)
    earlier_exports = [
        export for export in exports if export["exported_at"] < at("2026-03-01")
    ]
    earlier_dir = copy_with_replaced_table(
        results.folder, tmp_path, "crm_leads", earlier_exports
    )
    before, after = (
        {lead["lead_id"]: lead for lead in fetch_rows("FROM fct_leads", data_dir)}
        for data_dir in (earlier_dir, results.folder)
    )
    expected = {
        lead_id: lead | {"change": "deleted"} for lead_id, lead in before.items()
    }
    for lead_id, lead in after.items():
        change_type = "unchanged" if before.get(lead_id) == lead else "updated"
        expected[lead_id] = lead | {
            "change": change_type if lead_id in before else "inserted"
        }
    changes = results.of["crm_daily_refresh"].result().sort_by("lead_id").to_pylist()
    assert changes == [expected[lead_id] for lead_id in sorted(expected)]


def test_dedup_treats_placeholder_contacts_as_null(results, tmp_path):
    leads = fetch_rows("FROM stream_crm_leads", results.folder)
    for column in ("phone", "email"):
        value_counts = Counter(lead[column] for lead in leads)
        for lead in leads:
            if value_counts[lead[column]] > 25:
                lead[column] = None
    cleaned_dir = copy_with_replaced_table(results.folder, tmp_path, "crm_leads", leads)
    expected = run_sql(get_query_sql("lead_dedup"), cleaned_dir)
    assert_results_equal(
        results.of["lead_dedup_without_placeholders"].result(), expected
    )
    assert (False in expected["is_survivor"].to_pylist()) == bool(leads)


def copy_with_archived_pulls(
    source_dir: Path, target_dir: Path, excluded_pulls=()
) -> Path:
    records = []
    for page in fetch_rows(
        "FROM pull_pages JOIN api_replies USING (response_id)", source_dir
    ):
        elements = json.loads(page["body"]).get("data")
        pull_key = (page["account_id"], page["run_at"])
        for element in (
            elements
            if isinstance(elements, list) and pull_key not in excluded_pulls
            else []
        ):
            records.append((len(records), "facebook", *pull_key, json.dumps(element)))
    return copy_with_replaced_table(source_dir, target_dir, "archive_records", records)


def test_extraction_report_matches_per_pull_validation(results, tmp_path):
    sql = """
        SELECT account_id, run_at,
               CASE WHEN failed THEN 'extract_failed' WHEN valid < found THEN 'invalid'
                    ELSE 'success' END AS status,
               coalesce(found, 0) AS rows_extracted,
               coalesce(valid, 0) AS rows_validated
        FROM (SELECT DISTINCT account_id, run_at FROM api_replies)
        LEFT JOIN (SELECT *, true AS failed FROM incomplete_pulls) USING (account_id, run_at)
        LEFT JOIN (
            SELECT account_id, extracted_at AS run_at, count(*) AS found, count(*) FILTER (
                errors IN ('', 'actions') AND extraction_leads BETWEEN 0 AND 2147483647) AS valid
            FROM archive_records
            JOIN insight_validate USING (record_id)
            LEFT JOIN leads_resolve USING (record_id)
            GROUP BY ALL
        ) USING (account_id, run_at)"""
    expected = run_sql(
        inline_dependencies(sql), copy_with_archived_pulls(results.folder, tmp_path)
    )
    assert_results_equal(
        results.of["extract_and_archive"].result().select(expected.column_names),
        expected,
    )


def test_refresh_and_backfill_load_only_successful_pulls(results, tmp_path):
    pulls = results.of["extract_and_archive"].result().to_pylist()
    failed_pulls = {
        (pull["account_id"], pull["run_at"])
        for pull in pulls
        if pull["status"] != "success"
    }
    data_dir = copy_with_archived_pulls(results.folder, tmp_path, failed_pulls)
    expected_refresh = run_sql(get_query_sql("daily_refresh"), data_dir)
    assert_results_equal(results.of["end_to_end_refresh"].result(), expected_refresh)
    backfill_sql = """
        WITH fetched AS (FROM raw_replay WHERE date BETWEEN '2026-01-01' AND '2026-03-23')
        FROM fetched UNION ALL
        FROM fct_ad_spend ANTI JOIN fetched USING (date, platform, campaign_id, ad_set_id)"""
    assert_results_equal(
        results.of["spend_backfill"].result(),
        run_sql(inline_dependencies(backfill_sql), data_dir),
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_rows_iff_input_is_nonempty(results, name):
    has_input = run_sql("FROM raw_ads LIMIT 1", results.folder).num_rows > 0
    assert (results.of[name].result().num_rows > 0) == has_input
