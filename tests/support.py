"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adledger.sources.inputs import SCHEMAS

MISSING = object()


class Stop(Exception):
    """Raised to simulate the process being killed at a given step."""


def stop(*_, **__):
    raise Stop


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame given a DDL schema or input table name. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_input_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _to_sorted_tuples(df.selectExpr(*columns or ["*"]).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def evaluate_expr(
    spark: SparkSession, expr: str, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate a SQL expression for each row, preserving input order."""
    indexed_df = create_df(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return [value for _, value in collect_sorted(indexed_df.repartition(2), "n", expr)]


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in data_dir.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def assert_results_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_data_files(root: str) -> set[Path]:
    """Return the Parquet files under ``root``, excluding retired files."""
    return {
        file for file in Path(root).rglob("*.parquet") if "_retired" not in file.parts
    }


def make_insight(**overrides: object) -> dict:
    """Build a valid synthetic Facebook record and apply overrides. MISSING omits a field."""
    record = {
        "campaign_id": "071",
        "campaign_name": "FB_Summer_HN_2026Q1_Lead",
        "adset_id": "81",
        "adset_name": "parents",
        "ad_id": "91",
        "ad_name": "banner",
        "date_start": "2026-03-10",
        "spend": "40.25",
        "impressions": "900",
        "clicks": "18",
    } | overrides
    return {name: value for name, value in record.items() if value is not MISSING}


def make_archive_rows(*batches: tuple) -> list[dict]:
    """Build archive rows from ``([platform,] account_id, extracted_at, records)`` batches."""
    rows = []
    for *platform, account_id, extracted_at, records in batches:
        for record in records:
            rows.append(
                {
                    "record_id": len(rows),
                    "platform": platform[0] if platform else "facebook",
                    "account_id": account_id,
                    "extracted_at": at(extracted_at),
                    "payload": (
                        json.dumps(record) if isinstance(record, dict) else record
                    ),
                }
            )
    return rows


def page(records: object, cursor: str | None = None) -> str:
    """Build an ads API response body that links to a next page if ``cursor`` is given."""
    paging = (
        {"cursors": {"after": cursor}, "next": "https://ads.example/next"}
        if cursor
        else {}
    )
    return json.dumps({"data": records, "paging": paging})


def make_lead_page(leads: object, cursor: object = None) -> str:
    """Build a CRM API response body with an optional next-page cursor."""
    return json.dumps({"leads": leads, "next_cursor": cursor})
