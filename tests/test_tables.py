from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adledger.sources.files import Folder
from adledger.sources.latest import MergeOnReadTable
from adledger.sources.tables import SchemaMismatchError, Table, by_month
from adledger.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    list_data_files,
    day,
    create_df,
    sort_rows,
    stop,
    collect_sorted,
)

JAN = day("2026-01-05")
FEB = day("2026-02-05")
MAR = day("2026-03-05")
EXISTING_ROWS = [
    (JAN, "a", 1),
    (FEB, "a", 1),
    (FEB, None, 1),
    (FEB, "b", 1),
    (None, "c", 1),
]
KEY_COLUMNS = ["date", "id"]


@pytest.fixture
def rows(spark):
    return lambda data: create_df(spark, "date date, id string, n int", data)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), [by_month("date")])
    table.upsert(rows(EXISTING_ROWS), KEY_COLUMNS)
    return table


def test_upsert_updates_and_inserts_with_null_safe_keys(table, rows):
    table.upsert(
        rows([(FEB, None, 2), (FEB, None, 3), (MAR, "a", 2), (None, "c", 2)]),
        KEY_COLUMNS,
    )
    unchanged_rows = [(JAN, "a", 1), (FEB, "a", 1), (FEB, "b", 1)]
    upserted_rows = [(FEB, None, 2), (FEB, None, 3), (MAR, "a", 2), (None, "c", 2)]
    assert collect_sorted(table.read()) == sort_rows(unchanged_rows + upserted_rows)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    files_before = list_data_files(table.path)
    assert table.upsert(rows([(FEB, "a", 2)]), KEY_COLUMNS) == {"year_month=2026-02"}
    assert {
        file.parent.name for file in files_before ^ list_data_files(table.path)
    } == {"year_month=2026-02"}
    assert table.upsert(rows([]), KEY_COLUMNS) == set()
    assert not list(Path(table.path, "_journal").iterdir())


def test_table_is_readable_as_plain_partitioned_parquet(spark, table, rows):
    table.upsert(rows([(FEB, "a", 2)]), KEY_COLUMNS)
    assert collect_sorted(
        spark.read.parquet(table.path), "date", "id", "n"
    ) == collect_sorted(table.read())


def test_versioned_upsert_moves_key_across_partitions_and_ignores_older_versions(
    table, rows
):
    table.overwrite(rows([(JAN, "a", 5), (FEB, "b", 5)]))
    table.upsert(rows([(MAR, "a", 6), (MAR, "b", 4)]), ["id"], version=["n"])
    assert collect_sorted(table.read()) == [(FEB, "b", 5), (MAR, "a", 6)]


def test_sync_deletes_and_writes_only_changed_partitions(table, rows):
    source_rows = [*EXISTING_ROWS[1:], (MAR, "z", 1), (MAR, "z", 1)]
    assert table.sync(rows(source_rows)) == {"year_month=2026-01", "year_month=2026-03"}
    assert collect_sorted(table.read()) == sort_rows(source_rows)
    assert table.sync(rows(source_rows)) == set()


def test_append_missing_skips_existing_keys(table, rows):
    table.append_missing(rows([(FEB, None, 9), (MAR, "a", 2)]), KEY_COLUMNS)
    assert collect_sorted(table.read()) == sort_rows([*EXISTING_ROWS, (MAR, "a", 2)])


def test_append_missing_ignores_orphaned_task_output(table, rows):
    new_rows = [(MAR, "a", 2)]
    rows(new_rows).write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/year_month=2026-03"
    )
    table.append_missing(rows(new_rows), KEY_COLUMNS)
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS + new_rows)


@pytest.mark.parametrize(
    ("columns", "offending"),
    [
        (["*", "1 AS extra"], ["extra"]),
        (KEY_COLUMNS, ["n"]),
        ([*KEY_COLUMNS, "bigint(n)", "1 AS m"], ["m", "n"]),
    ],
)
def test_upsert_rejects_schema_change_and_reports_mismatched_columns(
    table, rows, columns, offending
):
    with pytest.raises(SchemaMismatchError, match=f"{offending[0]} is") as exc_info:
        table.upsert(rows([(FEB, "a", 2)]).selectExpr(*columns), KEY_COLUMNS)
    assert exc_info.value.columns == offending
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS)


def test_empty_table_preserves_schema(table, rows):
    table.overwrite(rows([]))
    with pytest.raises(SchemaMismatchError):
        table.append(rows(EXISTING_ROWS).drop("n"))
    table.upsert(rows(EXISTING_ROWS).select("n", "id", "date"), KEY_COLUMNS)
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS)


def test_crash_before_journal_commit_leaves_table_unchanged(table, rows, monkeypatch):
    monkeypatch.setattr(Folder, "publish_text", stop)
    with pytest.raises(Stop):
        table.upsert(rows([(FEB, "a", 2)]), KEY_COLUMNS)
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS)


def fail_after_moves(patch, count):
    side_effects = iter([*[Folder.move] * count, stop])
    patch.setattr(Folder, "move", lambda *args: next(side_effects)(*args))


@pytest.mark.parametrize("moves", [0, 1])
def test_crash_during_partition_swap_loses_no_rows(
    spark, table, rows, monkeypatch, moves
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        fail_after_moves(patch, moves)
        table.upsert(rows([(FEB, "a", 2)]), KEY_COLUMNS)
    expected = [(FEB, "a", 2) if row == (FEB, "a", 1) else row for row in EXISTING_ROWS]
    assert collect_sorted(table.read()) == sort_rows(expected)

    table.upsert(rows([(MAR, "a", 3)]), KEY_COLUMNS)
    recovered = collect_sorted(spark.read.parquet(table.path), "date", "id", "n")
    assert (
        recovered
        == collect_sorted(table.read())
        == sort_rows([*expected, (MAR, "a", 3)])
    )


def test_crash_during_creation_leaves_no_table_and_retry_starts_clean(
    table, rows, monkeypatch
):
    table = Table(table.spark, f"{table.path}_new", table.partition_by)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "_define", stop)
        table.overwrite(rows([(MAR, "a", 1)]))
    assert not table.exists()
    table.upsert(rows(EXISTING_ROWS), KEY_COLUMNS)
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS)


def test_failed_overwrite_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite(
            rows(EXISTING_ROWS).selectExpr(
                "date", "string(raise_error('broken')) AS other"
            )
        )
    assert collect_sorted(table.read()) == sort_rows(EXISTING_ROWS)


@pytest.mark.parametrize("moves", [2, 4, 5])
def test_overwrite_is_fully_visible_after_crash_during_swap(
    table, rows, monkeypatch, moves
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        fail_after_moves(patch, moves)
        table.overwrite(rows([(MAR, "a", 1)]).drop("n"))
    assert collect_sorted(table.read()) == [(MAR, "a")]
    table.append(rows([(JAN, "b", 1)]).drop("n"))
    assert collect_sorted(table.read()) == [(JAN, "b"), (MAR, "a")]


def test_upsert_writes_affected_partition_once(table, rows, rows_written):
    table.upsert(rows([(FEB, "a", 2)]), KEY_COLUMNS)
    assert rows_written == {"table": 3}


def test_key_scoped_sync_and_update_preserve_other_rows(table, rows):
    keys_df = rows([(FEB, "a", 0), (FEB, "b", 0), (JAN, "a", 0)]).select(KEY_COLUMNS)
    assert table.sync(rows([(JAN, "a", 1), (FEB, "b", 7)]), keys_df) == {
        "year_month=2026-02"
    }
    assert table.update(n="IF(id = 'c', 9, n)") == {"year_month=undated"}
    assert collect_sorted(table.read()) == [
        (None, "c", 9),
        (JAN, "a", 1),
        (FEB, None, 1),
        (FEB, "b", 7),
    ]


def test_update_avoids_full_shuffle_and_preserves_file_count(table, rows, shuffled):
    initial_rows = [
        *EXISTING_ROWS,
        *EXISTING_ROWS,
        *((MAR, str(n), None if n % 2 else n) for n in range(1_000)),
    ]
    table.overwrite(rows(initial_rows))
    files_before = list_data_files(table.path)
    assert shuffled(lambda: table.update(n="n + 1"))["rows"] < 100
    assert len(list_data_files(table.path)) == len(files_before)
    updated_rows = [
        (date, key, None if n is None else n + 1) for date, key, n in initial_rows
    ]
    assert collect_sorted(table.read()) == sort_rows(updated_rows)
    assert collect_sorted(table.read(["year_month=undated"])) == [(None, "c", 2)] * 2


def test_merge_on_read_appends_changes_until_compaction_threshold(
    table, rows, rows_written
):
    merge_on_read_table = MergeOnReadTable(
        table, Table(table.spark, f"{table.path}_changes"), ["id"], ["n"]
    )
    table.overwrite(rows([(JAN, str(n), 1) for n in range(100)]))
    rows_written.clear()
    for _ in range(2):
        merge_on_read_table.add(rows([(FEB, "0", 2), (FEB, "1", 0)]))
    assert rows_written == {"table_changes": 4}
    assert collect_sorted(merge_on_read_table.read().filter("id < '10'")) == [
        (JAN, "1", 1),
        (FEB, "0", 2),
    ]

    merge_on_read_table.add(rows([(MAR, str(n), 3) for n in range(70, 100)]))
    assert merge_on_read_table.changes.read().isEmpty()
    assert collect_sorted(table.read().groupBy("date").count()) == [
        (JAN, 69),
        (FEB, 1),
        (MAR, 30),
    ]


def test_register_updates_table_location_but_does_not_replace_managed_table(
    spark, tmp_path
):
    for root, columns in (("old", ["1 AS n"]), ("it's new", ["2 AS n", "3 AS m"])):
        warehouse = Warehouse(spark, str(tmp_path / root))
        warehouse.table("dim_office").overwrite(spark.range(1).selectExpr(*columns))
        assert warehouse.register("moved_") == ["moved_dw.dim_office"]
    assert collect_sorted(spark.table("moved_dw.dim_office")) == [(2, 3)]

    spark.range(1).write.saveAsTable("moved_dw.dim_campaign")
    warehouse.table("dim_campaign").overwrite(spark.range(5))
    with pytest.raises(ValueError, match="managed"):
        warehouse.register("moved_")
    assert spark.table("moved_dw.dim_campaign").count() == 1


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    unrelated_file = tmp_path / "taken" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(unrelated_file.parent)).overwrite(rows(EXISTING_ROWS))
    assert unrelated_file.read_text() == "keep"


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(FileNotFoundError, match="fct_leads"):
        warehouse.table("fct_leads").read()
