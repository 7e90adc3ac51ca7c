"""Test the raw archive and JSON array files. The malformed payloads are synthetic."""

import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from adledger.functions.json_source import stream_array_elements
from adledger.plans.schema_versions import record_schema_versions
from adledger.sources.archive import CorruptCopyError
from adledger.sources.array_files import (
    read_array_file_records,
    read_array_files,
    write_array_files,
)
from tests.support import (
    Stop,
    at,
    make_archive_rows,
    list_data_files,
    day,
    create_df,
    make_insight,
    stop,
    collect_sorted,
    values,
)

OLD_BATCH = (
    "act_1",
    "2026-03-01 23:59:59",
    [make_insight(), make_insight(), None, "", '{"cut', " é\n"],
)
OTHER_ACCOUNT_BATCH = ("act_2", "2026-03-01 23:59:59", [make_insight()])
NEW_BATCH = ("a/b", "act_1", "2026-03-02", [make_insight(reach="1")])
TODAY = day("2026-04-01")


@pytest.fixture
def records(spark):
    return create_df(
        spark,
        "archive_records",
        make_archive_rows(OLD_BATCH, OTHER_ACCOUNT_BATCH, NEW_BATCH),
    )


def test_append_round_trips_records_and_is_idempotent(archive, records):
    archive.append(records.filter("account_id = 'act_1'"))
    initial_files = list_data_files(archive.root)
    assert [part.day for part in archive.append(records)] == [
        ("facebook", day("2026-03-01"))
    ]
    assert archive.append(records) == []
    assert collect_sorted(archive.read()) == collect_sorted(records)
    assert initial_files < list_data_files(archive.root)


def test_date_range_read_prunes_partitions(archive, records):
    archive.append(records)
    [file] = archive.read(last_day=day("2026-03-01")).inputFiles()
    assert "/feed=facebook/year=2026/month=03/day=01/" in file


def test_skips_commits_for_other_days_and_files_for_other_platforms(archive, records):
    archive.append(records.filter("platform = 'facebook'"))
    Path(archive.root, "commits/2026-03-01/damaged.json").write_text("{")
    assert len(archive.append(records.filter("platform = 'a/b'"))) == 1
    assert archive.read(day("2026-03-02"), platforms=["a/b"]).count() == 1
    assert archive.read(day("2026-03-02"), platforms=["facebook"]).inputFiles() == []


def test_uncommitted_write_is_not_visible_and_retry_succeeds(
    archive, records, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(archive, "_commit", stop)
        archive.append(records.filter("record_id < 3"))
    assert list_data_files(archive.root) and archive.read().isEmpty()
    archive.append(records)
    assert collect_sorted(archive.read()) == collect_sorted(records)


def test_compaction_compresses_old_partitions_without_data_loss(archive, records):
    archive.append(records)
    initial_files = list_data_files(archive.root)
    [compacted_part] = archive.compact(TODAY)
    [compacted_file] = list_data_files(archive.root) - initial_files
    assert pq.read_metadata(compacted_file).row_group(0).column(4).compression == "ZSTD"
    assert compacted_part.run_date == day("2026-03-01")
    assert archive.compact(TODAY) == []

    [unused_dir] = archive.unused_folders()
    for original_file in list_data_files(unused_dir):
        original_file.unlink()
    assert archive.append(records) == []
    assert collect_sorted(archive.read()) == collect_sorted(records)


def test_partition_is_recompacted_after_late_arriving_batch(archive, records):
    archive.append(records.filter("account_id = 'act_1'"))
    archive.compact(TODAY)
    archive.append(records)
    assert values(archive.inventory(), "compacted") == [False, False]
    archive.compact(TODAY)
    assert values(archive.inventory(), "compacted") == [False, True]
    assert collect_sorted(archive.read()) == collect_sorted(records)


def test_compaction_rejects_corrupt_copy(archive, records, monkeypatch):
    archive.append(records)
    original_write = archive._write
    monkeypatch.setattr(
        archive, "_write", lambda rows, codec: original_write(rows.fillna(""), codec)
    )
    with pytest.raises(CorruptCopyError):
        archive.compact(TODAY)
    assert collect_sorted(archive.read()) == collect_sorted(records)


def test_schema_versions_are_recorded_incrementally(spark, warehouse):
    daily_payloads = [{"a": 1}, {"a": None}, {"a": 1, "b": 2}, {}, {"a": 1}]
    rows = make_archive_rows(
        *(
            ("act_1", f"2026-03-0{n + 1}", [payload])
            for n, payload in enumerate(daily_payloads)
        )
    )
    for batch in (rows[:2], rows[1:3], rows, rows):
        record_schema_versions(create_df(spark, "archive_records", batch), warehouse)
    versions_df = warehouse.table("schema_versions").read()
    assert collect_sorted(versions_df, "version", "fields", "added", "removed") == [
        (1, "a", "a", ""),
        (2, "a,b", "b", ""),
        (3, "", "", "a,b"),
        (4, "a", "a", ""),
    ]
    assert len(set(values(versions_df, "schema_hash"))) == 3


def test_writes_one_valid_array_file_per_batch(spark, tmp_path):
    malformed_batch = ("act_3", "2026-03-01", [None, "[]"])
    write_array_files(
        create_df(
            spark, "archive_records", make_archive_rows(OLD_BATCH, malformed_batch)
        ),
        str(tmp_path / "out"),
    )
    files = tmp_path.glob(
        "out/raw/facebook/ads/year=2026/month=03/day=01/facebook_*.json"
    )
    arrays = [json.loads(file.read_text()) for file in files]
    assert sorted(arrays, key=len) == [[], [make_insight(), make_insight()]]


def test_element_positions_are_preserved_across_file_splits(spark, tmp_path, configure):
    batch = (
        "Z/é 1",
        "2026-03-01 02:00:00.5",
        [make_insight(ad_id=str(n)) for n in range(1, 401)],
    )
    write_array_files(
        create_df(spark, "archive_records", make_archive_rows(batch)),
        str(tmp_path / "out"),
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    elements_df = read_array_files(spark, str(tmp_path / "out"))
    actual = collect_sorted(
        elements_df, "account_id", "extracted_at", "position", "element:ad_id::int"
    )
    assert actual == [(batch[0], at(batch[1]), n, n) for n in range(1, 401)]


@pytest.mark.parametrize("indent", [None, 2])
def test_reads_files_from_single_node_extractor(spark, tmp_path, indent):
    text = json.dumps([{"name": "é"}, [1], None], indent=indent)
    Path(tmp_path, "facebook_2026-03-08_023005.json").write_text(text)
    elements_df = read_array_files(spark, str(tmp_path), "act_1")
    assert collect_sorted(
        elements_df, "account_id", "extracted_at", "position", "to_json(element)"
    ) == [
        ("act_1", at("2026-03-08 02:30:05"), position, element)
        for position, element in enumerate(['{"name":"é"}', "[1]", "null"], 1)
    ]


def test_import_preserves_raw_json_text(spark, tmp_path):
    elements = ['{"b": 12.50, "a": 1e400, "a": "\\u00e9"}', "1" * 43]
    Path(tmp_path, "facebook_2026-03-08_023005.json").write_text(
        f"[{' , '.join(elements)}]"
    )
    records_df = read_array_file_records(spark, str(tmp_path), "facebook", "act_1")
    assert collect_sorted(records_df, "record_id", "payload") == list(
        enumerate(elements, 1)
    )


@pytest.mark.parametrize(
    "text", ['[{"a": 1}, {"a"', '[\n{"a": 1},\n{"a": 2},\n', "[\n"]
)
@pytest.mark.parametrize(
    "name", ["cut.json", "facebook_2026-03-08_023005_000000_31.json"]
)
def test_truncated_array_raises(spark, tmp_path, name, text):
    Path(tmp_path, name).write_text(text)
    with pytest.raises(PySparkException, match="Not a JSON array"):
        read_array_files(spark, str(tmp_path))


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_streaming_parser_is_independent_of_chunk_boundaries(chunk):
    def parse_elements(text):
        return list(stream_array_elements(io.StringIO(text), chunk))

    assert parse_elements(' [ 12.5e3 ,"],"\n, {"a": [1, 2]}]\n') == [
        "12.5e3",
        '"],"',
        '{"a": [1, 2]}',
    ]
    assert parse_elements("[ \n ]") == []
    for malformed in ("", "{}", "[1,]", "[1 2]", "[,1]", "[NaN]", "[1]]", "[1"):
        with pytest.raises(ValueError):
            parse_elements(malformed)
