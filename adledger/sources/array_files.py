"""Read and write archives stored as JSON array files, one file per batch.

Single-node extractors produce this format. The reader backfills their history into the warehouse,
and the writer exports batches for tools that expect it. Each file is stored in its run date's folder
and named ``<platform>_<date>_<HHMMSS>.json``. When several accounts share the folders, the suffix
``_<microseconds>_<account in hex>`` is added before the extension.
"""

import io
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from adledger.functions.identifiers import archive_key, safe_partition_value
from adledger.functions.json_source import stream_array_elements
from adledger.functions.sql import literal
from adledger.operators.json_objects import parse_fields
from adledger.operators.relational import broadcast_if_small, lookup_join, aggregate_by
from adledger.session import materialize
from adledger.sources.files import Folder, create_reader

_FILENAME_LINEAGE_PATTERN = literal(
    r"(\d{4}-\d\d-\d\d_\d{6})(?:_(\d{6})_([0-9A-F]*))?\.json[^/]*$"
)

# Glob and regex matching the names of files that have one element per line.
_LINE_DELIMITED_GLOB = f"*_{'[0-9]' * 6}_{'[0-9]' * 6}_*.json"
_LINE_DELIMITED_PATTERN = literal(r"_\d{6}_\d{6}_.*\.json$")

_ELEMENTS_PER_BATCH = 2048

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_array_files(records: DataFrame, root: str) -> int:
    """Write each batch as an array of JSON objects in ``record_id`` order; return the file count.

    Spark's built-in writers cannot set file names, so tasks write directly to any file system that
    Arrow supports. Each batch is streamed one element per line and never fully held in memory.
    """
    suffix = """format_string('_%06d_%s.json',
                              pmod(unix_micros(extracted_at), 1000000), hex(account_id))"""
    path_expr = f"replace({archive_key(safe_partition_value('platform'), 'extracted_at')}, '.json', {suffix})"
    # In valid JSON a raw line break can only be whitespace, so it is safe to replace.
    line_expr = (
        r"IF(fields IS NULL, NULL, replace(replace(payload, '\r', ' '), '\n', ' '))"
    )
    lines = parse_fields(records, "payload", ["any"]).selectExpr(
        f"{path_expr} AS file", "record_id", f"binary({line_expr}) AS line"
    )
    folder = Folder(records.sparkSession, root)
    folder.create()
    write_partition = partial(_write_files, folder.uri())
    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "record_id")
    return sorted_lines.mapInArrow(write_partition, "file string").count()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(root_uri)
    for file, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        _write_array(fs, f"{root}/{file}", (chunk for _, chunk in chunks if len(chunk)))
        yield pa.record_batch({"file": [file]})


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    # Within each Arrow batch, concatenate the lines of each file into one chunk.
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        run_ends = runs.run_ends.to_pylist()
        for file, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            lines = batch["line"][start:end].drop_null()
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines), b",\n"
            )
            yield file, joined[0].as_buffer()


def _write_array(fs: FileSystem, path: str, chunks: Iterable[pa.Buffer]) -> None:
    # Write to a hidden temp file and then rename it, so a failed task leaves no partial output.
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, buffer_size=1 << 16) as file:
        file.write(b"[")
        for index, chunk in enumerate(chunks):
            file.write(b",\n" if index else b"\n")
            file.write(chunk)
        file.write(b"\n]\n")
    fs.move(temp_path, path)


def read_array_files(
    spark: SparkSession, root: str, account_id: str | None = None
) -> DataFrame:
    """Read one row per array element: ``account_id``, ``extracted_at``, ``position``, ``element``.

    ``payload`` holds the element's raw JSON. ``account_id`` is the fallback for file names that do
    not include one. Files from :func:`write_array_files` are read in splits, regardless of size.
    Any other file, single-line or pretty-printed, is streamed by one task. A corrupt or truncated
    file raises an error instead of silently dropping records.
    """
    timestamp_str, micros, account_hex = (
        f"regexp_extract(file, {_FILENAME_LINEAGE_PATTERN}, {n})" for n in (1, 2, 3)
    )
    base_timestamp = f"try_to_timestamp({timestamp_str} || 'Z', 'yyyy-MM-dd_HHmmssX')"
    default_account = "NULL" if account_id is None else literal(account_id)
    elements = _read_in_splits(spark, root).unionByName(_read_as_streams(spark, root))
    return elements.selectExpr(
        f"IF({micros} = '', {default_account}, string(unhex({account_hex}))) AS account_id",
        f"timestamp_micros(unix_micros({base_timestamp}) + int('0' || {micros})) AS extracted_at",
        "int(position) AS position",
        "parse_json(payload) AS element",
        "payload",
    )


def _read_in_splits(spark: SparkSession, root: str) -> DataFrame:
    lines = create_reader(spark).text(
        root, pathGlobFilter=_LINE_DELIMITED_GLOB, recursiveFileLookup=True
    )
    lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        r"btrim(value, ', \t\r\n') AS line",
    )
    error_expr = "raise_error(concat('Not a JSON array: ', file))"
    # Generated IDs are consecutive within a split. Materialize them to keep them stable.
    numbered_lines = materialize(
        parse_fields(lines, "line", ["any"]).selectExpr(
            "file",
            "split",
            f"IF(fields IS NOT NULL OR line IN ('[', ']'), line, {error_expr}) AS line",
            "monotonically_increasing_id() AS serial",
        )
    )
    split_stats = aggregate_by(
        numbered_lines,
        ["file", "split"],
        first="min(serial)",
        size="count(*)",
        brackets="count_if(line IN ('[', ']'))",
    )
    offset_expr = "sum(size) OVER (PARTITION BY file ORDER BY split) - size - first"
    is_complete = "sum(brackets) OVER (PARTITION BY file) = 2"
    offsets = split_stats.selectExpr(
        "file", "split", f"IF({is_complete}, {offset_expr}, {error_expr}) AS shift"
    )
    elements = numbered_lines.filter("line NOT IN ('[', ']')")
    return lookup_join(
        elements, broadcast_if_small(offsets), ["file", "split"]
    ).selectExpr("file", "serial + shift AS position", "line AS payload")


def _read_as_streams(spark: SparkSession, root: str) -> DataFrame:
    files = create_reader(spark).load(root, "binaryFile", recursiveFileLookup=True)
    unsplittable_files = files.filter(
        f"NOT _metadata.file_name RLIKE {_LINE_DELIMITED_PATTERN}"
    )
    schema = "file string, position long, payload string"
    return materialize(
        unsplittable_files.select("_metadata.file_path").mapInArrow(
            _stream_files, schema
        )
    )


def _stream_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", newline=""
        ) as file:
            try:
                for chunk in batched(
                    enumerate(stream_array_elements(file), 1), _ELEMENTS_PER_BATCH
                ):
                    columns = [[uri] * len(chunk), *map(list, zip(*chunk))]
                    yield pa.record_batch(
                        columns, names=["file", "position", "payload"]
                    )
            except ValueError as exc:
                raise ValueError(f"Not a JSON array: {uri}") from exc


def read_array_file_records(
    spark: SparkSession, root: str, platform: str, account_id: str
) -> DataFrame:
    """Read one platform's array files as raw records ready to be archived."""
    return read_array_files(spark, root, account_id).selectExpr(
        "bigint(position) AS record_id",
        f"{literal(platform)} AS platform",
        "account_id",
        "coalesce(extracted_at, raise_error('A file has no time in its name')) AS extracted_at",
        "payload",
    )
