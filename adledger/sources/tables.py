"""Warehouse tables stored as plain partitioned Parquet, with support for idempotent loads.

Updates rewrite the affected partitions. New files are written once, to a journal inside the table
directory, and then moved into place. If the writer fails in between, readers resolve each file to
its current location and the next writer completes the swap. Replaced files are kept under
``_retired`` until a storage lifecycle policy expires them. Concurrent writers are not supported.
"""

import json
import posixpath
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adledger.functions.identifiers import safe_partition_value
from adledger.functions.sql import literal, is_in
from adledger.functions.times import utc_date
from adledger.operators.relational import (
    broadcast_if_fits,
    broadcast_if_small,
    byte_size_expr,
    repartition_for_write,
    with_columns,
    newest,
    aggregate_by,
    union_all,
    semi_join,
    anti_join,
)
from adledger.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    observe_metrics,
)
from adledger.sources.files import Folder, create_reader

UNDATED = "undated"

_SCHEMA_FILE = "_schema.json"
_JOURNAL_DIR = "_journal"
_RETIRED_DIR = "_retired"


@dataclass(frozen=True)
class Partitioning:
    """A partition column: its name, its source column, and the SQL expression for its value."""

    name: str
    column: str
    value: str


def by_month(date_column: str) -> Partitioning:
    """Partition by the month of a date column, with a separate partition for null dates."""
    return Partitioning(
        "year_month",
        date_column,
        f"coalesce(date_format({date_column}, 'yyyy-MM'), '{UNDATED}')",
    )


def by_utc(period: str, timestamp_column: str) -> Partitioning:
    """Partition by the UTC ``year``, ``month`` or ``day`` of a timestamp column."""
    pattern = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}[period]
    value_expr = (
        f"coalesce(date_format({utc_date(timestamp_column)}, '{pattern}'), '{UNDATED}')"
    )
    return Partitioning(f"utc_{period}", timestamp_column, value_expr)


def by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, for tables updated by key rather than time."""
    return Partitioning("bucket", key, f"string(pmod(xxhash64({key}), {num_buckets}))")


BY_PLATFORM = Partitioning("feed", "platform", safe_partition_value("platform"))


@dataclass(frozen=True)
class PlatformPartitions:
    """Materialized ``rows`` and their ``platforms``. ``of`` reads a single platform's partition."""

    rows: DataFrame
    platforms: list[str]
    of: Callable[[str], DataFrame]


def split_by_platform(df: DataFrame) -> PlatformPartitions:
    """Materialize ``df`` in the shared scratch directory, partitioned by platform."""
    scratch_path = new_scratch_path(df.sparkSession, "platforms")
    observed_df, get_metrics = observe_metrics(
        with_columns(df, feed=BY_PLATFORM.value), names="collect_set(platform)"
    )
    observed_df.write.parquet(scratch_path, partitionBy="feed")
    stored_df = (
        create_reader(df.sparkSession).schema(observed_df.schema).parquet(scratch_path)
    )
    return PlatformPartitions(
        stored_df.drop("feed"),
        get_metrics()["names"],
        lambda platform: stored_df.filter(
            f"feed = {safe_partition_value(literal(platform))}"
        ).drop("feed"),
    )


class SchemaMismatchError(ValueError):
    """Raised when incoming column names or types differ from the table's schema."""

    def __init__(self, path: str, expected: dict[str, str], actual: dict[str, str]):
        self.columns = sorted(
            c for c in expected | actual if expected.get(c) != actual.get(c)
        )
        differences = "; ".join(
            f"{column} is {expected.get(column, 'absent')} in the table "
            f"but {actual.get(column, 'absent')} in the new rows"
            for column in self.columns
        )
        super().__init__(f"Refusing to write to {path}: {differences}")


@dataclass(frozen=True)
class _FileSwap:
    """A manifest for replacing table files with those staged in journal directory ``content``."""

    content: str
    leaving: list[str]
    arriving: list[str]


def find_rewritten_partitions(
    listings: Sequence[set[tuple[str, int, int]]],
) -> set[str]:
    """Return the partitions whose files differ between :meth:`Table.listing` snapshots."""
    changed_files = set.union(*listings) - set.intersection(*listings)
    return {posixpath.dirname(file) for file, *_ in changed_files}


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class Table:
    """A Parquet table. Partitions are identified by relative path, such as ``utc_year=2026``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[Partitioning] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._levels = [spec.name for spec in partition_by]

    def exists(self) -> bool:
        """Return whether the table has been fully created, even if it is empty."""
        return self.folder.has(_SCHEMA_FILE) or bool(self._pending())

    def schema(self) -> StructType:
        """Return the stored schema."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been created at {self.path}")
        schema_dir = self._home_of(_SCHEMA_FILE, self._pending())
        return StructType.fromJson(json.loads(schema_dir.read_text(_SCHEMA_FILE)))

    def partitions(self) -> list[str]:
        """Return the non-empty partitions, sorted by name."""
        return sorted(set(map(posixpath.dirname, self._current_files())))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return set(df.selectExpr(f"collect_set({self._partition_of_row})").first()[0])

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the rows that belong to the given partitions."""
        return df.filter(is_in(self._partition_of_row, partitions))

    def listing(self) -> set[tuple[str, int, int]]:
        """Return the path, size and modification time of every current data file."""
        pending_swaps = self._pending()
        return {
            (file, *self._home_of(file, pending_swaps).stamp(file))
            for file in self._current_files()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        schema = self.schema()
        if pending_swaps := self._pending():
            paths = [
                f"{self._home_of(file, pending_swaps).path}/{file}"
                for file in self._current_files()
                if partitions is None or posixpath.dirname(file) in partitions
            ]
        elif partitions is None:
            paths = [self.path]
        else:
            paths = [
                f"{self.path}/{name}"
                for name in sorted(partitions)
                if self.folder.has(name)
            ]
        return (
            create_reader(self.spark)
            .schema(schema)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace the table's data and schema."""
        if self.exists():
            self._finish_stopped_swap()
            self._replace(None, df)
        else:
            self._claim()
            self._write(self._laid_out(df), self.path, "overwrite")
            self._define(df, self.folder)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        if not self.exists():
            self._claim()
            self._define(df, self.folder)
        self._write(self._laid_out(self._admitted(df)), self.path, "append")

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in their partition, so reruns are idempotent."""
        if self.exists():
            df, keys_df, partitions = self._pinned(df, key_columns)
            # Semi-join first to avoid shuffling the existing rows when the incoming batch is small.
            df = anti_join(
                df, semi_join(self.read(partitions), keys_df, key_columns), key_columns
            )
        self.append(df)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], version: Sequence[str] = ()
    ) -> set[str]:
        """Insert or replace rows by key and return the rewritten partitions.

        Key matching is null-safe. With ``version`` columns, only the highest version of each key is
        kept, so loads may arrive out of order. The first load creates the table.
        """
        if not self.exists():
            self.overwrite(df)
            return set(self.partitions())
        df, keys_df, partitions = self._pinned(self._admitted(df), key_columns)
        if any(spec.column not in key_columns for spec in self.partition_by):
            partitions |= self.partitions_of(
                semi_join(self.read(), keys_df, key_columns)
            )
        existing_df = self.read(partitions)
        if version:
            candidates_df = union_all(
                [
                    semi_join(existing_df, keys_df, key_columns),
                    with_columns(df, _incoming="true"),
                ]
            )
            df = newest(candidates_df, key_columns, [*version, "_incoming"]).drop(
                "_incoming"
            )
        self._replace(
            partitions, union_all([anti_join(existing_df, keys_df, key_columns), df])
        )
        return partitions

    def sync(self, df: DataFrame, keys_df: DataFrame | None = None) -> set[str]:
        """Insert, update and delete rows to match ``df``, and return the changed partitions.

        With ``keys_df``, only existing rows with a matching key are compared and replaced.
        Unchanged partitions are not rewritten.
        """
        if not self.exists():
            self.overwrite(df)
            return set(self.partitions())
        df = materialize(self._admitted(df))
        existing_df = self.read()
        if keys_df is not None:
            keys_df = broadcast_if_small(keys_df)
            existing_df = semi_join(existing_df, keys_df, keys_df.columns)
        combined_df = union_all(
            [with_columns(df, _copies="1"), with_columns(existing_df, _copies="-1")]
        )
        diff_df = aggregate_by(combined_df, df.columns, _copies="sum(_copies)")
        partitions = self.partitions_of(diff_df.filter("_copies != 0"))
        replacement_df = df.filter(is_in(self._partition_of_row, partitions))
        if keys_df is not None:
            replacement_df = replacement_df.union(
                anti_join(self.read(partitions), keys_df, keys_df.columns)
            )
        self._replace(partitions, replacement_df)
        return partitions

    def update(self, **assignments: str) -> set[str]:
        """Set columns to SQL expressions in all rows and return the changed partitions.

        The table must not be partitioned by any updated column. Rows then stay in their partitions,
        so each task can rewrite the files it read without a shuffle.
        """
        self._admitted(with_columns(self.read(), **assignments))
        unchanged_condition = " AND ".join(
            f"{column} <=> ({expr})" for column, expr in assignments.items()
        )
        partitions = self.partitions_of(
            self.read().filter(f"NOT ({unchanged_condition})")
        )
        self._replace(
            partitions,
            with_columns(self.read(partitions), **assignments),
            arranged=True,
        )
        return partitions

    @property
    def _partition_of_row(self) -> str:
        if not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions, so it cannot be merged into"
            )
        segment_exprs = ", ".join(
            f"concat('{spec.name}=', {spec.value})" for spec in self.partition_by
        )
        return f"concat_ws('/', {segment_exprs})"

    def _claim(self) -> None:
        """Reserve the directory. It may only contain this table's files or its partial writes."""
        parent_path, name = posixpath.split(self.path)
        parent_dir = Folder(self.spark, parent_path or ".")
        marker_file = f"_{name}.table"
        if self.exists() or parent_dir.has(marker_file):
            return
        if self.folder.exists() and self.folder.size() > 0:
            raise FileExistsError(
                f"{self.path} holds files that were not written as a table"
            )
        parent_dir.publish_text(marker_file, "")

    def _define(self, df: DataFrame, folder: Folder) -> None:
        folder.publish_text(_SCHEMA_FILE, df.schema.toNullable().json())

    def _admitted(self, df: DataFrame) -> DataFrame:
        """Validate the schema, complete any interrupted swap, and match the table's column order."""
        table_schema = self.schema()
        if _get_column_types(table_schema) != _get_column_types(df.schema):
            raise SchemaMismatchError(
                self.path, _get_column_types(table_schema), _get_column_types(df.schema)
            )
        self._finish_stopped_swap()
        return df.selectExpr(*table_schema.names)

    def _pinned(
        self, df: DataFrame, key_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, set[str]]:
        """Return the materialized rows, their distinct keys (broadcast if small) and partitions."""
        df, metrics = materialize_with_metrics(
            df,
            partitions=f"collect_set({self._partition_of_row})",
            key_bytes=byte_size_expr(key_columns),
        )
        keys_df = broadcast_if_fits(
            df.selectExpr(*key_columns).distinct(), metrics["key_bytes"]
        )
        return df, keys_df, set(metrics["partitions"])

    def _laid_out(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Add the partition columns, and repartition by them unless ``arranged`` is set."""
        if not self.partition_by:
            return df
        output_df = with_columns(
            df, **{spec.name: spec.value for spec in self.partition_by}
        )
        return output_df if arranged else repartition_for_write(output_df, self._levels)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        if sort_columns := [*self._levels, *self.sort_by]:
            df = df.sortWithinPartitions(*sort_columns)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        # Use a random attempt ID so the commit does not pick up task output left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.partitionBy(*self._levels).parquet(path)

    def _files_in(
        self, folder: Folder, partitions: Collection[str] | None = None
    ) -> list[str]:
        if partitions is None:
            partitions = ["/".join(f"{name}=*" for name in self._levels)]
        patterns = (posixpath.join(partition, "part-*") for partition in partitions)
        return [file for pattern in patterns for file in folder.matching(pattern)]

    def _current_files(self) -> set[str]:
        files = set(self._files_in(self.folder))
        for swap in self._pending().values():
            files = files.difference(swap.leaving).union(swap.arriving) - {_SCHEMA_FILE}
        return files

    def _home_of(self, file: str, pending_swaps: dict[str, _FileSwap]) -> Folder:
        staging_dirs = (
            self.folder / f"{_JOURNAL_DIR}/{swap.content}"
            for swap in pending_swaps.values()
        )
        return next(
            (staging_dir for staging_dir in staging_dirs if staging_dir.has(file)),
            self.folder,
        )

    def _pending(self) -> dict[str, _FileSwap]:
        """Return any swap left incomplete by an interrupted writer, keyed by manifest path."""
        manifests = self.folder.matching(f"{_JOURNAL_DIR}/*/swap.json")
        pending_manifests = (
            manifest
            for manifest in manifests
            if not self.folder.has(f"{manifest}.done")
        )
        return {
            manifest: _FileSwap(**json.loads(self.folder.read_text(manifest)))
            for manifest in pending_manifests
        }

    def _finish_stopped_swap(self) -> None:
        for manifest, swap in self._pending().items():
            self._swap_in(swap)
            self.folder.publish_text(f"{manifest}.done", "")

    def _replace(
        self, partitions: Collection[str] | None, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, or the whole table if ``partitions`` is None."""
        if partitions is not None and not partitions:
            return
        journal = self.folder / _JOURNAL_DIR
        # The swap manifest is written after the staged data and removed before it.
        with journal.work_folder() as staging_dir, journal.work_folder() as manifest_dir:
            self._write(self._laid_out(df, arranged), staging_dir.path, "errorifexists")
            old_files, new_files = self._files_in(
                self.folder, partitions
            ), self._files_in(staging_dir)
            if partitions is None:
                self._define(df, staging_dir)
                old_files, new_files = [*old_files, _SCHEMA_FILE], [
                    *new_files,
                    _SCHEMA_FILE,
                ]
            swap = _FileSwap(posixpath.basename(staging_dir.path), old_files, new_files)
            manifest_dir.publish_text("swap.json", json.dumps(asdict(swap)))
            self._swap_in(swap)

    def _swap_in(self, swap: _FileSwap) -> None:
        staging_dir, retired_dir = (
            self.folder / f"{subdir}/{swap.content}"
            for subdir in (_JOURNAL_DIR, _RETIRED_DIR)
        )
        for file in swap.leaving:
            if self.folder.has(file) and not retired_dir.has(file):
                self.folder.move(file, retired_dir)
        for file in swap.arriving:
            if not self.folder.has(file):
                staging_dir.move(file, self.folder)
