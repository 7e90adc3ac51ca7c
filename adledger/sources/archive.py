"""The append-only archive of raw batches, from which all downstream data can be rebuilt.

Records are stored in ``data/feed=<platform>/year=/month=/day=/write=<id>``, partitioned by the date
of the run that fetched them. A day's write becomes visible only once a commit file in
``commits/<date>`` lists its folders, so readers never see a partial batch. Nothing is ever updated
or deleted.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.identifiers import date_partition_values, safe_partition_value
from adledger.functions.sql import literal, is_in
from adledger.functions.times import utc_date
from adledger.operators.batches import BATCH_KEY
from adledger.operators.relational import (
    add_up,
    broadcast_if_small,
    repartition_for_write,
    with_columns,
    aggregate_by,
    anti_join,
)
from adledger.session import materialize, observe_metrics
from adledger.settings import COMPACT_AFTER_DAYS
from adledger.sources.files import Folder, create_reader
from adledger.sources.inputs import SCHEMAS

RECORD_COLUMNS = ("record_id", *BATCH_KEY, "payload")

_COMMIT_SCHEMA = "feed string, run_date date, write_id string, replaces array<string>"
_FEED = safe_partition_value("platform")
_RUN_DATE = utc_date("extracted_at")

# Parsing is expensive per byte, so keep row groups small enough for fine-grained input splits.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Part:
    """The complete batches stored by a single write for one platform and run date.

    For a compacted part, ``replaces`` lists the write IDs it supersedes.
    """

    feed: str
    run_date: date
    write_id: str
    replaces: Sequence[str] = field(default=(), compare=False)

    @property
    def day(self) -> tuple[str, date]:
        """The partition key, ``(feed, run_date)``."""
        return self.feed, self.run_date

    @property
    def folder(self) -> str:
        """The part's folder, relative to the archive root."""
        date_path = f"year={self.run_date.year:04}/month={self.run_date:%m}/day={self.run_date:%d}"
        return f"data/feed={self.feed}/{date_path}/write={self.write_id}"


class CorruptCopyError(RuntimeError):
    """A compacted copy failed verification against its original and was not committed."""


def parts_from_commits(commits: DataFrame) -> list[Part]:
    """Collect commit log rows as parts. There are only a few per platform and day."""
    return [Part(**row.asDict()) for row in commits.collect()]


class RawArchive:
    """An archive stored under a root folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/commits")

    def append(self, records: DataFrame) -> list[Part]:
        """Append the batches in ``records`` unchanged, skipping any that are already archived."""
        records = records.selectExpr(*RECORD_COLUMNS)
        if not self.is_empty():
            partitions = set(
                map(tuple, records.selectExpr(_FEED, _RUN_DATE).distinct().collect())
            )
            existing_parts = self.parts_on({run_date for _, run_date in partitions})
            archived = self.read_parts(
                part for part in existing_parts if part.day in partitions
            )
            archived_keys = broadcast_if_small(
                archived.selectExpr(*BATCH_KEY).distinct()
            )
            records = anti_join(records, archived_keys, BATCH_KEY)
        parts = self._write(records, "uncompressed")
        self._commit(parts)
        return parts

    def is_empty(self) -> bool:
        """Return whether the archive has no commits."""
        return not self._commits.matching("*")

    def parts(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[Part]:
        """Return the active parts for an inclusive range of run dates."""
        return self.parts_on(self._days(first_day, last_day))

    def parts_on(self, run_dates: Iterable[date]) -> list[Part]:
        """Return the active parts for the given run dates, reading only those dates' commits."""
        committed = self._committed(run_dates)
        replaced = _get_replaced_parts(committed)
        return [part for part in committed if part not in replaced]

    def read(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        platforms: Collection[str] = (),
    ) -> DataFrame:
        """Read the given run dates and platforms (default: all) without listing other partitions."""
        parts = self.parts(first_day, last_day)
        if platforms:
            feed_exprs = ", ".join(
                safe_partition_value(literal(platform)) for platform in platforms
            )
            feeds = set(self.spark.sql(f"SELECT {feed_exprs}").first())
            parts = [part for part in parts if part.feed in feeds]
        return self.read_parts(parts)

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        """Read the records in the given parts."""
        paths = (f"{self.root}/{part.folder}" for part in parts)
        return (
            create_reader(self.spark).schema(SCHEMAS["archive_records"]).parquet(*paths)
        )

    def commit_stream(self, commits_per_trigger: int = 200) -> DataFrame:
        """Stream the commit log, one row per committed part; see :func:`parts_from_commits`."""
        self._commits.create()
        reader = self.spark.readStream.schema(_COMMIT_SCHEMA)
        reader.options(maxFilesPerTrigger=commits_per_trigger, maxFileAge="36500d")
        return reader.json(self._commits.path, recursiveFileLookup=True)

    def compact(self, as_of: date, after_days: int = COMPACT_AFTER_DAYS) -> list[Part]:
        """Replace partitions more than ``after_days`` old with verified, compressed copies.

        The originals remain until storage lifecycle rules expire them; see :meth:`unused_folders`.
        """
        old_parts = self.parts(last_day=as_of - timedelta(days=after_days + 1))
        partitions_to_compact = {part.day for part in old_parts if not part.replaces}
        if not partitions_to_compact:
            return []
        originals = [part for part in old_parts if part.day in partitions_to_compact]
        records = self.read_parts(originals)
        replaced_ids = defaultdict(list)
        for part in originals:
            replaced_ids[part.day].append(part.write_id)
        written_parts = self._write(records, "zstd")
        copies = [
            Part(*copy.day, copy.write_id, replaced_ids[copy.day])
            for copy in written_parts
        ]
        _verify_checksums(records, self.read_parts(copies))
        self._commit(copies)
        return copies

    def unused_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which are safe to expire."""
        replaced = _get_replaced_parts(self._committed(self._days()))
        return sorted(f"{self.root}/{part.folder}" for part in replaced)

    def inventory(self) -> DataFrame:
        """Compute counts, sizes and compaction status per platform and run date from the files."""
        parts = self.parts()
        keys = ["platform", "run_date"]
        with_metadata = self.read_parts(parts).selectExpr(
            "*", "_metadata.file_path AS file", "_metadata.file_size AS stored_bytes"
        )
        batch_stats = aggregate_by(
            with_columns(with_metadata, run_date=_RUN_DATE),
            [*BATCH_KEY, "run_date", "file", "stored_bytes"],
            record_count="count(*)",
            payload_bytes="sum(octet_length(payload))",
        ).transform(materialize)
        write_id = "regexp_extract(file, '/write=([0-9a-f]+)/[^/]*$')"
        is_compacted = is_in(
            write_id, {part.write_id for part in parts if part.replaces}
        )
        files = batch_stats.selectExpr(*keys, "file", "stored_bytes").distinct()
        return add_up(
            keys,
            batch_stats.selectExpr("run_date", *BATCH_KEY)
            .distinct()
            .selectExpr(*keys, "1 AS batch_count"),
            batch_stats.selectExpr(*keys, "record_count", "payload_bytes"),
            files.selectExpr(
                *keys, "stored_bytes", f"int(NOT {is_compacted}) AS originals"
            ),
        ).selectExpr(
            *keys,
            "originals = 0 AS compacted",
            "* EXCEPT (platform, run_date, originals)",
        )

    def _days(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[date]:
        run_dates = map(date.fromisoformat, self._commits.matching("*"))
        return [
            day
            for day in run_dates
            if (first_day or date.min) <= day <= (last_day or date.max)
        ]

    def _committed(self, run_dates: Iterable[date]) -> list[Part]:
        paths = [
            f"{self._commits.path}/{day}"
            for day in run_dates
            if self._commits.has(str(day))
        ]
        reader = create_reader(self.spark).option("mode", "FAILFAST")
        return parts_from_commits(reader.json(paths, _COMMIT_SCHEMA)) if paths else []

    def _write(self, records: DataFrame, compression: str) -> list[Part]:
        write_id = uuid.uuid4().hex
        partition_cols = {"feed": _FEED, **date_partition_values(_RUN_DATE)}
        df = repartition_for_write(
            with_columns(records, **partition_cols, write=literal(write_id)),
            list(partition_cols),
        )
        df, get_metrics = observe_metrics(
            df, days=f"collect_set(concat(feed, ' ', {_RUN_DATE}))"
        )
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(
            f"{self.root}/data", "append", [*partition_cols, "write"], compression
        )
        partitions = (entry.split() for entry in sorted(get_metrics()["days"]))
        return [
            Part(feed, date.fromisoformat(run_date), write_id)
            for feed, run_date in partitions
        ]

    def _commit(self, parts: Sequence[Part]) -> None:
        lines_by_path = defaultdict(list)
        for part in parts:
            commit_path = f"{part.run_date}/{part.write_id}.json"
            lines_by_path[commit_path].append(
                json.dumps(asdict(part), default=date.isoformat)
            )
        for commit_path, lines in lines_by_path.items():
            run_date, filename = commit_path.split("/")
            (self._commits / run_date).publish_text(filename, "\n".join(lines))


def _get_replaced_parts(parts: Collection[Part]) -> set[Part]:
    return {Part(*part.day, write_id) for part in parts for write_id in part.replaces}


def _verify_checksums(originals: DataFrame, copies: DataFrame) -> None:
    """Compare row counts and hash sums per platform and day, without shuffling payloads."""

    def signed_checksums(records: DataFrame, sign: int) -> DataFrame:
        record_hash = f"CAST(xxhash64({', '.join(RECORD_COLUMNS)}) AS decimal(24,0))"
        return records.selectExpr(
            "platform",
            f"{_RUN_DATE} AS day",
            f"{sign} AS size",
            f"{sign} * {record_hash} AS hash",
        )

    diffs = add_up(
        ["platform", "day"],
        signed_checksums(originals, 1),
        signed_checksums(copies, -1),
    )
    if mismatch := diffs.filter("size != 0 OR hash != 0").first():
        raise CorruptCopyError(
            f"The copy of {mismatch.platform} on {mismatch.day} differs"
        )
