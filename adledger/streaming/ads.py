"""Streaming jobs for raw ad records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.times import utc_date
from adledger.operators.batches import BATCH_KEY, get_accepted_totals
from adledger.operators.platforms import ALL_PLATFORMS, Platform
from adledger.operators.records import count_outcomes, validate_all
from adledger.operators.relational import with_columns, aggregate_by
from adledger.plans.spend_fact import SpendFact
from adledger.session import materialize
from adledger.sources.archive import Part, RawArchive, parts_from_commits
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import start


def refresh_from_archive(
    archive: RawArchive,
    warehouse: Warehouse,
    platforms: Sequence[Platform] = ALL_PLATFORMS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each accepted batch into the spend fact table as soon as it is archived.

    The stream reads the archive's commit log rather than its data files, so it only sees complete
    batches. Batches may arrive out of order: the latest one for each key takes precedence.
    """

    def load_parts(parts: Iterable[Part]) -> None:
        totals_df, _ = get_accepted_totals(
            validate_all(archive.read_parts(parts), platforms)
        )
        SpendFact(warehouse).merge_batches(totals_df)

    def process_batch(commits_df: DataFrame, _: int) -> None:
        # Skip parts replaced by compaction, since their replacements are also in the commit log.
        committed_parts = set(parts_from_commits(commits_df))
        load_parts(
            committed_parts.intersection(
                archive.parts_on({part.run_date for part in committed_parts})
            )
        )

    if archive.is_empty():
        # Create an empty fact table so readers do not fail on a missing one.
        load_parts([])
    return start(
        archive.commit_stream(), process_batch, warehouse.progress("refresh"), every
    )


def watch_records(
    records: DataFrame,
    warehouse: Warehouse,
    platforms: Sequence[Platform] = ALL_PLATFORMS,
    every: str | None = None,
) -> StreamingQuery:
    """Validate a stream of raw records, quarantine the invalid ones and count the outcomes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_all(batch_df, platforms).selectExpr(
                "record_id",
                *BATCH_KEY,
                f"{utc_date('extracted_at')} AS run_date",
                "IF(is_valid, NULL, payload) AS payload",
                "errors",
                "is_valid",
            )
        )
        rejected_df = validated_df.filter("NOT is_valid").drop("is_valid")
        warehouse.table("rejected_records").append_missing(
            rejected_df, ["record_id", *BATCH_KEY]
        )
        group_columns = ["batch_no", "platform", "run_date"]
        counts_df = count_outcomes(
            with_columns(validated_df, batch_no=f"bigint({batch_id})"), group_columns
        )
        warehouse.table("record_outcomes").append_missing(
            counts_df, [*group_columns, "outcome"]
        )

    return start(records, process_batch, warehouse.progress("records"), every)


def daily_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count streamed records by platform, run date and outcome (valid, or the failing field)."""
    counts_df = warehouse.table("record_outcomes").read()
    return aggregate_by(
        counts_df, ["platform", "run_date", "outcome"], records="sum(records)"
    )
