"""Queries that maintain and inspect the raw archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.identifiers import archive_key
from adledger.operators.batches import BATCH_KEY
from adledger.operators.relational import aggregate_by
from adledger.plans.schema_versions import record_schema_versions
from adledger.queries.inputs import AS_OF, Inputs
from adledger.reports.operations import coverage_gaps
from adledger.session import new_scratch_path
from adledger.sources.archive import RawArchive
from adledger.sources.warehouse import Warehouse


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all batches twice to simulate a retry, then summarize the archive by batch."""
    records = Inputs(spark, data_dir).table("archive_records")
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    archive.append(records)
    archive.append(records)
    return aggregate_by(
        archive.read(),
        BATCH_KEY,
        archive_key=archive_key("platform", "extracted_at"),
        record_count="count(*)",
        payload_bytes="coalesce(sum(octet_length(payload)), 0)",
    )


def raw_compact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive all batches, compact old daily partitions, and return the archive inventory."""
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    archive.append(Inputs(spark, data_dir).table("archive_records"))
    archive.compact(as_of.date())
    return archive.inventory()


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return each platform's raw schema versions, with added and removed fields."""
    warehouse = Warehouse.empty(spark)
    record_schema_versions(Inputs(spark, data_dir).records(), warehouse)
    return warehouse.table("schema_versions").read().drop("field_names")


def archive_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges missing due to outages or rejected batches, per Facebook account."""
    return coverage_gaps(Inputs(spark, data_dir).facebook_verdicts()).drop("platform")
