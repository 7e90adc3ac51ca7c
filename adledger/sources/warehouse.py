"""Storage locations and physical layouts of the warehouse tables."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from adledger.functions.sql import literal
from adledger.session import new_scratch_path
from adledger.settings import OFFICES, UNKNOWN_OFFICE
from adledger.sources.files import Folder
from adledger.sources.latest import MergeOnReadTable
from adledger.sources.tables import (
    BY_PLATFORM,
    Partitioning,
    Table,
    by_hash,
    by_month,
    by_utc,
)


@dataclass(frozen=True)
class TableLayout:
    """A table's layer, partitioning, and sort order within files.

    Sorting narrows the Parquet min/max statistics, so filters can skip most of a partition.
    """

    layer: str
    partition_by: tuple[Partitioning, ...] = ()
    sort_by: tuple[str, ...] = ()
    # Columns used only by load jobs.
    internal: tuple[str, ...] = ()

    @property
    def storage_columns(self) -> set[str]:
        """The internal and partition columns, which are not part of the data model."""
        return {*self.internal, *(spec.name for spec in self.partition_by)}


# Layers: raw holds ingested data and pipeline state, dw the analytics models, and meta the logs.
TABLE_LAYOUTS = {
    "crm_exports": TableLayout("raw", (by_utc("day", "exported_at"),)),
    "crm_lead_persons": TableLayout("raw", (by_utc("month", "created_at"),)),
    "crm_lead_persons_changes": TableLayout("raw"),
    "crm_current_leads": TableLayout("raw", (by_utc("month", "created_at"),)),
    "crm_current_leads_changes": TableLayout("raw"),
    "crm_credit_basis": TableLayout("raw"),
    "counselor_changes": TableLayout(
        "raw", (by_hash("counselor_id", 16),), ("counselor_id",)
    ),
    "counted_forms": TableLayout("raw", (by_month("date"),), ("date",)),
    "seen_forms": TableLayout(
        "raw", (by_utc("month", "submitted_at"),), ("submitted_at",)
    ),
    "seen_form_claims": TableLayout(
        "raw", (by_utc("month", "created_at"),), ("created_at",)
    ),
    "fct_ad_spend": TableLayout(
        "dw",
        (by_month("date"), BY_PLATFORM),
        ("date", "office"),
        internal=("account_id",),
    ),
    "fct_leads": TableLayout("dw", (by_utc("month", "created_at"),), ("created_at",)),
    "fct_contracts": TableLayout("dw", (by_utc("month", "signed_at"),), ("signed_at",)),
    "dim_campaign": TableLayout("dw"),
    "dim_office": TableLayout("dw"),
    "dim_counselor_scd2": TableLayout(
        "dw", (by_hash("counselor_id", 16),), ("counselor_id",)
    ),
    "rpt_cpl_daily": TableLayout("dw", (by_month("date"),)),
    "rpt_office_monthly": TableLayout("dw", (by_month("month"),)),
    "form_leads_daily": TableLayout("dw", (by_month("date"),)),
    "form_matches": TableLayout("dw", (by_utc("month", "created_at"),)),
    "pipeline_runs": TableLayout("meta", (by_month("run_date"),)),
    "data_quality_log": TableLayout("meta", (by_utc("month", "checked_at"),)),
    "schema_versions": TableLayout("meta", (BY_PLATFORM,)),
    "rejected_records": TableLayout("meta", (by_month("run_date"),)),
    "record_outcomes": TableLayout("meta", (by_month("run_date"),)),
    "success_streaks": TableLayout("meta", (by_hash("dag_id", 16),)),
    "data_dictionary": TableLayout("meta"),
}


def validate_offices(offices: Sequence[str]) -> tuple[str, ...]:
    """Check that each office is a valid campaign name segment, and remove duplicates."""
    if not offices or any(
        "_" in office or office == UNKNOWN_OFFICE for office in offices
    ):
        raise ValueError(
            f"Name offices without an underscore, other than {UNKNOWN_OFFICE}"
        )
    return tuple(dict.fromkeys(offices))


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory, stored as ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return the named table, as defined in :data:`TABLE_LAYOUTS`."""
        layout = TABLE_LAYOUTS[name]
        path = f"{self.root}/{layout.layer}/{name}"
        return Table(self.spark, path, layout.partition_by, layout.sort_by)

    def latest(
        self, name: str, key_columns: Sequence[str], version_columns: Sequence[str]
    ) -> MergeOnReadTable:
        """Return a merge-on-read table that combines a base table with its recent changes."""
        return MergeOnReadTable(
            self.table(name),
            self.table(f"{name}_changes"),
            key_columns,
            version_columns,
        )

    def staging(self, platform: str) -> Table:
        """Return a platform's staging table, which is overwritten on every run."""
        return Table(self.spark, f"{self.root}/raw/{platform}_ads")

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/meta/streams/{stream_name}"

    def offices(self) -> tuple[str, ...]:
        """Return the offices configured for all loads and tests of this warehouse."""
        settings_dir = Folder(self.spark, f"{self.root}/meta/offices")
        versions = settings_dir.matching("*.json")
        return (
            tuple(json.loads(settings_dir.read_text(versions[-1])))
            if versions
            else OFFICES
        )

    def set_offices(self, offices: Sequence[str]) -> None:
        """Update the office list, keeping earlier versions. Existing rows are not restated."""
        if validate_offices(offices) != self.offices():
            settings_dir = Folder(self.spark, f"{self.root}/meta/offices")
            version = len(settings_dir.matching("*.json"))
            settings_dir.publish_text(
                f"{version:06}.json", json.dumps(validate_offices(offices))
            )

    def register(
        self, database_prefix: str = "", only: Sequence[str] = ()
    ) -> list[str]:
        """Register all existing tables, or those in ``only``, as ``<prefix><layer>.<table>``.

        Existing catalog entries are repointed to this warehouse. Call this again after a load to
        pick up new partitions. Returns the qualified table names.
        """
        registered_names = []
        for name in only or TABLE_LAYOUTS:
            table = self.table(name)
            if table.exists():
                registered_names.append(
                    f"{self.database(TABLE_LAYOUTS[name].layer, database_prefix)}.{name}"
                )
                partition_columns = [spec.name for spec in table.partition_by]
                register_external_table(
                    self.spark,
                    registered_names[-1],
                    table.schema().toDDL(),
                    table.path,
                    partition_columns,
                )
        return registered_names

    def database(self, layer: str, prefix: str = "") -> str:
        """Create the catalog database for a layer if it does not exist, and return its name."""
        location = literal(Folder(self.spark, f"{self.root}/{layer}").address())
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}"
        )
        return f"{prefix}{layer}"


def register_external_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    path: str,
    partition_columns: Sequence[str] = (),
) -> None:
    """Create or replace an external Parquet table. Raise if ``name`` is a view or managed table."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by a view or a managed table")
        spark.sql(f"DROP TABLE {name}")
    partition_ddl = ", ".join(f"{column} string" for column in partition_columns)
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
        f"{partition_ddl and f'PARTITIONED BY ({partition_ddl})'} "
        f"LOCATION {literal(Folder(spark, path).address())}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(name)
