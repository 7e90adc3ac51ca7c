"""Maintain the spend fact table.

The table stores the fact columns plus ``account_id``. Together, ``account_id`` and ``updated_at``
identify a row's source batch, which prevents an older batch from overwriting a newer one.
``account_id`` is null for rows merged from a load buffer.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.campaign_names import office_from_name
from adledger.functions.sql import is_in
from adledger.operators.batches import get_latest_fact_rows
from adledger.operators.campaigns import office_dimension
from adledger.operators.checks import fact_checks, run_checks
from adledger.operators.relational import with_columns
from adledger.operators.spend import (
    FACT_KEY,
    drop_late_rows,
    get_high_water_marks,
    spend_fact,
)
from adledger.plans.quality import QualityReport, evaluate_checks
from adledger.settings import LOOKBACK_DAYS, PLATFORMS
from adledger.sources.tables import UNDATED
from adledger.sources.warehouse import Warehouse, validate_offices


class SpendFact:
    """A warehouse's spend fact table. Write methods return the partitions they changed."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("fct_ad_spend")
        self._offices = warehouse.offices

    def read(self) -> DataFrame:
        """Read the fact table without the ``account_id`` lineage column."""
        return self.table.read().drop("account_id")

    def marks(self, lookback_days: int = LOOKBACK_DAYS) -> DataFrame | None:
        """Return high-water marks from each platform's latest month, or None before any load."""
        if not self.table.exists():
            return None
        dated_partitions = (
            name for name in self.table.partitions() if f"={UNDATED}/" not in name
        )
        latest_by_platform = {name.partition("/")[2]: name for name in dated_partitions}
        return get_high_water_marks(
            self.table.read(latest_by_platform.values()), lookback_days
        )

    def upsert(self, fact_rows: DataFrame) -> set[str]:
        """Upsert ``fact_rows`` on the fact key, rejecting input with mismatched columns."""
        return self.table.upsert(
            with_columns(fact_rows, account_id="string(NULL)"), FACT_KEY
        )

    def merge_load(
        self, staged: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
    ) -> set[str]:
        """Load incrementally: drop late staged rows, then aggregate and upsert the rest."""
        high_water_marks = self.marks(lookback_days)
        eligible = (
            staged
            if high_water_marks is None
            else drop_late_rows(staged, high_water_marks)
        )
        return self.upsert(spend_fact(eligible, as_of, self._offices()))

    def merge_batches(self, totals: DataFrame) -> set[str]:
        """Upsert accepted batch totals, skipping keys already loaded from a newer batch."""
        rows = get_latest_fact_rows(totals, self._offices())
        return self.table.upsert(rows, FACT_KEY, ["updated_at", "account_id"])

    def correct(self, totals: DataFrame) -> set[str]:
        """Upsert accepted batch totals, overwriting matching rows even if they are newer."""
        return self.table.upsert(
            get_latest_fact_rows(totals, self._offices()), FACT_KEY
        )

    def rebuild(self, totals: DataFrame, platforms: Collection[str]) -> set[str]:
        """Fully refresh ``platforms`` from the batch totals, preserving other platforms' rows."""
        rows = get_latest_fact_rows(totals, self._offices())
        if self.table.exists():
            rows = rows.unionByName(
                self.table.read().filter(f"NOT {is_in('platform', platforms)}")
            )
        return self.table.sync(rows)

    def check(
        self, as_of: datetime, platforms: Sequence[str] = PLATFORMS
    ) -> QualityReport:
        """Run data quality checks on the full fact table."""
        checks = fact_checks(platforms, self._offices())
        return evaluate_checks(run_checks(self.read(), "fct_ad_spend", checks, as_of))


def restate_offices(
    warehouse: Warehouse, offices: Sequence[str], as_of: datetime
) -> QualityReport:
    """Restate the spend fact and office dimension for ``offices``, then save the new setting.

    Only months with an office change are rewritten. The setting is saved last, so an interrupted
    run can be safely retried. Returns the logged quality report for the full fact table.
    """
    fact = SpendFact(warehouse)
    offices = validate_offices(offices)
    fact.table.update(office=office_from_name("campaign_name", offices))
    warehouse.table("dim_office").overwrite(office_dimension(fact.read(), offices))
    warehouse.set_offices(offices)
    return fact.check(as_of).store(warehouse)
