"""Declarative data quality checks, and the standard check suites for the ad tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.sql import literal, is_in
from adledger.functions.times import is_stale
from adledger.operators.relational import aggregate_by, union_all
from adledger.operators.spend import FACT_KEY
from adledger.settings import FRESHNESS_HOURS, OFFICES, PLATFORMS, UNKNOWN_OFFICE


class Check(ABC):
    """A data quality check defined by two SQL aggregates, so a table's checks can share a scan."""

    name: str
    key: tuple[str, ...] = ()

    @abstractmethod
    def measure(self) -> str:
        """Return the SQL aggregate computed per group. Rows are grouped by ``key``, if set."""

    @abstractmethod
    def failures(self, measure_col: str, as_of: datetime) -> str:
        """Return the SQL aggregate that counts failures from the per-group ``measure_col``."""


@dataclass(frozen=True)
class ConditionCheck(Check):
    """Fails each row for which a SQL condition is false. A null condition passes."""

    name: str
    condition: str

    def measure(self) -> str:
        return f"count_if(NOT ({self.condition}))"

    def failures(self, measure_col: str, as_of: datetime) -> str:
        return f"coalesce(sum({measure_col}), 0)"

    def __str__(self) -> str:
        return f"every row satisfies {self.condition}"


@dataclass(frozen=True)
class UniquenessCheck(Check):
    """Reports one failure per duplicated key, treating nulls as equal."""

    name: str
    key: tuple[str, ...]

    def measure(self) -> str:
        return "count(*)"

    def failures(self, measure_col: str, as_of: datetime) -> str:
        return f"count_if({measure_col} > 1)"

    def __str__(self) -> str:
        return f"one row per {', '.join(self.key)}"


@dataclass(frozen=True)
class FreshnessCheck(Check):
    """Reports a single failure if the table is empty or its latest timestamp is stale."""

    name: str
    column: str
    hours: int = FRESHNESS_HOURS

    def measure(self) -> str:
        return f"max({self.column})"

    def failures(self, measure_col: str, as_of: datetime) -> str:
        return f"bigint({is_stale(f'max({measure_col})', as_of, self.hours)})"

    def __str__(self) -> str:
        return f"the newest {self.column} is at most {self.hours} hours old"


def not_null(column: str) -> ConditionCheck:
    """Build a check that the column is not null."""
    return ConditionCheck(f"not_null_{column}", f"{column} IS NOT NULL")


def accepted_values(column: str, values: Sequence[str]) -> ConditionCheck:
    """Build a check that the column is null or exactly matches one of ``values``."""
    return ConditionCheck(f"accepted_{column}", is_in(column, values))


def non_negative(column: str) -> ConditionCheck:
    """Build a check that the column is null or non-negative."""
    return ConditionCheck(f"{column}_non_negative", f"{column} >= 0")


SOURCE_CHECKS = (not_null("campaign_id"), not_null("date"))


def _model_checks(platforms: Sequence[str]) -> list[ConditionCheck]:
    return [
        *SOURCE_CHECKS,
        not_null("platform"),
        not_null("spend"),
        accepted_values("platform", platforms),
        non_negative("spend"),
        non_negative("leads"),
    ]


def staging_checks(platforms: Sequence[str] = PLATFORMS) -> list[ConditionCheck]:
    """Return the checks for a staging model containing the given platforms."""
    clicks_check = ConditionCheck(
        "clicks_leq_impressions", "clicks <= impressions OR impressions = 0"
    )
    return [*_model_checks(platforms), clicks_check]


def fact_checks(
    platforms: Sequence[str] = PLATFORMS, offices: Sequence[str] = OFFICES
) -> list[Check]:
    """Return the checks for a spend fact table containing the given platforms and offices."""
    return [
        *_model_checks(platforms),
        accepted_values("office", (*offices, UNKNOWN_OFFICE)),
        UniquenessCheck("unique_grain", FACT_KEY),
        FreshnessCheck("freshness", "updated_at"),
    ]


def run_checks(
    df: DataFrame, table_name: str, checks: Sequence[Check], as_of: datetime
) -> DataFrame:
    """Return one result row per check, using a single scan unless their grouping keys differ."""
    keys = list(dict.fromkeys(check.key for check in checks if check.key)) or [()]
    results = []
    for key in keys:
        checks_by_col = {
            f"_measure_{i}": c
            for i, c in enumerate(checks)
            if (c.key or keys[0]) == key
        }
        measures = aggregate_by(
            df, key, **{name: check.measure() for name, check in checks_by_col.items()}
        )
        stack_args = ", ".join(
            f"{literal(check.name)}, {check.failures(measure_col, as_of)}, {literal(str(check))}"
            for measure_col, check in checks_by_col.items()
        )
        stack_expr = f"stack({len(checks_by_col)}, {stack_args}) AS (test_name, row_count, details)"
        results.append(measures.selectExpr(stack_expr))
    return union_all(results).selectExpr(
        f"{literal(table_name)} AS table_name",
        "test_name",
        "IF(row_count = 0, 'pass', 'fail') AS status",
        "row_count",
        f"{literal(as_of)} AS checked_at",
        "details",
    )


def get_failing_rows(df: DataFrame, checks: Sequence[ConditionCheck]) -> DataFrame:
    """Return each failing row once per failed check, with the check's name in ``test_name``."""
    any_failure = " OR ".join(f"NOT ({check.condition})" for check in checks)
    failed_names = ", ".join(
        f"IF(NOT ({c.condition}), {literal(c.name)}, NULL)" for c in checks
    )
    return (
        df.filter(any_failure)
        .selectExpr(f"explode(array({failed_names})) AS test_name", "*")
        .filter("test_name IS NOT NULL")
    )
