"""Merge-on-read tables that keep the latest row per key, for sparse updates across all history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from adledger.operators.relational import (
    broadcast_if_small,
    newest,
    semi_join,
    anti_join,
)
from adledger.sources.tables import Table

# Compact the changes once they exceed this fraction of the base table or this number of files.
FOLD_SHARE, FOLD_FILES = 0.2, 500


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``base`` table plus a ``changes`` log, resolved to the highest ``version`` per key.

    Loads are append-only, so their cost scales with the batch size. Reloading rows is idempotent.
    """

    base: Table
    changes: Table
    key: Sequence[str]
    version: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has ever been loaded."""
        return self.base.exists()

    def read(self) -> DataFrame:
        """Return the latest row per key. Only keys with pending changes are deduplicated."""
        if not self.changes.exists():
            return self.base.read()
        base = self.base.read()
        changes = self.changes.read()
        changed_keys = broadcast_if_small(changes.selectExpr(*self.key).distinct())
        candidates = semi_join(base, changed_keys, self.key).unionByName(changes)
        return anti_join(base, changed_keys, self.key).union(
            newest(candidates, self.key, self.version)
        )

    def add(self, df: DataFrame) -> None:
        """Load ``df``, which must have unique keys."""
        if not self.exists():
            self.base.overwrite(df)
            return
        self.changes.append(df.hint("rebalance"))
        changes = self.changes.read()
        has_too_many_files = len(changes.inputFiles()) > FOLD_FILES
        # Counting reads only the file footers.
        if (
            has_too_many_files
            or changes.count() > FOLD_SHARE * self.base.read().count()
        ):
            self.fold()

    def fold(self) -> None:
        """Upsert the changes into the base table and clear them. Safe to rerun if interrupted."""
        if self.changes.exists():
            changes = self.changes.read()
            self.base.upsert(
                newest(changes, self.key, self.version), self.key, self.version
            )
            self.changes.overwrite(changes.limit(0))
