"""Counselor office assignment history."""

from pyspark.sql import DataFrame

from adledger.operators.history import join_as_of, versions
from adledger.operators.relational import newest
from adledger.settings import UNKNOWN_OFFICE


def postings(counselor_history: DataFrame) -> DataFrame:
    """Return the most recently entered office assignment per counselor and ``valid_from``."""
    latest_changes = newest(
        counselor_history, ["counselor_id", "effective_at"], ["change_id"]
    )
    return latest_changes.selectExpr(
        "counselor_id", "effective_at AS valid_from", "office"
    )


def counselor_dimension(counselor_history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 counselor dimension, with one row per continuous office assignment."""
    return versions(postings(counselor_history), "counselor_id", "valid_from", "office")


def with_counselor_office(leads: DataFrame, office_assignments: DataFrame) -> DataFrame:
    """Add the counselor's ``office`` as of lead creation, and their ``current_office``.

    ``office_assignments`` can be either the counselor dimension or the output of :func:`postings`.
    A later transfer never changes the ``office`` of an earlier lead.
    """
    leads_with_office = join_as_of(
        leads, office_assignments, "counselor_id", "created_at", "office"
    )
    return leads_with_office.fillna(UNKNOWN_OFFICE, ["office", "current_office"])
