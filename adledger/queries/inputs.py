"""Access to input tables and the derived models shared across queries."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adledger.operators.batches import (
    get_accepted_totals,
    aggregate_batches,
    validate_batches,
)
from adledger.operators.counselors import postings
from adledger.operators.crm_facts import lead_fact, get_signed_contracts
from adledger.operators.leads import attribute, stage_leads
from adledger.operators.persons import assign_persons, deduplicate_leads
from adledger.operators.records import validate
from adledger.operators.spend import spend_fact, stage_ads, with_office
from adledger.session import materialize
from adledger.sources.inputs import read_input, repartition_for_parsing, stream_input
from adledger.sources.paging import normalize_account_ids

# Default timestamp that queries use for the daily run.
AS_OF = datetime(2026, 4, 1, 2, tzinfo=UTC)
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Inputs:
    """Input tables and derived models for one data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_input(self.spark, self.data_dir, name)

    def responses(self) -> DataFrame:
        """Read the recorded insights API responses and normalize their account IDs."""
        responses = repartition_for_parsing(
            self.table("api_responses"), self.data_dir, "api_responses"
        )
        return normalize_account_ids(responses)

    def records(self) -> DataFrame:
        """Read the archived raw records for all platforms."""
        return repartition_for_parsing(
            self.table("archive_records"), self.data_dir, "archive_records"
        )

    def record_stream(self) -> DataFrame:
        """Read the archived raw records as a stream."""
        return repartition_for_parsing(
            self.stream("archive_records"), self.data_dir, "archive_records"
        )

    def facebook_verdicts(self) -> DataFrame:
        """Return the validation result for each archived Facebook batch."""
        return validate_batches(aggregate_batches(validate(self.records())))

    def facebook_statements(self) -> DataFrame:
        """Return totals by fact key for each accepted Facebook batch."""
        batch_totals, _ = get_accepted_totals(validate(self.records()))
        return batch_totals

    def staged_ads(self, name: str = "raw_ads") -> DataFrame:
        """Build the ads staging model from the named input table."""
        return stage_ads(self.table(name))

    def spend(self) -> DataFrame:
        """Return staged ads with their office. Totals match the spend fact without its shuffle."""
        return with_office(self.staged_ads())

    def spend_fact(self, as_of: datetime = AS_OF) -> DataFrame:
        """Build the spend fact, for queries that need rows at the fact grain, not just totals."""
        return spend_fact(self.staged_ads(), as_of)

    def leads(self) -> DataFrame:
        """Build the CRM leads staging model."""
        return stage_leads(self.table("crm_leads"))

    def survivors(self) -> DataFrame:
        """Deduplicate staged leads to one per person."""
        return deduplicate_leads(self.leads())

    def survivors_and_contracts(self) -> tuple[DataFrame, DataFrame]:
        """Return one staged lead per person, and the signed contracts linked to each person."""
        resolved = materialize(assign_persons(self.leads()).drop("phone", "email"))
        contracts = get_signed_contracts(self.table("crm_contracts"), resolved)
        return resolved.filter("is_survivor"), contracts

    def credited(self, leads: DataFrame) -> DataFrame:
        """Attribute staged leads to a source and campaign."""
        return attribute(leads, self.table("platform_leads"), self.table("raw_ads"))

    def postings(self) -> DataFrame:
        """Return each counselor's office assignments with their effective start times."""
        return postings(self.table("counselor_history"))

    def lead_fact(self, survivors: DataFrame) -> DataFrame:
        """Build the lead fact from deduplicated leads."""
        forms = self.table("platform_leads")
        ads = self.table("raw_ads")
        return lead_fact(survivors, forms, ads, self.postings())
