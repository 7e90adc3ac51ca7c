"""Queries that build, merge and export the spend models from loaded ad rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.ratios import sum_money
from adledger.functions.sql import literal
from adledger.functions.times import month_start
from adledger.operators import campaigns, spend
from adledger.operators.changes import diff_consecutive_snapshots
from adledger.operators.checks import run_checks, staging_checks
from adledger.operators.relational import (
    with_columns,
    lookup_join,
    aggregate_by,
    union_all,
)
from adledger.plans.build import PUBLISHED_MODELS, build_models, write_data_dictionary
from adledger.plans.quality import evaluate_checks
from adledger.plans.spend_fact import SpendFact, restate_offices
from adledger.queries.inputs import AS_OF, ONE_DAY, Inputs
from adledger.session import materialize, new_scratch_path, create_isolated_session
from adledger.settings import LOOKBACK_DAYS, OFFICES
from adledger.sources.database import Database
from adledger.sources.tables import find_rewritten_partitions
from adledger.sources.warehouse import Warehouse


def create_initial_fact(inputs: Inputs, as_of: datetime) -> SpendFact:
    """Create a spend fact table populated with the initial load."""
    fact = SpendFact(Warehouse.empty(inputs.spark))
    fact.merge_load(inputs.staged_ads(), as_of)
    return fact


def _rebuild_table(name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.empty(df.sparkSession).table(name)
    table.overwrite(df)
    return table.read()


def stg_ads(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Publish cleaned ad rows as the ``stg_ads`` view. Failed checks are reported but drop no rows."""
    Inputs(spark, data_dir).staged_ads().createOrReplaceTempView("stg_ads")
    evaluate_checks(
        run_checks(spark.table("stg_ads"), "stg_ads", staging_checks(), as_of)
    )
    return spark.table("stg_ads")


def fct_ad_spend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return the fact table of daily spend per ad set, with its office and ratios."""
    return create_initial_fact(Inputs(spark, data_dir), as_of).read()


def fact_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write yesterday's fact table, upsert today's restated load, and return the result.

    Data quality checks run on the whole table after the upsert, and failures are reported.
    """
    inputs = Inputs(spark, data_dir)
    fact = create_initial_fact(inputs, as_of - ONE_DAY)
    fact.merge_load(inputs.staged_ads("raw_ads_next"), as_of)
    fact.check(as_of)
    return fact.read()


def idempotent_rerun(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, runs: int = 3
) -> DataFrame:
    """Merge the same load ``runs`` times and return the fact table's totals and changes per run."""
    inputs = Inputs(spark, data_dir)
    fact = create_initial_fact(inputs, as_of - ONE_DAY)
    incoming = inputs.staged_ads("raw_ads_next")
    sum_exprs = (f"{sum_money('spend')} AS spend", "coalesce(sum(leads), 0) AS leads")
    snapshots = [materialize(fact.read().drop("updated_at"))]
    totals = []
    listings = [fact.table.listing()]
    for run_no in range(1, runs + 1):
        fact.merge_load(incoming, as_of)
        listings.append(fact.table.listing())
        snapshots.append(materialize(fact.read().drop("updated_at")))
        totals.append(
            snapshots[-1].selectExpr(
                f"{run_no} AS run_no", "count(*) AS row_count", *sum_exprs
            )
        )
    # Diff only rewritten partitions: those with unchanged files are identical in every snapshot.
    # Detect them from file listings, since the merge itself is what is being audited.
    rewritten = find_rewritten_partitions(listings)
    changes = diff_consecutive_snapshots(
        [fact.table.within(snapshot, rewritten) for snapshot in snapshots]
    )
    return union_all(totals).join(
        changes.withColumnRenamed("state_no", "run_no"), "run_no"
    )


def lookback_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the raw ad rows within a run's attribution window, with their age."""
    return spend.filter_lookback_window(
        Inputs(spark, data_dir).table("raw_ads"), as_of.date(), days
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the next load's on-time and late rows against each platform's high-water mark."""
    inputs = Inputs(spark, data_dir)
    high_water_marks = spend.get_high_water_marks(inputs.staged_ads())
    return spend.summarize_late_rows(
        inputs.staged_ads("raw_ads_next"), high_water_marks
    )


def upsert_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which fact keys the next load would insert, replace or keep, without writing."""
    inputs = Inputs(spark, data_dir)
    existing = inputs.staged_ads()
    incoming = inputs.staged_ads("raw_ads_next")
    return spend.preview_upsert(
        existing, spend.drop_late_rows(incoming, spend.get_high_water_marks(existing))
    )


def staging_database_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run two consecutive daily loads into a database staging table and summarize it by platform."""
    database = database or Database.of_session(spark)
    for source_table in ("raw_ads", "raw_ads_next"):
        database.reload("staging_ads", Inputs(spark, data_dir).table(source_table))
    return aggregate_by(
        database.read(spark, "staging_ads", split_by="date"),
        ["platform"],
        row_count="count(*)",
        spend="CAST(coalesce(sum(spend), 0) AS decimal(22,4))",
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("impressions", "clicks", "leads")
        },
        first_date="min(date)",
        last_date="max(date)",
        name_bytes="coalesce(sum(octet_length(ad_name)), 0)",
    )


def spend_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fact row's office from the ad set mapping, falling back to the campaign name."""
    inputs = Inputs(spark, data_dir)
    resolved = spend.resolve_offices(
        inputs.spend_fact(), inputs.table("ad_set_offices")
    )
    return resolved.selectExpr(
        *spend.FACT_GRAIN, "office", "office_source", "spend", "leads"
    )


def campaign_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse campaign names and flag those that violate the naming convention."""
    return campaigns.parse_campaign_names(Inputs(spark, data_dir).table("raw_ads"))


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the campaign dimension: latest name, parsed name parts and active dates."""
    return _rebuild_table(
        "dim_campaign", campaigns.campaign_dimension(Inputs(spark, data_dir).spend())
    )


def dim_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured offices and the unknown office, each with its campaign count."""
    return campaigns.office_dimension(Inputs(spark, data_dir).spend())


def office_restatement(
    spark: SparkSession,
    data_dir: str,
    offices: Sequence[str] = (*OFFICES, "HCM+HN"),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the fact with the default offices, restate it with ``offices``, and summarize changes."""
    warehouse = Warehouse.empty(spark)
    fact = SpendFact(warehouse)
    fact.merge_load(Inputs(spark, data_dir).staged_ads(), as_of)
    warehouse.table("dim_office").overwrite(campaigns.office_dimension(fact.read()))
    # A load assigns one office per campaign name, so join on the name rather than row by row.
    before = fact.read().selectExpr("campaign_name", "office AS previous_office")
    before = materialize(before.distinct())
    restate_offices(warehouse, offices, as_of)
    sum_exprs = {metric: spend.METRIC_SUMS[metric] for metric in ("spend", "leads")}
    after = aggregate_by(
        with_columns(fact.read(), month=month_start("date")),
        ["month", "platform", "campaign_name", "office"],
        fact_rows="count(*)",
        **sum_exprs,
    )
    # Wrap the name in a struct to make the join null-safe.
    join_key = "struct(campaign_name)"
    return aggregate_by(
        lookup_join(
            with_columns(after, name=join_key),
            with_columns(before, name=join_key).drop("campaign_name"),
            ["name"],
        ),
        ["month", "platform", "previous_office", "office"],
        fact_rows="sum(fact_rows)",
        **sum_exprs,
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and test all models, and return the row count of each published model."""
    build_models(data_dir, Warehouse.empty(spark), as_of)
    return union_all(
        spark.table(model.published_name).selectExpr(
            f"{literal(model.name)} AS model",
            f"{literal(model.layout.layer)} AS layer",
            f"{literal(model.materialization)} AS materialization",
            "count(*) AS row_count",
        )
        for model in PUBLISHED_MODELS
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build all models, write the data dictionary from an isolated session, and return it."""
    warehouse = Warehouse.empty(spark)
    build_models(data_dir, warehouse, as_of)
    write_data_dictionary(Warehouse(create_isolated_session(spark), warehouse.root))
    return warehouse.table("data_dictionary").read()
