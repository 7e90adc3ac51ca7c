"""Build the warehouse models from their sources and publish them to the catalog.

A ``view`` is never stored, a ``table`` is rebuilt in full, and an ``incremental`` table is created
once and merged into afterwards. Models reference each other only by name. Once built, each is
registered in the catalog as ``<layer>.<name>``, so that any session can read it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.sql import literal, literal_list
from adledger.operators.campaigns import campaign_dimension, office_dimension
from adledger.operators.counselors import counselor_dimension
from adledger.operators.crm_facts import (
    build_contract_fact,
    lead_fact,
    get_signed_contracts,
)
from adledger.operators.leads import staged_leads_view
from adledger.operators.persons import IDENTITY_COLUMNS, assign_persons
from adledger.operators.relational import union_all
from adledger.operators.spend import staged_ads_view
from adledger.plans.quality import QualityReport, check_ad_models
from adledger.plans.spend_fact import SpendFact
from adledger.reports.acquisition import cpl_daily
from adledger.reports.spend import office_monthly
from adledger.session import materialize, run_concurrently
from adledger.sources.inputs import SCHEMAS, input_path, read_input
from adledger.sources.warehouse import (
    TABLE_LAYOUTS,
    TableLayout,
    Warehouse,
    register_external_table,
)

SOURCES = (
    "raw_ads",
    "crm_leads",
    "platform_leads",
    "counselor_history",
    "crm_contracts",
)


@dataclass(frozen=True)
class Model:
    """A model's name, materialization, upstream dependencies (``reads``) and definition.

    A view's definition takes one source table name and returns SQL. All others take DataFrames.
    """

    name: str
    materialization: str
    reads: tuple[str, ...]
    define: Callable | None
    needs_offices: bool = False

    @property
    def layout(self) -> TableLayout:
        """The model's layer and storage layout."""
        return TABLE_LAYOUTS.get(self.name, TableLayout("raw"))

    @property
    def published_name(self) -> str:
        """The model's qualified name in the catalog."""
        return f"{self.layout.layer}.{self.name}"


def _build_persons(leads: DataFrame) -> DataFrame:
    # Identity resolution scans and shuffles its input twice, so select only the identity columns.
    assignments = assign_persons(materialize(leads.selectExpr(*IDENTITY_COLUMNS)))
    return materialize(
        assignments.selectExpr("lead_id", "person_id", "is_survivor", "lead_count")
    )


def _build_lead_fact(
    leads: DataFrame,
    persons: DataFrame,
    forms: DataFrame,
    spend: DataFrame,
    stays: DataFrame,
) -> DataFrame:
    # Both sides have one row per lead, so there is no key skew. Staging already partitions leads by
    # lead_id, and a plain equi-join can reuse that partitioning.
    return lead_fact(
        leads.join(persons.filter("is_survivor"), "lead_id"), forms, spend, stays
    )


def _build_contract_fact(
    contracts: DataFrame, persons: DataFrame, leads: DataFrame
) -> DataFrame:
    return build_contract_fact(get_signed_contracts(contracts, persons), leads)


STAGING = (
    Model("stg_ads", "view", ("raw_ads",), staged_ads_view),
    Model("stg_crm_leads", "view", ("crm_leads",), staged_leads_view),
)

# The spend fact has no definition here because the rows it loads depend on its existing contents.
SPEND_FACT = Model("fct_ad_spend", "incremental", ("stg_ads",), None)

MARTS = (
    SPEND_FACT,
    Model("int_persons", "intermediate", ("stg_crm_leads",), _build_persons),
    Model("dim_counselor_scd2", "table", ("counselor_history",), counselor_dimension),
    Model(
        "dim_campaign",
        "table",
        ("fct_ad_spend",),
        campaign_dimension,
        needs_offices=True,
    ),
    Model(
        "dim_office", "table", ("fct_ad_spend",), office_dimension, needs_offices=True
    ),
    Model(
        "fct_leads",
        "incremental",
        (
            "stg_crm_leads",
            "int_persons",
            "platform_leads",
            "fct_ad_spend",
            "dim_counselor_scd2",
        ),
        _build_lead_fact,
    ),
    Model(
        "fct_contracts",
        "incremental",
        ("crm_contracts", "int_persons", "fct_leads"),
        _build_contract_fact,
    ),
    Model("rpt_cpl_daily", "incremental", ("fct_ad_spend", "fct_leads"), cpl_daily),
    Model("rpt_office_monthly", "incremental", ("fct_ad_spend",), office_monthly),
)

SELECTIONS = {"staging": STAGING, "marts": MARTS, "all": STAGING + MARTS}
PUBLISHED_MODELS = [
    model for model in SELECTIONS["all"] if model.materialization != "intermediate"
]


def build_models(
    data_dir: str, warehouse: Warehouse, as_of: datetime, select: str = "all"
) -> QualityReport:
    """Build and publish ``staging``, ``marts`` or ``all`` models, then run and log their checks.

    Models whose dependencies are ready are built concurrently. Staging views cost nothing to build,
    so they are always published. Failed checks do not stop the build.
    """
    spark = warehouse.spark
    relations = {name: read_input(spark, data_dir, name) for name in SOURCES}
    relations |= {
        model.name: _create_view(model, data_dir, warehouse) for model in STAGING
    }
    while pending_models := [
        model for model in SELECTIONS[select] if model.name not in relations
    ]:
        ready_tasks = {
            model.name: partial(
                _build_table,
                model,
                [relations[dep] for dep in model.reads],
                warehouse,
                as_of,
            )
            for model in pending_models
            if relations.keys() >= set(model.reads)
        }
        relations |= zip(ready_tasks, run_concurrently(spark, *ready_tasks.values()))

    ad_models = (
        relations["raw_ads"],
        relations["stg_ads"],
        relations.get(SPEND_FACT.name),
    )
    report = check_ad_models(*ad_models, as_of, warehouse.offices()).store(warehouse)
    warehouse.register()
    return report


def describe_models(spark: SparkSession) -> DataFrame:
    """Profile the published models in the catalog: data type, row and null counts per column."""

    def describe_model(model: Model) -> DataFrame:
        df = spark.table(model.published_name).drop(*model.layout.storage_columns)
        stack_args = ", ".join(
            f"{literal_list([name, data_type])}, count(*), count_if({name} IS NULL)"
            for name, data_type in df.dtypes
        )
        aliases = "(column_name, data_type, row_count, null_count)"
        column_stats = df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS {aliases}"
        )
        return column_stats.selectExpr(
            f"{literal(model.published_name)} AS table_name", "*"
        )

    return union_all(map(describe_model, PUBLISHED_MODELS))


def write_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Overwrite, publish and return ``meta.data_dictionary``."""
    dictionary = warehouse.table("data_dictionary")
    dictionary.overwrite(describe_models(warehouse.spark))
    warehouse.register(only=["data_dictionary"])
    return dictionary.read()


def _create_view(model: Model, data_dir: str, warehouse: Warehouse) -> DataFrame:
    [source], spark = model.reads, warehouse.spark
    table = f"{warehouse.database(model.layout.layer)}.{source}"
    register_external_table(spark, table, SCHEMAS[source], input_path(data_dir, source))
    spark.sql(f"CREATE OR REPLACE VIEW {model.published_name} AS {model.define(table)}")
    return spark.table(model.published_name)


def _build_table(
    model: Model, inputs: list[DataFrame], warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    if model is SPEND_FACT:
        fact = SpendFact(warehouse)
        fact.merge_load(*inputs, as_of)
        return fact.read()
    model_kwargs = {"offices": warehouse.offices()} if model.needs_offices else {}
    df = model.define(*inputs, **model_kwargs)
    if model.materialization == "intermediate":
        return df
    table = warehouse.table(model.name)
    if model.materialization == "incremental":
        table.sync(df)
    else:
        table.overwrite(df)
    return table.read()
