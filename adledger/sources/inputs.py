"""Input tables and their explicit schemas. Schemas are never inferred from the data."""

from pyspark.sql import DataFrame, SparkSession

from adledger.sources.files import Folder

_LOADED_ADS_SCHEMA = """
    platform string, campaign_id string, campaign_name string, ad_set_id string,
    ad_set_name string, ad_id string, ad_name string, date date, spend decimal(12,4),
    impressions int, clicks int, leads int, loaded_at timestamp"""

_RESPONSES_SCHEMA = """
    response_id bigint, account_id string, run_at timestamp, after_cursor string,
    fetched_at timestamp, http_status int, body string"""

SCHEMAS = {
    "api_responses": _RESPONSES_SCHEMA,
    "crm_responses": _RESPONSES_SCHEMA,
    "archive_records": """
        record_id bigint, platform string, account_id string, extracted_at timestamp,
        payload string""",
    "raw_ads": _LOADED_ADS_SCHEMA,
    "raw_ads_next": _LOADED_ADS_SCHEMA,
    "crm_leads": """
        export_id bigint, lead_id bigint, exported_at timestamp, created_at timestamp,
        first_contact_at timestamp, phone string, phone_number string, email string,
        fb_lead_id string, landing_url string, counselor_id bigint, notes string""",
    "platform_leads": """
        fb_lead_id string, platform string, campaign_id string, ad_set_id string,
        submitted_at timestamp""",
    "crm_contracts": """
        contract_id bigint, lead_id bigint, contract_value decimal(14,2), signed_at timestamp""",
    "counselor_history": """
        change_id bigint, counselor_id bigint, office string, effective_at timestamp,
        recorded_at timestamp""",
    "ad_set_offices": """
        mapping_id bigint, platform string, campaign_id string, ad_set_id string, office string""",
    "campaign_budgets": """
        budget_id bigint, platform string, campaign_id string, budget_month date,
        budget decimal(14,2)""",
    "run_history": """
        run_id bigint, dag_id string, platform string, run_date date, started_at timestamp,
        finished_at timestamp, status string, rows_extracted bigint, rows_loaded bigint,
        archive_key string, error_message string""",
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in ``data_dir`` as the file or folder ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition an input of JSON text across all cores if its files yield too few splits.

    JSON compresses so well that a few megabytes take seconds to parse. Larger inputs already
    have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (
        Folder(df.sparkSession, input_path(data_dir, name)).size() / _MIN_SPLIT_BYTES
    )
    return (
        df.repartition(num_cores, df.columns[0]) if num_splits < num_cores / 2 else df
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 64 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, limiting the bytes processed per trigger."""
    if not Folder(spark, input_path(data_dir, name)).exists():
        raise FileNotFoundError(f"There is no input at {input_path(data_dir, name)}")
    # Using a glob lets the path refer to either a single file or a folder.
    pattern = input_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # By default Spark ignores files last modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
