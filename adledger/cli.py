"""Command-line interface with one subcommand per job, callable from any scheduler.

A command exits with status 1 if it raises, a data quality check fails, or an ad pull or batch
fails to load. The remaining pulls and batches are loaded before it exits.
"""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.sql import literal, literal_list
from adledger.functions.times import in_date_range
from adledger.operators.platforms import ALL_PLATFORMS, Platform
from adledger.operators.relational import with_columns
from adledger.operators.spend import stage_ads
from adledger.plans import build as models
from adledger.plans import crm_load, extraction, from_source
from adledger.plans import refresh as ad_loads
from adledger.plans.quality import QualityReport
from adledger.plans.schema_versions import record_schema_versions
from adledger.plans.spend_fact import SpendFact, restate_offices
from adledger.queries.catalog import discover_queries
from adledger.reports.operations import last_updated
from adledger.session import session_builder
from adledger.settings import LOOKBACK_DAYS
from adledger.sources import paging, transport
from adledger.sources.archive import RawArchive
from adledger.sources.array_files import read_array_file_records
from adledger.sources.database import URL_SETTING, Database
from adledger.sources.exports import export_months
from adledger.sources.inputs import read_input, stream_input
from adledger.sources.warehouse import TABLE_LAYOUTS, Warehouse
from adledger.streaming import ads, alerts, leads

TOKEN_ENV_VAR = "ADLEDGER_API_TOKEN"

# Maps each stream name to its start function and input tables.
STREAMS = {
    "records": (ads.watch_records, "archive_records"),
    "leads": (leads.track_leads, "crm_leads"),
    "forms": (leads.count_forms, "platform_leads"),
    "matches": (leads.match_forms, "platform_leads", "crm_leads"),
    "runs": (alerts.watch_runs, "run_history"),
}

COMMANDS: dict[str, Callable] = {}

# Path options that are wrapped in a storage class before being passed to a command.
_STORAGE_CLASSES = {
    "archive": RawArchive,
    "crm_archive": RawArchive,
    "warehouse": Warehouse,
}


def command(job: Callable) -> Callable:
    """Register a command whose parameters are ``spark`` or keys of :func:`_argument_specs`.

    It may return a :class:`QualityReport`, or the number of pulls or batches that failed to load.
    """
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _build_account_runs(
    spark: SparkSession, accounts: Sequence[str], as_of: datetime
) -> DataFrame:
    account_expr = f"explode(array({literal_list(accounts)}))"
    return spark.sql(f"SELECT {account_expr} AS account_id, {literal(as_of)} AS run_at")


def _live_insights_source(url: str) -> paging.Source:
    insights = transport.insights_transport(url, os.environ[TOKEN_ENV_VAR])
    return partial(transport.fetch_responses, transport=insights)


def _read_recorded_insights(spark: SparkSession, data: str) -> DataFrame:
    return paging.normalize_account_ids(read_input(spark, data, "api_responses"))


def _show_failures(failures: DataFrame) -> int:
    failures.show(truncate=False)
    return failures.count()


@command
def daily(spark, url, accounts, archive, warehouse, lookback_days, offices, as_of):
    """Run the daily pipeline: load Facebook accounts from the live API into the spend fact."""
    runs = paging.normalize_account_ids(_build_account_runs(spark, accounts, as_of))
    source = _live_insights_source(url)
    return from_source.run_daily_pipeline(
        source, runs, archive, warehouse, as_of, lookback_days, offices
    )


@command
def daily_recorded(
    spark, data, archive, warehouse, first_day, last_day, lookback_days, offices, as_of
):
    """Run the daily pipeline on recorded pulls for a range of run dates."""
    runs = _read_recorded_insights(spark, data).filter(
        in_date_range("run_at", first_day, last_day)
    )
    source = paging.create_replay_source(runs)
    return from_source.run_daily_pipeline(
        source, runs, archive, warehouse, as_of, lookback_days, offices
    )


@command
def backfill(spark, url, ranges, archive, warehouse, as_of):
    """Backfill date ranges from the live API into the spend fact, regardless of their age."""
    renames = {"gap_start": "start_date", "gap_end": "end_date"}
    date_ranges = paging.normalize_account_ids(
        spark.read.parquet(ranges).withColumnsRenamed(renames)
    )
    pulls = paging.build_range_pulls(date_ranges, as_of)
    return from_source.backfill(
        _live_insights_source(url), pulls, archive, warehouse, as_of
    )


@command
def backfill_recorded(spark, data, start_date, end_date, archive, warehouse, as_of):
    """Backfill one date range from all recorded pulls into the spend fact."""
    responses = _read_recorded_insights(spark, data)
    runs = responses.selectExpr(*paging.PULL_KEY).distinct()
    pulls = with_columns(
        runs, start_date=literal(start_date), end_date=literal(end_date)
    )
    return from_source.backfill(
        paging.create_replay_source(responses), pulls, archive, warehouse, as_of
    )


@command
def fetch_ads(spark, url, accounts, archive, warehouse, lookback_days, as_of):
    """Fetch Facebook account data from the live insights API into the archive."""
    runs = paging.normalize_account_ids(_build_account_runs(spark, accounts, as_of))
    responses = _live_insights_source(url)(
        paging.build_daily_pulls(runs, lookback_days)
    )
    report = extraction.extract_ads(responses, archive, warehouse, lookback_days)
    return _show_failures(report.filter("status != 'success'"))


@command
def fetch_crm(spark, url, accounts, archive, warehouse, lookback_days, as_of):
    """Fetch live CRM leads into the archive. An outage is logged but does not fail the job."""
    headers = {"Authorization": f"Bearer {os.environ[TOKEN_ENV_VAR]}"}
    pulls = paging.build_daily_pulls(
        _build_account_runs(spark, accounts, as_of), lookback_days
    )
    crm_transport = transport.HttpTransport(url, headers=headers)
    responses = transport.fetch_responses(pulls, crm_transport, paging.CRM_API)
    extraction.extract_crm(responses, archive, warehouse).show(truncate=False)


@command
def extract(spark, data, archive, warehouse, lookback_days):
    """Archive the complete pulls from recorded Facebook responses."""
    responses = _read_recorded_insights(spark, data)
    report = extraction.extract_ads(responses, archive, warehouse, lookback_days)
    return _show_failures(report.filter("status != 'success'"))


@command
def store(spark, data, archive):
    """Archive raw batches that were fetched externally."""
    archive.append(read_input(spark, data, "archive_records"))


@command
def import_files(spark, files, platform, account, archive):
    """Archive a platform's existing JSON array files, one batch per file."""
    archive.append(read_array_file_records(spark, files, platform.name, account))


@command
def refresh(
    archive, warehouse, platforms, first_day, last_day, as_of, lookback_days=None
):
    """Load archived batches into the spend fact."""
    records = archive.read(
        first_day, last_day, [platform.name for platform in platforms]
    )
    return ad_loads.refresh(
        records, warehouse, as_of, platforms, lookback_days=lookback_days
    )


@command
def replay(archive, warehouse, platforms, first_day, last_day):
    """Rebuild the spend fact from the archive and show the rejected batches."""
    records = archive.read(
        first_day, last_day, [platform.name for platform in platforms]
    )
    return _show_failures(
        ad_loads.replay(records, warehouse, platforms, first_day, last_day)
    )


@command
def drift(archive, warehouse, first_day, last_day):
    """Record schema drift in each platform's raw fields."""
    record_schema_versions(archive.read(first_day, last_day), warehouse)


@command
def compact(archive, as_of):
    """Compact the archive's old daily partitions and list the folders eligible for expiry."""
    archive.compact(as_of.date())
    print(*archive.unused_folders(), sep="\n")


@command
def merge(spark, data, load, warehouse, lookback_days, as_of):
    """Merge a table of loaded ad rows into the spend fact."""
    fact = SpendFact(warehouse)
    fact.merge_load(stage_ads(read_input(spark, data, load)), as_of, lookback_days)
    return fact.check(as_of).store(warehouse)


@command
def set_offices(warehouse, offices, as_of):
    """Update the office list used by all jobs and restate the stored spend to match."""
    if SpendFact(warehouse).table.exists():
        return restate_offices(warehouse, offices, as_of)
    return warehouse.set_offices(offices)


@command
def load_crm(spark, data, crm_archive, warehouse, since, until, as_of):
    """Merge a period's counselor transfers and lead exports into the warehouse."""
    crm_load.load_transfers(
        read_input(spark, data, "counselor_history"), warehouse, since, until
    )
    if crm_archive:
        exports = extraction.parse_archived_exports(crm_archive.read())
    else:
        exports = read_input(spark, data, "crm_leads")
    fact = SpendFact(warehouse)
    forms = read_input(spark, data, "platform_leads")
    spend = fact.read() if fact.table.exists() else read_input(spark, data, "raw_ads")
    counselor_dim = warehouse.table("dim_counselor_scd2").read()
    crm_load.load_leads(
        exports, forms, spend, counselor_dim, warehouse, as_of, since, until
    )


@command
def build(data, warehouse, select, as_of):
    """Build, test and publish the warehouse models, along with their data dictionary."""
    report = models.build_models(data, warehouse, as_of, select)
    if select != "staging":
        models.write_data_dictionary(warehouse)
    return report


@command
def register(warehouse):
    """Register the warehouse tables in the session catalog."""
    print(*warehouse.register(), sep="\n")


@command
def export(warehouse, output):
    """Export the spend fact to monthly folders."""
    export_months(SpendFact(warehouse).read(), output or warehouse.root)


@command
def publish(spark, warehouse, tables):
    """Reload warehouse tables into the database configured by spark.adledger.jdbc.url."""
    database = Database(spark.conf.get(URL_SETTING))
    for name in tables:
        database.reload(name, warehouse.table(name).read())


@command
def status(warehouse, as_of):
    """Show when each job last ran and last succeeded."""
    last_updated(warehouse.table("pipeline_runs").read(), as_of).show(truncate=False)


@command
def follow(archive, warehouse, platforms, every):
    """Stream newly archived batches into the spend fact."""
    ads.refresh_from_archive(archive, warehouse, platforms, every).awaitTermination()


@command
def watch(spark, stream, data, warehouse, every):
    """Run a streaming query that updates a table as input files arrive."""
    start_stream, *tables = STREAMS[stream]
    inputs = (stream_input(spark, data, name) for name in tables)
    start_stream(*inputs, warehouse, every=every).awaitTermination()


@command
def run(spark, query, data, output, as_of):
    """Run a predefined query and show its first rows or write the full result to Parquet."""
    query_fn = discover_queries()[query]
    accepts_as_of = "as_of" in inspect.signature(query_fn).parameters
    result = (
        query_fn(spark, data, as_of=as_of) if accepts_as_of else query_fn(spark, data)
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)


def _platform(name: str) -> Platform:
    for platform in ALL_PLATFORMS:
        if platform.name == name:
            return platform
    raise argparse.ArgumentTypeError(f"unknown platform {name!r}")


def _argument_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each command parameter."""
    return {
        "data": dict(required=True, help="folder of the input tables"),
        "archive": dict(required=True, help="root folder of the raw archive"),
        "warehouse": dict(required=True, help="root folder of the warehouse"),
        "crm_archive": dict(
            help="archive that fetch-crm fills; default: the crm_leads table"
        ),
        "files": dict(required=True, help="root folder of the array files"),
        "platform": dict(required=True, type=_platform),
        "account": dict(required=True, help="account of the files whose name has none"),
        "tables": dict(
            required=True, nargs="+", choices=TABLE_LAYOUTS, metavar="TABLE"
        ),
        "output": dict(help="folder to write to"),
        "url": dict(
            required=True, help=f"endpoint with {{account}}; token in ${TOKEN_ENV_VAR}"
        ),
        "accounts": dict(required=True, nargs="+", help="ids of the accounts to pull"),
        "platforms": dict(
            nargs="+", type=_platform, default=ALL_PLATFORMS, help="default: all"
        ),
        "first_day": dict(
            type=date.fromisoformat, help="first run date; default: the earliest"
        ),
        "last_day": dict(
            type=date.fromisoformat, help="last run date; default: the latest"
        ),
        "start_date": dict(
            required=True, type=date.fromisoformat, help="first date to fetch"
        ),
        "end_date": dict(
            required=True, type=date.fromisoformat, help="last date to fetch"
        ),
        "ranges": dict(
            required=True, help="Parquet rows of account_id, start_date and end_date"
        ),
        "offices": dict(nargs="+", help="the offices from now on"),
        "since": dict(type=_instant, help="start of the period, included"),
        "until": dict(type=_instant, help="end of the period, left out"),
        "as_of": dict(
            type=_instant, default=datetime.now(UTC), help="run time; default: now"
        ),
        "lookback_days": dict(
            type=int, default=LOOKBACK_DAYS, help="days that may be restated"
        ),
        "load": dict(choices=("raw_ads", "raw_ads_next"), default="raw_ads"),
        "select": dict(choices=models.SELECTIONS, default="all"),
        "stream": dict(required=True, choices=STREAMS),
        "every": dict(
            help="interval such as '5 minutes'; default: stop when caught up"
        ),
        "query": dict(
            required=True, choices=sorted(discover_queries()), metavar="NAME"
        ),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    specs = _argument_specs()
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        parameters = inspect.signature(job).parameters
        for option in filter(specs.get, parameters):
            subparser.add_argument(f"--{option.replace('_', '-')}", **specs[option])
        defaults = {
            p.name: p.default for p in parameters.values() if p.default is not p.empty
        }
        subparser.set_defaults(job=job, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command specified by ``argv`` and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    job: Callable = args.pop("job")
    args["spark"] = spark = session_builder(f"adledger {job.__name__}").getOrCreate()
    for name, storage_cls in _STORAGE_CLASSES.items():
        if args.get(name):
            args[name] = storage_cls(spark, args[name])
    result = job(**{name: args[name] for name in inspect.signature(job).parameters})
    is_report = isinstance(result, QualityReport)
    if failed_count := result.unloaded if is_report else result:
        print(f"{failed_count} pulls or batches did not load", file=sys.stderr)
    return int(bool(failed_count) or is_report and not result.passed)
