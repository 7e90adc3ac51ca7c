"""Each stream gives its batch answer however its input is ordered, cut, stopped and replayed."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from adledger.operators.platforms import FACEBOOK
from adledger.operators.records import filter_by_platform
from adledger.plans.spend_fact import SpendFact
from adledger.queries.definitions import get_query_sql
from adledger.queries.inputs import AS_OF
from adledger.sources.inputs import stream_input
from adledger.streaming import ads, alerts, leads, runner
from tests import awkward
from tests.support import (
    Stop,
    assert_results_equal,
    day,
    create_df,
    write_input_file,
    run_sql,
)

TABLES = awkward.tables(seed=2)
NUM_BATCHES = 3

# Each stream's inputs, how it starts, and how its result is read.
STREAMS = {
    "stream_validate": (
        ["archive_records"],
        lambda records, warehouse: ads.watch_records(records, warehouse, [FACEBOOK]),
        lambda warehouse: ads.daily_outcomes(warehouse).drop("platform"),
    ),
    "stream_form_leads": (
        ["platform_leads"],
        leads.count_forms,
        lambda warehouse: warehouse.table("form_leads_daily").read(),
    ),
    "stream_crm_leads": (
        ["crm_leads"],
        leads.track_leads,
        lambda warehouse: leads.tracked_leads(warehouse).read(),
    ),
    "stream_lead_reconcile": (
        ["platform_leads", "crm_leads"],
        leads.match_forms,
        lambda warehouse: warehouse.table("form_matches").read(),
    ),
    "stream_stale_alerts": (
        ["run_history"],
        alerts.watch_runs,
        lambda warehouse: alerts.stale_periods(warehouse, AS_OF),
    ),
}


@pytest.fixture
def drain(monkeypatch):
    """Run a stream to its end. Its second micro-batch stops after writing, and so runs twice."""
    stopped = []

    def start_unreliably(stream, merge, *settings):
        def merge_then_stop(batch, number):
            assert batch.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            merge(batch, number)
            if number == 1 and not stopped:
                stopped.append(number)
                raise Stop

        return runner.start(stream, merge_then_stop, *settings)

    def run(start):
        try:
            start().awaitTermination()
        except StreamingQueryException as error:
            assert Stop.__name__ in str(error)
            start().awaitTermination()

    for module in (ads, alerts, leads):
        monkeypatch.setattr(module, "start", start_unreliably)
    yield run
    assert stopped


@pytest.mark.parametrize("name", STREAMS)
def test_stream_equals_its_statement(spark, tmp_path, warehouse, drain, name):
    tables, start, read = STREAMS[name]
    draw = random.Random(3)
    shuffled = {
        table: draw.sample(TABLES[table], len(TABLES[table])) for table in tables
    }
    for piece in range(NUM_BATCHES):
        for table, rows in shuffled.items():
            write_input_file(tmp_path, table, rows[piece::NUM_BATCHES])
        drain(
            lambda: start(
                *(stream_input(spark, tmp_path, table) for table in tables), warehouse
            )
        )
    assert_results_equal(
        read(warehouse).toArrow(), run_sql(get_query_sql(name), tmp_path)
    )

    if name == "stream_validate":
        invalid = f"""SELECT record_id, payload, errors FROM ({get_query_sql("insight_validate")})
                      JOIN archive_records USING (record_id) WHERE NOT is_valid"""
        kept = (
            warehouse.table("rejected_records")
            .read()
            .select("record_id", "payload", "errors")
        )
        assert_results_equal(kept.toArrow(), run_sql(invalid, tmp_path))


def test_following_the_archive_equals_a_replay(
    spark, tmp_path, archive, warehouse, drain
):
    write_input_file(tmp_path, "archive_records", TABLES["archive_records"])
    records = filter_by_platform(
        create_df(spark, "archive_records", TABLES["archive_records"]), FACEBOOK
    )
    for piece in range(NUM_BATCHES):
        archive.append(
            records.filter(
                f"pmod(hash(account_id, extracted_at), {NUM_BATCHES}) = {piece}"
            )
        )
        if piece == 1:
            archive.compact(day("2026-04-01"))
        drain(lambda: ads.refresh_from_archive(archive, warehouse, [FACEBOOK]))
    assert_results_equal(
        SpendFact(warehouse).read().toArrow(),
        run_sql(get_query_sql("raw_replay"), tmp_path),
    )


def test_a_missing_input_is_an_error_rather_than_an_idle_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run_history"):
        stream_input(spark, tmp_path, "run_history")
