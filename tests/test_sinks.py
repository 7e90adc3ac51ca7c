"""Tests for exports and the JDBC sink, using a database embedded in the test process."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from adledger.operators.spend import spend_fact
from adledger.sources.database import URL_SETTING, Database
from tests import awkward
from tests.support import at, day, create_df, collect_sorted, values


def test_reload_round_trips_rows_and_truncates_on_empty_input(spark):
    database = replace(Database.of_session(spark), connections=3)
    df = create_df(spark, "raw_ads", awkward.tables()["raw_ads"])
    assert database.reload("ads", df) == df.count()
    assert collect_sorted(database.read(spark, "ads", "date")) == collect_sorted(df)
    assert database.reload("ads", df.filter("false")) == 0
    assert database.read(spark, "ads", "date").dtypes == df.dtypes


def test_cluster_does_not_fall_back_to_embedded_database():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.of_session(cluster_session)


def test_reload_is_repeated_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = Database.of_session(spark)
    df = create_df(spark, "n int", [(1,), (2,)])
    original_jdbc = DataFrameWriter.jdbc
    load_attempts = []

    def duplicate_first_write(writer, url, table, mode, options):
        original_jdbc(writer, url, table, mode, options)
        if not load_attempts:
            original_jdbc(df.write, url, table, "append", options)
        load_attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert (database.reload("numbers", df), len(load_attempts)) == (2, 2)
