"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest

from adledger.operators import relational
from adledger.operators.leads import attribute, reconcile
from adledger.queries.catalog import discover_queries
from adledger.sources.tables import split_by_platform
from tests.support import at, create_df, values

QUERIES = discover_queries()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def plan(spark, data_root, capsys):
    return lambda name: get_query_plan(
        QUERIES[name](spark, str(data_root / "sf0.001")), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        "validation_gate",
        "page_flatten",
        "api_quota_usage",
        "lead_attribution",
        "counselor_as_of",
        "dim_counselor_scd2",
        "leads_reconciled",
        "spend_enriched",
        "spend_pacing",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan, name):
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan(name)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(date,2026-03-25)" in plan("lookback_window")
    assert "EqualTo(platform,facebook)" in plan("insight_validate")
    columns = "platform:string,campaign_id:string,date:date,spend:decimal(12,4)"
    assert f"ReadSchema: struct<{columns}>" in plan("spend_anomaly")
    assert "notes" not in plan("stg_crm_leads")


def test_validity_filter_does_not_duplicate_parsing_or_casting(plan):
    plan_text = plan("staging_row")
    assert (plan_text.count("from_json("), plan_text.count("aggregate(")) == (1, 1)


@pytest.mark.parametrize("name", ["platform_adapter", "platform_faults"])
def test_all_platforms_are_read_in_one_scan(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("ReadSchema"), plan_text.count("from_json(")) == (1, 1)


def test_split_by_platform_enables_partition_pruning(spark, capsys):
    split = split_by_platform(
        spark.range(10).selectExpr("id", "string(id % 2) AS platform")
    )
    assert sorted(split.platforms) == ["0", "1"] and split.of("1").count() == 5
    assert re.search(
        r"PartitionFilters: .*feed#\d+ = 1", get_query_plan(split.of("1"), capsys)
    )


def test_lead_exports_are_partially_deduplicated_before_shuffle(plan):
    assert re.search(r"row_number\(\), 1, Partial", plan("stg_crm_leads"))


def test_skew_join_optimization_applies_against_aggregated_table(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "id"
    )
    joined = relational.lookup_join(
        df, relational.aggregate_by(df, ["k"], size="count(*)"), ["k"]
    )
    result = joined.selectExpr("max(size + id)")
    assert result.collect()[0][0] == 50_000 + 149_997
    assert "skew=true" in get_query_plan(result, capsys)


@pytest.mark.parametrize("step", ["attribute", "reconcile"])
def test_null_join_keys_do_not_cause_partition_skew(spark, configure, step):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    leads = spark.range(8_000, numPartitions=8).selectExpr(
        "id AS lead_id",
        "timestamp_seconds(id) AS created_at",
        "IF(id = 0, 'form', NULL) AS fb_lead_id",
        "IF(id = 1, '/?utm_campaign=spring', NULL) AS landing_url",
    )
    campaign = {"platform": "zalo", "campaign_id": "7"}
    form = campaign | {"fb_lead_id": "form", "submitted_at": at("2026-03-01")}
    forms = create_df(spark, "platform_leads", [form])
    ads = create_df(spark, "raw_ads", [campaign | {"campaign_name": "spring"}])
    result = (
        attribute(leads, forms, ads) if step == "attribute" else reconcile(forms, leads)
    )
    rows = result.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    assert len(rows) == 8_000 and rows.task.value_counts().max() < 2_000
    attributed_ids = values(result.where("campaign_id = '7'"), "lead_id")
    assert attributed_ids == ([0, 1] if step == "attribute" else [0])


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, configure, capsys, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 10_000)
    for row_count, expected in ((10, True), (1_000, False)):
        joined = spark.range(5).join(
            relational.broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined, capsys)) == expected
