"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from adledger.models import conversion
from adledger.models.forecast import forecast_spend
from adledger.models.response import fit_lead_response
from adledger.queries import estimates as queries
from adledger.queries.definitions import inline_dependencies
from adledger.queries.inputs import Inputs
from adledger.reports.estimates import active_ads, shared_contacts
from adledger.reports.spend import campaign_days
from tests.support import at, day, create_df, run_sql, collect_sorted


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


def run_exact_query(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(inline_dependencies(sql), data_dir).to_pylist()
    ]


def assert_within_rank_error(estimates, sorted_values):
    size = len(sorted_values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * size), 1)
        max_rank = min(math.ceil((quantile + 0.005) * size), size)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_speed_to_lead_percentiles_are_within_half_percent_rank_error(spark, folder):
    sql = """
        SELECT office, date_trunc('month', created_at)::DATE,
               list_sort(list((epoch_us(first_contact_at) - epoch_us(created_at)) / 1e6))
        FROM stg_crm_leads JOIN counselor_as_of USING (lead_id, created_at)
        WHERE first_contact_at >= created_at GROUP BY ALL"""
    actual = collect_sorted(queries.speed_to_lead_approx(spark, str(folder)))
    for row, (*key, wait_seconds) in zip(
        actual, sorted(run_exact_query(sql, folder)), strict=True
    ):
        assert row[:3] == (*key, len(wait_seconds))
        assert_within_rank_error(row[3:], wait_seconds)


def test_cpl_percentiles_are_within_half_percent_rank_error(spark, folder):
    sql = """SELECT platform, office, list(cpl ORDER BY cpl)
             FROM fct_ad_spend WHERE cpl IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted(queries.cpl_quantiles_approx(spark, str(folder)))
    for row, (*key, costs) in zip(
        actual, sorted(run_exact_query(sql, folder)), strict=True
    ):
        assert (*row[:4], row[-1]) == (*key, len(costs), costs[0], costs[-1])
        assert_within_rank_error(row[4:7], costs)


def test_distinct_ad_counts_are_within_five_percent_at_every_rollup_level(
    spark, folder
):
    sql = """
        SELECT platform, ['day', 'month', NULL, 'all'][grouping(month, date) + 1],
               coalesce(date, month), count(*), count(DISTINCT ad_id)
        FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM raw_ads)
        WHERE date IS NOT NULL AND ad_id IS NOT NULL AND impressions > 0
        GROUP BY platform, ROLLUP (month, date)"""
    actual = collect_sorted(queries.active_ads_approx(spark, str(folder)))
    for row, (*exact_fields, ad_count) in zip(
        actual, sorted(run_exact_query(sql, folder)), strict=True
    ):
        assert row == (*exact_fields, pytest.approx(ad_count, rel=0.05))


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    columns = ("'zalo' AS platform", "DATE '2026-03-01' AS date", "1 AS impressions")
    ads = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id) AS ad_id", *columns
    )
    estimates = collect_sorted(active_ads(ads), "active_ads")
    assert estimates == [(pytest.approx(200_000, rel=0.05),)] * 3
    assert estimates == collect_sorted(
        active_ads(ads.union(ads).repartition(7)), "active_ads"
    )


def test_shared_contacts_are_exactly_those_meeting_frequency_threshold(spark):
    # Synthetic phones: a long tail of unique values, one at the threshold and one just below it.
    phones = [*map(str, range(1, 3962)), *["at"] * 20, *["under"] * 19]
    leads = list(zip(phones, ["placeholder", None, None, None] * 1000))
    result = shared_contacts(
        create_df(spark, "phone string, email string", leads).repartition(5)
    )
    assert collect_sorted(result) == [
        ("email", "placeholder", 1000),
        ("phone", "at", 20),
    ]


def test_response_fit_is_exact_for_flat_linear_and_constant_spend_data(spark):
    points = {
        "flat": [(1, 0), (2, 1), (3, 0)],
        "line": [(1, 3), (3, 7)],
        "one": [(4, 1), (4, 2)],
    }
    rows = [
        (name, "HN", Decimal(x) / 10, y)
        for name, samples in points.items()
        for x, y in samples
    ]
    schema = "platform string, office string, spend decimal(22,2), leads bigint"
    fits = fit_lead_response(create_df(spark, schema, rows))
    assert collect_sorted(fits, "platform", "slope", "r_squared", "marginal_cpl") == [
        ("flat", 0, 0, None),
        ("line", 20, 1, 0.05),
        ("one", None, None, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_week_mean(spark, data_root, scale):
    forecast = (
        queries.spend_forecast(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    actual = forecast.actual_spend.astype(float)
    assert (
        np.isfinite(forecast.forecast_spend).all()
        and (forecast.forecast_spend >= 0).all()
    )
    assert set(Counter(zip(forecast.platform, forecast.campaign_id)).values()) == {7}
    assert (forecast.forecast_spend - actual).abs().sum() < (
        forecast.baseline_spend - actual
    ).abs().sum()

    sql = "SELECT sum(spend) FROM campaign_days WHERE date BETWEEN '2026-03-18' AND '2026-03-24'"
    [(previous_week_spend,)] = run_exact_query(sql, data_root / scale)
    assert forecast.baseline_spend.sum() == pytest.approx(float(previous_week_spend))


def test_forecast_does_not_leak_future_data(spark, data_root):
    daily_spend = campaign_days(Inputs(spark, data_root / "sf0.01").spend())
    start = day("2026-03-25")
    columns = ("platform", "campaign_id", "date", "forecast_spend")
    expected = forecast_spend(daily_spend.where("date < '2026-03-25'"), start)
    assert collect_sorted(
        forecast_spend(daily_spend, start), *columns
    ) == collect_sorted(expected, *columns)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lead_score_auc_exceeds_source_conversion_rate_baseline(
    spark, data_root, scale
):
    sql = """
        SELECT lead_id, avg(if(created_at < '2026-02-01', signed::INT, NULL))
                            OVER (PARTITION BY source_type) AS rate
        FROM (SELECT *, EXISTS (FROM crm_contracts c WHERE c.lead_id = l.lead_id
                                AND signed_at IS NOT NULL) AS signed FROM stg_crm_leads l)
        JOIN lead_attribution USING (lead_id) QUALIFY created_at >= '2026-02-01'"""
    rates = dict(run_exact_query(sql, data_root / scale))
    scored = (
        queries.lead_conversion_model(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    assert sorted(scored.lead_id) == sorted(rates) and scored.score.between(0, 1).all()
    baseline_auc = roc_auc(scored.lead_id.map(rates), scored.signed)
    assert roc_auc(scored.score, scored.signed) >= baseline_auc + 0.05


def test_model_trained_on_empty_data_is_saved_and_returns_neutral_score(
    spark, tmp_path
):
    schema = """created_at timestamp, first_contact_at timestamp, source_type string,
                platform string, office string, email string, phone string, signed boolean"""
    conversion.train(create_df(spark, schema, []), str(tmp_path / "model"))
    new_lead = create_df(
        spark, schema, [{"created_at": at("2026-03-01"), "source_type": "unheard of"}]
    )
    assert collect_sorted(
        conversion.score(new_lead, str(tmp_path / "model")), "score"
    ) == [(0.5,)]
