"""Test each report on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from adledger.operators.spend import spend_fact, stage_ads
from adledger.reports import acquisition, data_quality, restatements, sales
from adledger.reports import spend as dashboards
from adledger.session import materialize
from tests.support import at, day, create_df, collect_sorted

AS_OF = at("2026-04-01 02:00")
JAN = "2026-01-01"
FEB = "2026-02-01"
APR = "2026-04-01"


def collect_normalized_rows(df, *columns):
    """Collect sorted rows, converting dates to strings and decimals to floats."""
    converters = {date: str, Decimal: float}
    rows = collect_sorted(df, *columns)
    return [tuple(converters.get(type(v), lambda x: x)(v) for v in row) for row in rows]


def ads(spark, rows):
    columns = (
        "platform",
        "campaign_id",
        "campaign_name",
        "impressions",
        "clicks",
        "leads",
    )
    typed_rows = [
        dict(
            zip(columns, rest),
            date=date_str and day(date_str),
            spend=amount and Decimal(amount),
            ad_id="1",
        )
        for date_str, amount, *rest in rows
    ]
    return create_df(spark, "raw_ads", typed_rows)


def build_spend_fact(spark, rows):
    return spend_fact(stage_ads(ads(spark, rows)), AS_OF)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("2026-01-31", "10.01", "fb", "a", "x_old_HN", 1000, 10, 2),
        ("2026-02-01", "30", "fb", "a", "x_new_HN", 2000, 10, 0),
        ("2026-02-14", "9.99", "fb", "a", "x_new_HN", 0, 0, 1),
        ("2026-04-01", "0", "fb", "a", "x_new_HN", 0, 0, 0),
        (None, "150", "gg", None, "nameless", 8, 1, 1),
    ]
    return materialize(build_spend_fact(spark, rows))


@pytest.fixture(scope="module")
def persons(spark):
    # The second lead's created_at falls in February in UTC but January in the session time zone.
    rows = [
        ("01-31 10:00:00", "01-31 10:00:00", "form", "fb", "a", 7, "HN", 2, "300"),
        ("02-01 00:00:00", "02-01 00:00:10", "website", "fb", "a", 7, "HN", 0, "0"),
        ("02-02 00:00:00", "02-02 00:01:50", "form", "fb", "b", 7, "HN", 0, "0"),
        ("02-03 00:00:00", None, "organic", None, None, 7, "HN", 0, "0"),
        ("02-03 00:00:00", None, "organic", None, None, 7, "DN", 1, "-5"),
        ("02-04 00:00:00", "02-03 23:59:59", "organic", None, None, None, "DN", 0, "0"),
    ]
    schema = """created_at timestamp, first_contact_at timestamp, source_type string,
        platform string, campaign_id string, counselor_id long, office string, contracts long,
        contract_value decimal(22,2)"""
    typed_rows = [
        (
            at(f"2026-{created_at}"),
            contacted_at and at(f"2026-{contacted_at}"),
            *rest,
            Decimal(contract_value),
        )
        for created_at, contacted_at, *rest, contract_value in rows
    ]
    return create_df(spark, schema, typed_rows)


def test_ratios_are_computed_from_sums_and_rounded_half_up(fact):
    assert collect_normalized_rows(dashboards.cpl_by_campaign(fact)) == [
        ("fb", "a", "x_new_HN", 50, 3000, 20, 3, 16.67, 0.6667),
        ("gg", None, None, 150, 8, 1, 1, 150, 12.5),
    ]
    monthly_df = dashboards.office_monthly(fact)
    assert collect_normalized_rows(
        monthly_df, "office", "month", "campaigns", "cpl", "ctr_pct"
    ) == [
        ("HN", JAN, 1, 5.01, 1),
        ("HN", FEB, 1, 39.99, 0.5),
        ("HN", APR, 1, None, None),
        ("UNKNOWN", None, 0, 150, 12.5),
    ]
    shares = collect_normalized_rows(
        dashboards.compare_platforms(fact), "platform", "spend_share_pct"
    )
    assert shares == [("fb", 25), ("gg", 75)]


def test_summary_levels_reconcile_and_null_month_is_distinct_from_total(fact):
    summary_df = dashboards.executive_summary(fact)
    expected_totals = [
        (level, 200) for level in ("month", "office", "platform", "total")
    ]
    assert (
        collect_normalized_rows(summary_df.groupBy("level").sum("spend"))
        == expected_totals
    )
    null_keys_df = summary_df.filter("month IS NULL AND office IS NULL")
    assert collect_normalized_rows(null_keys_df, "level", "spend") == [
        ("month", 150),
        ("total", 200),
    ]


def test_top_campaigns_break_ties_by_id_and_report_share_of_total_campaign_spend(spark):
    spend_by_campaign = {
        "9": "20",
        "10": "20",
        "c": "40",
        "d": "10",
        "e": "5",
        "f": "5",
        None: "900",
    }
    fact_df = build_spend_fact(
        spark,
        [
            (JAN, amount, "fb", campaign_id, "x_x_DN")
            for campaign_id, amount in spend_by_campaign.items()
        ],
    )
    top_rows = collect_normalized_rows(
        dashboards.top_campaigns(fact_df),
        "spend_rank",
        "campaign_id",
        "spend_share_pct",
    )
    assert top_rows == [
        (1, "c", 40),
        (2, "10", 20),
        (3, "9", 20),
        (4, "d", 10),
        (5, "e", 5),
    ]


def test_pacing_resets_monthly_and_uses_latest_budget(spark, fact):
    entries = [(JAN, 0), (FEB, 999), ("2026-02-20", 280)]
    budgets = [
        (i, "fb", "a", day(month), Decimal(amount))
        for i, (month, amount) in enumerate(entries)
    ]
    pacing_df = dashboards.pacing(fact, create_df(spark, "campaign_budgets", budgets))
    assert collect_normalized_rows(
        pacing_df, "date", "mtd_spend", "budget", "round(pace, 4)"
    ) == [
        ("2026-01-31", 10.01, 0, None),
        (FEB, 30, 280, 3),
        ("2026-02-14", 39.99, 280, 0.2856),
        (APR, 0, None, None),
    ]


def test_month_over_month_compares_only_consecutive_months(fact):
    columns = (
        "month",
        "spend_change",
        "round(spend_change_pct, 1)",
        "leads_change_pct",
    )
    assert collect_normalized_rows(dashboards.month_over_month(fact), *columns) == [
        (JAN, None, None, None),
        (FEB, 29.98, 299.5, -50),
        (APR, None, None, None),
    ]


def test_spike_must_exceed_threshold_from_previous_seven_calendar_days(spark):
    spend_by_day = {1: "0.10", 2: "0.10", 3: "0.10", 9: "0.11", 17: "500"}
    fact_df = build_spend_fact(
        spark,
        [(f"2026-01-{n:02}", amount, "fb", "a") for n, amount in spend_by_day.items()],
    )
    spikes_df = dashboards.detect_spikes(fact_df)
    assert collect_normalized_rows(
        spikes_df, "day(date)", "baseline_days", "threshold", "is_spike"
    ) == [
        (1, 0, None, False),
        (2, 1, None, False),
        (3, 2, 0.1, False),
        (9, 2, 0.1, True),
        (17, 0, None, False),
    ]


def test_crm_cpl_keeps_unmatched_spend_and_leads(fact, persons):
    metric_columns = ("spend", "crm_leads", "platform_cpl", "crm_cpl")
    assert collect_normalized_rows(
        acquisition.cpl_monthly(fact, persons), "month", "campaign_id", *metric_columns
    ) == [
        (None, None, 150, 0, 150, None),
        (JAN, "a", 10.01, 1, 5.01, 10.01),
        (FEB, "a", 39.99, 1, 39.99, 39.99),
        (FEB, "b", 0, 1, None, 0),
        (APR, "a", 0, 0, None, None),
    ]
    daily_df = acquisition.cpl_daily(fact, persons).filter("month(date) = 2")
    assert collect_normalized_rows(daily_df, "day(date)", *metric_columns) == [
        (1, 30, 1, None, 30),
        (2, 0, 1, None, 0),
        (14, 9.99, 0, 9.99, None),
    ]


def test_lead_count_gap_reports_unsynced_forms_and_duplicates(spark, fact):
    key_schema = "platform string, campaign_id string"
    rows = [
        ("fb", "a", True),
        ("fb", "a", False),
        ("fb", "b", True),
        ("fb", None, True),
    ]
    forms_df = create_df(spark, f"{key_schema}, is_synced boolean", rows)
    leads_df = create_df(spark, f"{key_schema}, is_survivor boolean", rows)
    assert collect_normalized_rows(
        acquisition.lead_count_gap(fact, forms_df, leads_df)
    ) == [
        ("fb", "a", 3, 2, 1, 2, 1, 1, 2),
        ("fb", "b", 0, 1, 0, 1, 0, 1, -1),
    ]


def test_lead_and_contract_joins_do_not_fan_out_spend(spark, fact, persons):
    assert collect_normalized_rows(acquisition.campaign_return(fact, persons)) == [
        ("fb", "a", 50, 2, 2, 300, 25, 6),
        ("fb", "b", 0, 1, 0, 0, None, None),
    ]
    contract_rows = [("HN", at(APR), Decimal(300)), ("HN", at(APR), None)]
    contracts_df = create_df(
        spark,
        "office string, signed_at timestamp, contract_value decimal(9,2)",
        contract_rows,
    )
    assert collect_normalized_rows(
        acquisition.office_scorecard(fact, persons, contracts_df)
    ) == [
        ("DN", FEB, 0, 2, 0, 0, 0, None),
        ("HN", JAN, 10.01, 1, 1, 0, 0, 10.01),
        ("HN", FEB, 39.99, 3, 2, 0, 0, 20),
        ("HN", APR, 0, 0, 0, 2, 300, None),
        ("UNKNOWN", None, 150, 0, 0, 0, 0, None),
    ]


def test_speed_to_lead_includes_zero_and_excludes_negative_response_times(persons):
    # Response times in HN are 0, 10 and 110 seconds; the 90th percentile lies at position 1.8.
    assert collect_normalized_rows(sales.speed_to_lead(persons)) == [
        ("DN", 2, 1, 1, None, None, None),
        ("HN", 4, 1, 0, 40, 10, pytest.approx(90)),
    ]


def test_lead_converts_once_and_conversion_implies_contact(persons):
    assert collect_normalized_rows(sales.counselor_performance(persons)) == [
        (None, "DN", 1, 0, 0, 0, 0),
        (7, "DN", 1, 1, 1, -5, 1),
        (7, "HN", 4, 1, 2, 300, 0.25),
    ]
    assert collect_normalized_rows(
        sales.funnel(persons).filter("source_type = 'organic'")
    ) == [
        (FEB, "DN", "organic", 2, 2, 1, 1, 0.5),
        (FEB, "HN", "organic", 1, 0, 0, 0, None),
    ]


def test_unattributed_share_and_sync_rate_use_utc_dates(spark, persons):
    assert collect_normalized_rows(sales.unattributed_share(persons)) == [
        ("DN", FEB, 2, 2, 100),
        ("HN", JAN, 1, 0, 0),
        ("HN", FEB, 3, 1, pytest.approx(100 / 3)),
    ]
    rows = [("fb", at(FEB), True), ("fb", at(f"{FEB} 23:59"), False)]
    forms_df = create_df(
        spark, "platform string, submitted_at timestamp, is_synced boolean", rows
    )
    assert collect_normalized_rows(sales.sync_rate(forms_df)) == [
        ("fb", FEB, 2, 1, 0.5)
    ]


def test_spend_reconciliation_accounts_for_clamping_and_rounding(spark):
    amounts = ["1.005", "1.005", "2.004", "-3", None]
    raw_df = ads(spark, [(JAN, amount, "fb", "a") for amount in amounts])
    reconciliation_df = data_quality.reconcile_spend(
        raw_df, spend_fact(stage_ads(raw_df), AS_OF)
    )
    assert collect_normalized_rows(reconciliation_df) == [
        ("fb", JAN, 5, 1, 1.014, 3, 0.006, 1, 4.02)
    ]
    assert collect_normalized_rows(data_quality.summarize_duplicate_ads(raw_df)) == [
        ("fb", JAN, 1, 4, 2.02)
    ]


def test_reports_duplicate_implausible_and_unmapped_fact_rows(spark):
    rows = [
        (JAN, "199.99", "fb", "a", "x_x_HN", 0, 0, 2),
        (JAN, "0", "fb", "a", "renamed", 0, 0, 0),
        (JAN, "99.99", "fb", "b", "x_x_hn", 0, 0, 1),
        (JAN, "100.02", "fb", "b", "x_x_hn", 0, 0, 9),
    ]
    fact_df = materialize(build_spend_fact(spark, rows))
    duplicate_keys = collect_normalized_rows(
        data_quality.find_duplicate_keys(fact_df), "grain_key", "row_count", "spend"
    )
    assert duplicate_keys == [("2026-01-01_fb_a_unknown", 2, 199.99)]
    implausible_rows = collect_normalized_rows(
        data_quality.find_implausible_rows(fact_df, Decimal(100)), "reason", "cpl"
    )
    assert implausible_rows == [("cpl_too_high", 100), ("no_spend", None)]
    assert collect_normalized_rows(data_quality.unknown_office_share(fact_df)) == [
        ("fb", 3, 2, 400, 200.01, pytest.approx(200 / 3), pytest.approx(50.0025))
    ]
    resolved_df = fact_df.selectExpr(
        "*", "IF(office = 'HN', 'name', 'none') AS office_source"
    )
    unmapped_df = data_quality.unmapped_ad_sets(resolved_df)
    assert collect_normalized_rows(unmapped_df) == [
        ("fb", "b", "unknown", 200.01, JAN, JAN)
    ]


def test_feed_is_fresh_for_exactly_25_hours(spark):
    rows = [("a", at("2026-03-31 01:00")), ("b", at("2026-03-31 00:59:59.999999"))]
    loads_df = create_df(spark, "platform string, loaded_at timestamp", rows)
    freshness_df = data_quality.feed_freshness(
        loads_df, "loaded_at", ["a", "b", "c"], AS_OF
    )
    statuses = collect_normalized_rows(
        freshness_df, "platform", "round(age_hours)", "status"
    )
    assert statuses == [("a", 25, "pass"), ("b", 25, "fail"), ("c", None, "fail")]


@pytest.fixture(scope="module")
def statements(spark):
    """Lead count snapshots: 2, 2, 4 and 5 (past the lookback window) for Jan 1; 3 for Jan 9."""
    snapshots = [(1, 2, 2), (1, 3, 2), (1, 4, 4), (1, 10, 5), (9, 10, 3)]
    rows = [
        (
            date(2026, 1, event_day),
            "fb",
            "a",
            "s",
            at(f"2026-01-{extract_day:02}"),
            "1",
            Decimal(30),
            0,
            0,
            leads,
        )
        for event_day, extract_day, leads in snapshots
    ]
    schema = """date date, platform string, campaign_id string, ad_set_id string,
        extracted_at timestamp, account_id string, spend decimal(22,2), impressions long,
        clicks long, leads long"""
    return materialize(create_df(spark, schema, rows))


def test_restatement_history_adds_version_only_when_metrics_change(statements):
    history_df = restatements.restatement_history(statements).filter(f"date = '{JAN}'")
    assert collect_normalized_rows(
        history_df, "version", "extracted_at", "leads_change"
    ) == [
        (1, at("2026-01-02"), None),
        (2, at("2026-01-04"), 2),
        (3, at("2026-01-10"), 1),
    ]


def test_nowcast_scales_recent_days_by_maturity_curve(statements):
    maturity_df = restatements.maturity(statements)
    shares = [
        share
        for _, share in collect_normalized_rows(maturity_df, "age_days", "leads_share")
    ]
    assert shares == [0, 0.4, 0.4, 0.8, 0.8, 0.8, 0.8, 0.8]
    columns = ("date", "age_days", "factor", "expected_leads", "expected_cpl")
    assert collect_normalized_rows(restatements.nowcast(statements), *columns) == [
        ("2026-01-09", 1, 2.5, 7.5, 4)
    ]
