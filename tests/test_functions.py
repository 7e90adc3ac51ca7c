"""Tests for row-level SQL expressions. Contact details and URLs are synthetic."""

import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

from adledger.functions import campaign_names, contacts, identifiers, ratios, times
from adledger.functions.sql import literal
from tests.support import at, day, evaluate_expr, collect_sorted


def assert_sql_results(spark, sql, cases, data_type="string"):
    results = evaluate_expr(spark, sql, f"x {data_type}", [(value,) for value in cases])
    assert dict(zip(cases, results)) == cases


def round_half_up(quotient: Fraction, scale: int) -> Decimal:
    return Decimal(int(quotient * 10**scale + Fraction(1, 2))).scaleb(-scale)


def test_cost_per_lead_is_exact_quotient_rounded_half_up(spark):
    rng = random.Random(3)
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("0.01"), 3),
        (Decimal("9" * 20), 10**15 + 1),
    ]
    pairs += [
        (Decimal(rng.randrange(10**7)) / 100, rng.randint(1, 40)) for _ in range(300)
    ]
    results = evaluate_expr(
        spark, ratios.cost_per("s", "l"), "s decimal(22,2), l bigint", pairs
    )
    assert results == [
        round_half_up(Fraction(spend) / leads, 2) for spend, leads in pairs
    ]


def test_click_through_rate_is_exact_near_rounding_boundary(spark):
    pairs = [
        (42, 1500),
        (1, 2_000_000),
        (1, 2_000_001),
        (10**14, 2 * 10**18 + 1),
        (7, 3),
    ]
    results = evaluate_expr(
        spark, ratios.click_through_pct("c", "i"), "c bigint, i bigint", pairs
    )
    assert results == [
        round_half_up(Fraction(100 * clicks, impressions), 4)
        for clicks, impressions in pairs
    ]


def test_ratios_return_null_for_zero_denominator(spark):
    for ratio_fn in (
        ratios.cost_per,
        ratios.click_through_pct,
        ratios.ratio,
        ratios.percent,
    ):
        assert evaluate_expr(
            spark, ratio_fn("a", "b"), "a bigint, b bigint", [(5, 0)]
        ) == [None]


def test_office_requires_exact_match_on_third_name_segment(spark):
    unmatched_names = [
        "Market_2026",
        "FB_Market_hcm_2026Q1_Lead",
        "a_b_HN ",
        "HN",
        "a_HN",
        "",
        None,
    ]
    cases = {"FB_Fair_HCM_2026Q1_Lead": "HCM", "__DN": "DN", "a_b_HN_DN": "HN"}
    cases |= dict.fromkeys(unmatched_names, "UNKNOWN")
    assert_sql_results(spark, campaign_names.office_from_name("x"), cases)
    assert_sql_results(
        spark, campaign_names.office_from_name("x", ["CT"]), {"a_b_CT": "CT"}
    )


def test_naming_convention_requires_full_match(spark):
    invalid_names = [
        "FB_a_HN_2026Q1_Lead\n",
        "FB__HN_2026Q1_Lead",
        "FB_a_HN_2026Q5_Lead",
        "a_b_HN",
        None,
    ]
    cases = {"ZL_Hè 26_DN_2026Q4_Message": True} | dict.fromkeys(invalid_names, False)
    assert_sql_results(spark, campaign_names.is_conventional("x"), cases)


def test_contacts_are_normalized(spark):
    assert_sql_results(
        spark, contacts.phone_digits("x"), {"+0 (12).3": "0123", "n/a": None, "٣": None}
    )
    assert_sql_results(
        spark,
        contacts.normalize_email("x"),
        {"\tÉ@X.example\r\n": "é@x.example", " ": None},
    )


def test_utm_campaign_is_decoded_or_null(spark):
    sql = contacts.percent_decode(contacts.query_parameter("x", "utm_campaign"))
    cases = {
        "x?utm_campaign=a+b%2B%C3%A9": "a b+é",
        "x?a=1&utm_campaign=first&utm_campaign=second#third": "first",
        "x?utm_campaign=%EF%BF%BD": "�",
        "x?utm_campaign=&utm_campaign=second": None,
        "x?my_utm_campaign=a": None,
        "x#y?utm_campaign=a": None,
        "x?utm_campaign=%C3": None,
        "x?utm_campaign=%+1": None,
    }
    assert_sql_results(spark, sql, cases)


def reference_url_tag(url: str) -> str | None:
    params = url.partition("#")[0].partition("?")[2].split("&")
    encoded = next((param[2:] for param in params if param.startswith("t=")), "")
    try:
        is_malformed = "%" in re.sub("%[0-9A-Fa-f]{2}", "", encoded)
        return None if is_malformed else unquote_plus(encoded, errors="strict") or None
    except UnicodeDecodeError:
        return None


def test_url_decoding_matches_reference_on_random_urls(spark):
    rng = random.Random(9)
    escapes = [
        "%C3",
        "%a9",
        "%E1%BB%87",
        "%ED%A0%80",
        "%C0%AF",
        "%EF%BF%BD",
        "%25",
        "%00",
        "%2",
    ]
    tokens = [*"?&#=+%é�😀\n t", *["?t=", "&t="] * 4, *escapes]
    urls = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(5000)]
    sql = contacts.percent_decode(contacts.query_parameter("x", "t"))
    assert_sql_results(spark, sql, {url: reference_url_tag(url) for url in urls})


def test_durations_round_to_nearest_second_half_away_from_zero(spark):
    start = at("2026-03-08 09:59:59")
    intervals = [
        (start, start + timedelta(seconds=s)) for s in (2.5, -2.5, 2.499999, 0)
    ]
    sql = times.whole_seconds_between("a", "b")
    assert evaluate_expr(spark, sql, "a timestamp, b timestamp", intervals) == [
        3,
        -3,
        2,
        0,
    ]


def test_archive_key_is_formatted_in_utc(spark):
    key = "raw/zalo/ads/year=2026/month=03/day=08/zalo_2026-03-08_023005.json"
    sql = identifiers.archive_key("'zalo'", "x")
    assert_sql_results(spark, sql, {at("2026-03-08 02:30:05.9"): key}, "timestamp")


def test_account_prefix_is_added_once(spark):
    cases = {"12": "act_12", "act_12": "act_12", "ACT_12": "act_ACT_12"}
    assert_sql_results(spark, identifiers.add_account_prefix("x"), cases)


def test_literals_round_trip_special_characters_and_time_zones(spark):
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 6, timezone(timedelta(hours=7)))
    values = ('it\'s \\ "so"\n ${env:HOME} {x} %s', timestamp, day("2026-01-02"), -3)
    assert collect_sorted(spark.sql(f"SELECT {', '.join(map(literal, values))}")) == [
        values
    ]
