"""Tests for record parsing and validation. The malformed payloads are synthetic."""

import json
from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest

from adledger.functions.actions import lead_count
from adledger.functions.json_values import calendar_date, count
from adledger.operators.platforms import FACEBOOK, GOOGLE, STAGING_COLUMNS, Field
from adledger.operators.records import resolve_leads, validate
from tests.support import (
    MISSING,
    make_archive_rows,
    day,
    create_df,
    make_insight,
    collect_sorted,
)

PIXEL_LEAD_ACTION = "offsite_conversion.fb_pixel_lead"


def actions(*pairs: tuple) -> list[dict]:
    return [dict(zip(("action_type", "value"), pair)) for pair in pairs]


VALID_FIELD_CASES = [
    (make_insight(spend="12.50"), "spend", Decimal("12.5")),
    (make_insight(spend=" +1.00495 "), "spend", Decimal("1.005")),
    (make_insight(spend="1.5E2"), "spend", Decimal("150")),
    (make_insight(spend=".5"), "spend", Decimal("0.5")),
    (make_insight(spend=0.00005), "spend", Decimal("0.0001")),
    (make_insight(spend="-0.0"), "spend", Decimal("0")),
    (make_insight(spend="0e99"), "spend", Decimal("0")),
    (make_insight(spend="1e-999999999"), "spend", Decimal("0")),
    (make_insight(spend="99999999.99994"), "spend", Decimal("99999999.9999")),
    (make_insight(clicks=3.9), "clicks", 3),
    (make_insight(clicks=-0.5), "clicks", 0),
    (make_insight(clicks=" +012 "), "clicks", 12),
    (make_insight(impressions="2147483647"), "impressions", 2**31 - 1),
    (make_insight(date_start="2024-02-29"), "date", day("2024-02-29")),
    (make_insight(ad_name=""), "ad_name", ""),
    (make_insight(ad_name=' "Hè"\n😀 '), "ad_name", ' "Hè"\n😀 '),
    (make_insight(reach="5", window={"days": [7]}), "campaign_id", "071"),
    (json.dumps(make_insight())[:-1] + ', "ad_id": "last"}', "ad_id", "last"),
    (make_insight(), "leads", 0),
    (make_insight(leads=9), "leads", 0),
    (make_insight(actions=[]), "leads", 0),
    (make_insight(actions={"lead": 2}), "leads", 0),
    (make_insight(actions="6"), "leads", 6),
    (make_insight(actions=actions(("link_click", "42"), ("lead", "5"))), "leads", 5),
    (
        make_insight(
            actions=actions(
                ("lead", "10"), (PIXEL_LEAD_ACTION, "7"), ("onsite_web_lead", 1)
            )
        ),
        "leads",
        7,
    ),
    (
        make_insight(actions=actions(("onsite_web_lead", "3"), ("Lead", "8"))),
        "leads",
        3,
    ),
    (make_insight(actions=actions((PIXEL_LEAD_ACTION,), ("lead", "10"))), "leads", 0),
    (make_insight(actions=actions(("lead", "4"), ("lead", 1.9))), "leads", 1),
    (make_insight(actions=[1, None, [], *actions(("lead", "2"))]), "leads", 2),
]

INVALID_FIELD_CASES = [
    *(
        (make_insight(spend=value), "spend")
        for value in ("-100", "-0.00001", "99999999.99995", "1e999999")
    ),
    *(
        (make_insight(spend=value), "spend")
        for value in (None, MISSING, "NaN", "1,5", "", "1\n", True, [1])
    ),
    *(
        (make_insight(clicks=value), "clicks")
        for value in ("-5", "3.9", "1_000", "1e2", "٣", 1e30, False)
    ),
    *(
        (make_insight(impressions=value), "impressions")
        for value in ("-1", 2**31, "9" * 30, None)
    ),
    *(
        (make_insight(date_start=value), "date_start")
        for value in ("2026-02-30", "2026-3-1", "0000-01-01")
    ),
    *(
        (make_insight(date_start=value), "date_start")
        for value in ("20260310", "2026-03-10\n", 20260310)
    ),
    (
        make_insight(campaign_id=71, ad_name=None, adset_id=["1"]),
        "ad_name,adset_id,campaign_id",
    ),
    (make_insight(spend=MISSING, Spend="1"), "spend"),
    (make_insight(actions=-1), "actions"),
    (make_insight(actions=actions(("lead", "-1"))), "actions"),
    (make_insight(actions=actions(("lead", "2"), ("link_click", "1.5"))), "actions"),
    (make_insight(actions=actions(("view", None), ("lead", "2"))), "actions"),
    *(
        (payload, "payload")
        for payload in (None, "", "null", "5", '"text"', "{'spend': 1}", '{"a": NaN}')
    ),
    *(
        (json.dumps(make_insight()) + suffix, "payload")
        for suffix in (" x", "}", ",{}", ',"a":1', "]}")
    ),
    (json.dumps(make_insight())[:-1], "payload"),
    (json.dumps([make_insight()]), "payload"),
]


def make_archive_df(spark, payloads, platform="facebook"):
    return create_df(
        spark,
        "archive_records",
        make_archive_rows((platform, "act_1", "2026-03-11", payloads)),
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    records_df = make_archive_df(
        spark, [case[0] for case in VALID_FIELD_CASES + INVALID_FIELD_CASES]
    ).repartition(2)
    return sorted(validate(records_df).collect(), key=lambda row: row.record_id)


@pytest.mark.parametrize("case", range(len(VALID_FIELD_CASES)))
def test_valid_record_is_parsed_to_typed_columns(outcomes, case):
    payload, column, expected = VALID_FIELD_CASES[case]
    assert (outcomes[case].errors, outcomes[case][column]) == ("", expected), payload


@pytest.mark.parametrize("case", range(len(INVALID_FIELD_CASES)))
def test_invalid_fields_are_listed_in_errors(outcomes, case):
    payload, expected_errors = INVALID_FIELD_CASES[case]
    outcome = outcomes[len(VALID_FIELD_CASES) + case]
    assert (outcome.is_valid, outcome.errors) == (False, expected_errors), payload


def test_extraction_prefers_leads_field_regardless_of_type(spark):
    lead_values = [
        None,
        "abc",
        "3",
        3.9,
        {},
        -1,
        actions(("lead", "4")),
        actions(("lead", "x")),
        MISSING,
    ]
    records_df = make_archive_df(
        spark, [make_insight(leads=leads, actions=3) for leads in lead_values]
    )
    rows = collect_sorted(
        resolve_leads(records_df),
        "record_id",
        "extraction_leads",
        "agree",
        "source_field",
    )
    assert [row[1] for row in rows] == [0, 0, 3, 3, 0, -1, 4, None, 3]
    assert [row[0] for row in rows if row[2]] == [2, 3, 8]
    assert [row[3] for row in rows] == ["leads"] * 8 + ["actions"]


def test_platform_can_override_lead_parsing(spark):
    lenient_field = Field(
        "actions", partial(lead_count, priority=["call", "lead"], strict=False)
    )
    action_lists = [
        actions(("view", "1.5"), ("call", 2), ("lead", 3)),
        actions(("lead", "x")),
    ]
    records_df = make_archive_df(
        spark, [make_insight(actions=entries) for entries in action_lists]
    )
    assert collect_sorted(
        validate(records_df, replace(FACEBOOK, leads=lenient_field)), "leads"
    ) == [(None,), (2,)]


def test_cost_in_micros_is_rounded_once(spark):
    costs = ["1004950", "1004949.9", 49, "1.5e6", "-1", "99999999999950"]
    records_df = make_archive_df(
        spark, [{"metrics": {"cost_micros": cost}} for cost in costs], "google"
    )
    spends = [
        spend
        for _, spend in collect_sorted(
            validate(records_df, GOOGLE), "record_id", "spend"
        )
    ]
    assert spends == [*map(Decimal, ["1.005", "1.0049", "0", "1.5"]), None, None]


def test_new_platform_requires_only_configuration(spark):
    billboard = replace(
        FACEBOOK,
        name="billboard",
        date=Field("when.day", partial(calendar_date, layout="MM.DD.YYYY")),
        leads=Field("calls", count),
    )
    payloads = [
        make_insight(when={"day": "03.09.2026"}, calls=2),
        make_insight(when={"day": "03-09-2026"}),
    ]
    validated_df = validate(make_archive_df(spark, payloads, "billboard"), billboard)
    assert set(STAGING_COLUMNS) <= set(validated_df.columns)
    assert collect_sorted(validated_df, "errors", "date", "leads") == [
        ("", day("2026-03-09"), 2),
        ("calls,when.day", None, None),
    ]
