"""Small edge-case input tables with many nulls, duplicates, ties and boundary values.

All people, contact details and malformed payloads here are synthetic test data.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from urllib.parse import quote_plus

from tests.support import MISSING, at, day, make_insight, make_lead_page, page

PLATFORMS = [
    "facebook",
    "facebook",
    "google",
    "tiktok",
    "zalo",
    "Facebook",
    "",
    "a/b",
    "_x",
    "..",
]
CAMPAIGNS = ["1", "01", "1_2", "", None]
AD_SETS = ["2_3", "3", "unknown", None]
OFFICES = ["HCM", "HN", "DN", "hn", "", None]
NAMES = [
    "FB_Spring_HCM_2026Q1_Lead",
    "GG_Mùa hè & thu_HN_0999Q4_Traffic",
    "TT_Fair_DN_2026Q2_View\n",
    "ZL__HN_2026Q5_Conv",
    "fb_x_hcm",
    "a_b_DN",
    "a_b_HCM+HN",
    "HN",
    "it's 100% \\ �",
    "",
    None,
]
SPENDS = [
    None,
    *map(Decimal, ["0", "-3.5", "-0.004", "0.005", "1.005", "2.01", "100", "999.9999"]),
]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 1, -1, 500_000, 2_500_000, -2_500_000)
]

INVALID_OVERRIDES = [
    {"spend": "-0.00001"},
    {"spend": MISSING, "clicks": "3.9"},
    {"campaign_id": 7},
    {"date_start": "2026-02-30"},
    {"impressions": 2**31},
    {"impressions": "1", "clicks": "2"},
    {"campaign_name": "renamed"},
    {"actions": [{"action_type": "view", "value": None}]},
]
EDGE_CASE_OVERRIDES = [
    {},
    {"spend": " 1.00495 ", "impressions": 0, "clicks": 3.9},
    {"spend": 1.5e2, "leads": None, "a,b": 1},
    {"actions": "4", "leads": [{"action_type": "lead", "value": "x"}]},
    {
        "actions": [
            7,
            {"action_type": "lead", "value": 2},
            {"action_type": "lead", "value": "+5"},
        ]
    },
    {
        "actions": [{"action_type": "onsite_web_lead", "value": "3"}],
        "leads": -2.5,
        "Ünï": None,
    },
]
MALFORMED_PAYLOADS = [None, "", "null", "[{}]", '{"spend": "1"', "{} {}", "{}"]


def _generate_loaded_ads(
    rng: random.Random, num_rows: int, start_date: str, num_days: int
) -> list[dict]:
    choice = rng.choice
    dates = [
        None,
        day("2025-12-31"),
        *(day(start_date) + timedelta(n) for n in range(num_days)),
    ]
    rows = [
        {
            "platform": choice(PLATFORMS),
            "campaign_id": choice(CAMPAIGNS),
            "campaign_name": choice(NAMES),
            "ad_set_id": choice(AD_SETS),
            "ad_set_name": choice(NAMES),
            "ad_id": choice(["5", "6", "", None]),
            "ad_name": choice([*NAMES, "ế" * 3000 + "  "]),
            "date": choice(dates),
            "spend": choice(SPENDS),
            "impressions": choice([None, -1, 0, 3, 1600, 2**31 - 1]),
            "clicks": choice([None, -1, 0, 1, 7]),
            "leads": choice([None, -2, 0, 1, 2]),
            "loaded_at": choice(
                [None, at("2026-03-31 01:00") - choice(TIME_OFFSETS[:3])]
            ),
        }
        for _ in range(num_rows)
    ]
    return rows + rows[:20]


def _to_platform_format(platform: str, record: dict) -> dict:
    get = record.get
    entity_values = [
        get(name) for name in ("campaign_id", "campaign_name", "adset_id", "adset_name")
    ]
    entity_values += [get("ad_id"), get("ad_name")]
    counts = {"impressions": get("impressions"), "clicks": get("clicks")}
    if platform == "google":
        entities = zip(
            ("campaign", "ad_group", "ad"), entity_values[::2], entity_values[1::2]
        )
        metrics = counts | {
            "cost_micros": get("spend") and "1004950",
            "conversions": 2.7,
        }
        entity_fields = {
            entity: {"id": entity_id, "name": name}
            for entity, entity_id, name in entities
        }
        return entity_fields | {"day": get("date_start"), "metrics": metrics}
    if platform == "tiktok":
        field_names = (
            "campaign_id campaign_name adgroup_id adgroup_name ad_id ad_name".split()
        )
        metrics = counts | {"spend": get("spend"), "leads": get("actions") and "2"}
        return dict(
            zip(field_names, entity_values), stat_day=get("date_start"), metrics=metrics
        )
    if platform == "zalo":
        field_names = "campaignId campaignName groupId groupName adId adName".split()
        date = "/".join(reversed(get("date_start").split("-")))
        metric_fields = {
            "cost": get("spend"),
            "views": get("impressions"),
            "clicks": get("clicks"),
        }
        return dict(zip(field_names, entity_values), day=date, **metric_fields)
    return record


def archive_records(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(170):
        platform = choice([*PLATFORMS, *["facebook"] * 8])
        account_id = choice(["act_1", "act_é", "Z/9", ""])
        run_day = choice([0, 1, 2, 3, 4, 5, 14, 15, 16, 17, 30, 31])
        extracted_at = (
            at("2026-02-26")
            + timedelta(run_day, hours=choice([0, 2, 23]))
            + choice(TIME_OFFSETS)
        )
        for _ in range(rng.randint(1, 5)):
            fields = {
                "campaign_id": choice(["1", "01"]),
                "adset_id": choice(["2", ""]),
                "date_start": str(
                    extracted_at.date() - timedelta(choice([-1, 0, 1, 2, 7, 8, 11]))
                ),
                "spend": choice(["40.25", "7"]),
            }
            fields |= choice(
                INVALID_OVERRIDES if rng.random() < 0.08 else EDGE_CASE_OVERRIDES
            )
            record = _to_platform_format(platform, make_insight(**fields))
            payload = json.dumps(
                record, ensure_ascii=choice([True, False]), indent=choice([None, 1])
            )
            rows.append(
                {
                    "platform": platform,
                    "account_id": account_id,
                    "extracted_at": extracted_at,
                    "payload": (
                        choice(MALFORMED_PAYLOADS) if rng.random() < 0.04 else payload
                    ),
                }
            )
    rows += rows[:15]
    rng.shuffle(rows)
    return [row | {"record_id": n - 5} for n, row in enumerate(rows)]


def api_responses(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    rate_limit_errors = [
        (429, None),
        (400, '{"error": {"code": 17}}'),
        (403, '{"error": {"code": 613.0}}'),
    ]
    other_errors = [
        (400, '{"error": {"code": "17"}}'),
        (503, "<html>"),
        *((200, b) for b in MALFORMED_PAYLOADS),
    ]
    page_data = [
        [],
        None,
        "text",
        [make_insight(), make_insight()],
        [make_insight(), 5, None, "x", {"ad_id": 1}],
    ]
    for run_index in range(60):
        run_at = at("2026-03-30 22:00") + timedelta(minutes=15 * (run_index // 3))
        cursors = [None, "b", "a", "c"][: rng.randint(1, 4)]
        for cursor, next_cursor in zip(
            cursors, [*cursors[1:], choice([None] * 6 + ["b", "gone"])]
        ):
            responses = [
                choice(rate_limit_errors)
                for _ in range(choice([0, 0, 0, 0, 0, 1, 3, 3, 4]))
            ]
            responses += [choice(other_errors)] * (rng.random() < 0.08)
            num_successes = choice([0, *[1, 2] * 9])
            responses += [
                (200, page(choice(page_data), next_cursor))
                for _ in range(num_successes)
            ]
            rows += [
                {
                    "account_id": choice(["", "act_"])
                    + ["7", "ACT_7", ""][run_index % 3],
                    "run_at": run_at,
                    "after_cursor": cursor,
                    "fetched_at": run_at + choice(TIME_OFFSETS),
                    "http_status": status,
                    "body": body,
                }
                for status, body in responses
            ]
    rows += [rows[-1]] * 210
    return [row | {"response_id": n} for n, row in enumerate(rows)]


def crm_responses() -> list[tuple]:
    lead = {"lead_id": "1", "created_at": "2026-03-30T08:00:00Z"}
    bodies = [
        make_lead_page([lead, lead]),
        make_lead_page([lead, 5, {}]),
        make_lead_page(None),
        make_lead_page([], 7),
    ]
    responses = [(503, None), *((200, body) for body in [*bodies, *MALFORMED_PAYLOADS])]
    run_at = at("2026-03-31")
    return [
        (n, str(n), run_at, None, run_at, *response)
        for n, response in enumerate(responses)
    ]


def _random_timestamp(rng: random.Random):
    dates = [
        "2025-12-31",
        "2026-01-25",
        "2026-02-01",
        "2026-02-08",
        "2026-03-01",
        "2026-03-08",
    ]
    return at(rng.choice(dates)) + rng.choice(TIME_OFFSETS)


def crm_leads(rng: random.Random) -> list[dict]:
    choice = rng.choice

    def generate_phone() -> str | None:
        number = rng.randrange(150)
        return choice(
            [None, None, "", "n/a", "٣", f"0{number}", f"(0) {number} ", f"{number}"]
        )

    def generate_email() -> str | None:
        number = rng.randrange(150)
        return choice(
            [
                None,
                " \t",
                f"é{number}@x.example",
                f" É{number}@X.example\r\n",
                f"{number}",
            ]
        )

    def generate_landing_url() -> str | None:
        campaign = quote_plus(choice(NAMES[:-1]))
        queries = [
            f"?utm_campaign={campaign}",
            f"?a=?&utm_campaign={campaign}&utm_campaign=HN#utm_campaign=HN",
            f"?utm_campaign=&utm_campaign={campaign}",
            f"?xutm_campaign={campaign}",
            f"#?utm_campaign={campaign}",
            f"&utm_campaign={campaign}",
            f"?utm_campaign={campaign.replace('%EF%BF%BD', '%FF')}",
            f"?utm_campaign={campaign.replace('%25', '%')}",
        ]
        return choice([None, " ", *(f" not a\nurl{query}\n" for query in queries)])

    return [
        {
            "export_id": export_id,
            "lead_id": rng.randrange(-3, 160),
            "exported_at": _random_timestamp(rng),
            "created_at": _random_timestamp(rng),
            "first_contact_at": choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "phone": generate_phone(),
            "phone_number": generate_phone(),
            "email": generate_email(),
            "fb_lead_id": choice(
                [None, None, "", f"f{rng.randrange(50)}", f" f{export_id % 50}\t"]
            ),
            "landing_url": generate_landing_url(),
            "counselor_id": choice([None, 0, 1, 2, 3, 99]),
        }
        for export_id in rng.sample(range(1000), 260)
    ]


def platform_leads(rng: random.Random) -> list[dict]:
    submissions = [
        {
            "fb_lead_id": fb_lead_id,
            "platform": rng.choice(PLATFORMS),
            "campaign_id": rng.choice([*CAMPAIGNS, "forms only"]),
            "submitted_at": _random_timestamp(rng),
        }
        for fb_lead_id in ["", " f1", "F2", *(f"f{n}" for n in range(10, 70))]
    ]
    return submissions + rng.choices(submissions, k=30)


def run_history(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for run_id in rng.sample(range(1000), 200):
        finished_at = (
            at("2026-04-02 03:00")
            - timedelta(hours=25 * rng.randrange(30))
            + choice(TIME_OFFSETS)
        )
        rows.append(
            {
                "run_id": run_id,
                "dag_id": choice(["a", "a", "a", "A", "", f"rare {run_id}"]),
                "platform": choice(["facebook", "crm", None]),
                "run_date": finished_at.date(),
                "started_at": choice([None, finished_at - choice(TIME_OFFSETS)]),
                "finished_at": choice([None, finished_at, finished_at, finished_at]),
                "status": choice(
                    ["success", "success", "success", "Success", "failed", None]
                ),
                "rows_loaded": choice([None, 2**31 - 1]),
                "error_message": choice([None, "timed out"]),
            }
        )
    return rows


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    amounts = [None, Decimal("0"), Decimal("-5.50"), Decimal("1200.25")]
    contracts = [
        (
            n,
            choice([None, 5, *rng.choices(range(170), k=6)]),
            choice(amounts),
            signed_at,
        )
        for n, signed_at in enumerate(
            choice([None, _random_timestamp(rng), _random_timestamp(rng)])
            for _ in range(70)
        )
    ]
    months = [None, day("2026-02-01"), day("2026-03-01"), day("2026-03-31")]
    null_date_rows = [{"platform": "undated"}]
    first_load_rows = [
        {"platform": name, "date": day("2020-01-01")} for name in ("undated", "new")
    ]
    return {
        "api_responses": api_responses(rng),
        "crm_responses": crm_responses(),
        "archive_records": archive_records(rng),
        "raw_ads": _generate_loaded_ads(rng, 900, "2026-02-25", 35) + null_date_rows,
        "raw_ads_next": _generate_loaded_ads(rng, 300, "2026-03-22", 12)
        + null_date_rows
        + first_load_rows,
        "crm_leads": crm_leads(rng),
        "platform_leads": platform_leads(rng),
        "crm_contracts": contracts + contracts[:10],
        "counselor_history": [
            (
                n,
                rng.randrange(5),
                choice(OFFICES[::2] + [None]),
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
            for n in range(90)
        ],
        "ad_set_offices": [
            (
                n,
                choice(["facebook", "", None]),
                choice(CAMPAIGNS),
                choice(AD_SETS),
                choice(OFFICES),
            )
            for n in range(90)
        ],
        "campaign_budgets": [
            (
                n,
                choice(["facebook", "", None]),
                choice(CAMPAIGNS),
                choice(months),
                choice(amounts),
            )
            for n in range(70)
        ],
        "run_history": run_history(rng),
    }
