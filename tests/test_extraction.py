"""Tests for pagination, live fetching and extraction jobs. Responses and tokens are synthetic."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from adledger.plans.extraction import parse_archived_exports, extract_ads, extract_crm
from adledger.queries import extraction as queries
from adledger.sources.paging import CRM_API, build_daily_pulls, follow_cursors
from adledger.sources.transport import (
    HttpTransport,
    Pull,
    fetch_responses,
    insights_transport,
)
from tests.support import (
    at,
    day,
    create_df,
    make_insight,
    make_lead_page,
    page,
    run_sql,
    collect_sorted,
)

RUN_AT = at("2026-03-11 02:00")
THROTTLED_RESPONSE = (400, '{"error": {"code": 17}}')

# Mock responses keyed by account and cursor, listed in attempt order.
SCRIPTED_RESPONSES = {
    "paged": {
        None: [(200, page([make_insight(), make_insight(extra=[1.5])], "b"))],
        "b": [
            (429, None),
            THROTTLED_RESPONSE,
            THROTTLED_RESPONSE,
            (200, page(None, "a")),
        ],
        "a": [(200, page([make_insight()]))],
    },
    "empty": {None: [(200, "{}")]},
    "invalid": {None: [(200, page([make_insight(), make_insight(spend="-1"), None]))]},
    "throttled": {None: [THROTTLED_RESPONSE] * 4 + [(200, page([make_insight()]))]},
    "refused": {
        None: [(200, page([make_insight()], "b"))],
        "b": [(400, '{"error": {"code": 190}}')],
    },
    "cut off": {None: [(200, page([make_insight()])[:-1])]},
    "looping": {
        None: [(200, page([make_insight()], "b"))],
        "b": [(200, page([make_insight()], "b"))],
    },
}

EXPECTED_FAILURES = [
    ("cut off", "page 1: body is not a JSON object"),
    ("empty", None),
    ("invalid", None),
    ("looping", "page 2: its cursor was used before or got no response"),
    ("paged", None),
    ("refused", "page 2: HTTP status 400"),
    ("throttled", "page 1: ran out of attempts"),
]


def recorded(spark, script):
    rows = [
        (account, RUN_AT, cursor, RUN_AT, *response)
        for account, cursors in script.items()
        for cursor, responses in cursors.items()
        for response in responses
    ]
    return create_df(spark, "api_responses", [(n, *row) for n, row in enumerate(rows)])


def live(spark, script, **options):
    def fake_transport(pull, cursor):
        return script[pull.account_id][cursor].pop(0)

    runs = create_df(
        spark,
        "account_id string, run_at timestamp",
        [(account, RUN_AT) for account in script],
    )
    pulls = build_daily_pulls(runs, 7)
    return fetch_responses(
        pulls, fake_transport, first_wait_seconds=0, connections=2, **options
    )


@pytest.mark.parametrize("source", [recorded, live])
def test_recorded_and_live_responses_produce_same_pulls(spark, source):
    pulls = follow_cursors(source(spark, SCRIPTED_RESPONSES))
    assert collect_sorted(pulls.outcomes, "account_id", "failure") == EXPECTED_FAILURES
    assert collect_sorted(pulls.records, "account_id", "page_no", "position") == [
        *(("invalid", 1, position) for position in (1, 2, 3)),
        *(("paged", *page_position) for page_position in ((1, 1), (1, 2), (3, 1))),
    ]


def test_extraction_archives_complete_pulls_idempotently_and_logs_every_pull(
    spark, archive, warehouse
):
    for _ in range(2):
        report = extract_ads(
            recorded(spark, SCRIPTED_RESPONSES), archive, warehouse, lookback_days=3
        )
    complete = report.filter("archive_key IS NOT NULL")
    assert collect_sorted(
        complete, "account_id", "status", "rows_extracted", "rows_validated"
    ) == [
        ("empty", "success", 0, 0),
        ("invalid", "invalid", 3, 1),
        ("paged", "success", 3, 3),
    ]
    failed = report.filter("archive_key IS NULL")
    assert (
        collect_sorted(failed, "status", "rows_extracted")
        == [("extract_failed", 0)] * 4
    )
    assert set(collect_sorted(report, "start_date", "end_date")) == {
        (day("2026-03-08"), day("2026-03-11"))
    }

    archived = collect_sorted(archive.read(), "account_id", "record_id", "payload")
    assert [json.loads(payload) for *_, payload in archived] == [
        *(make_insight(), make_insight(spend="-1"), None),
        *(make_insight(), make_insight(extra=[1.5]), make_insight()),
    ]
    run_log = collect_sorted(
        warehouse.table("pipeline_runs").read(), "account_id", "error_message"
    )
    assert run_log == sorted(
        (dict(EXPECTED_FAILURES) | {"invalid": "2 invalid records"}).items()
    )


def test_records_are_archived_verbatim(spark, archive, warehouse):
    records = [
        '{"z": 12.50, "a": 1e400,\n "a": "\\u00e9 ],"}',
        "9" * 43,
        '[ {"data": []} ]',
    ]
    body = f' {{"data": 1, "other": {{"data": [2]}}, "d\\u0061ta": [ {" , ".join(records)} ]}}'
    extract_ads(recorded(spark, {"1": {None: [(200, body)]}}), archive, warehouse)
    assert [
        payload for _, payload in collect_sorted(archive.read(), "record_id", "payload")
    ] == records


def test_explicit_leads_field_overrides_actions(spark, archive, warehouse):
    malformed_actions = [{"action_type": "lead", "value": "many"}]
    script = {
        "negative": {None: [(200, page([make_insight(leads=-1)]))]},
        "rescued": {
            None: [(200, page([make_insight(leads=None, actions=malformed_actions)]))]
        },
        "unreadable": {None: [(200, page([make_insight(actions=malformed_actions)]))]},
    }
    report = extract_ads(recorded(spark, script), archive, warehouse)
    actual = collect_sorted(report, "account_id", "status")
    assert actual == [
        ("negative", "invalid"),
        ("rescued", "success"),
        ("unreadable", "invalid"),
    ]


def test_crm_outage_is_retried_then_logged_without_raising(spark, archive, warehouse):
    lead = {
        "lead_id": "2",
        "created_at": "2026-03-10T08:00:00Z",
        "phone_number": "000 1",
    }
    leads = [
        lead,
        {"lead_id": "3"},
        lead | {"first_contact_at": "2026-02-30T08:00:00Z"},
    ]
    script = {
        "up": {
            None: [(503, "busy"), (200, make_lead_page([], "b"))],
            "b": [(200, make_lead_page(leads))],
        },
        "down": {None: [(503, "busy")] * 3},
        "lost": {None: [(200, make_lead_page([lead], 7))]},
    }
    extract_crm(live(spark, script, api=CRM_API), archive, warehouse)
    assert collect_sorted(
        warehouse.table("pipeline_runs").read(), "account_id", "error_message"
    ) == [
        ("down", "page 1: ran out of attempts"),
        ("lost", "page 1: its cursor is not text"),
        ("up", "2 invalid records"),
    ]
    columns = ("lead_id", "exported_at", "created_at", "phone_number")
    parsed_exports = collect_sorted(parse_archived_exports(archive.read()), *columns)
    assert parsed_exports == [(2, RUN_AT, at("2026-03-10 08:00"), "000 1")]


def test_http_transport_requests_date_range_and_returns_error_responses():
    requests = []

    def raise_rate_limit(request, timeout):
        requests.append(request)
        raise HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"slow down"))

    def raise_timeout(request, timeout):
        raise TimeoutError("timed out")

    transport = insights_transport("https://ads.example/{account}/insights", "made-up")
    pull = Pull("act_1", RUN_AT, day("2026-03-04"), day("2026-03-11"))
    settings = (transport.url, transport.parameters, transport.headers)
    assert HttpTransport(*settings, open_url=raise_rate_limit)(pull, "c") == (
        429,
        "slow down",
    )
    assert HttpTransport(*settings, open_url=raise_timeout)(pull, None) == (
        503,
        "timed out",
    )

    url = urlsplit(requests[0].full_url)
    query = parse_qs(url.query)
    assert (url.path, query["after"], query["limit"]) == (
        "/act_1/insights",
        ["c"],
        ["500"],
    )
    assert json.loads(*query["time_range"]) == {
        "since": "2026-03-04",
        "until": "2026-03-11",
    }
    assert "made-up" not in requests[0].full_url + repr(transport)


def test_extraction_queries_match_recorded_response_bodies(spark, data_root):
    data_dir = data_root / "sf0.01"
    bodies = run_sql(
        "SELECT response_id, body FROM api_responses", data_dir
    ).to_pydict()
    bodies = dict(zip(*bodies.values()))
    for row in queries.page_flatten(spark, str(data_dir)).collect():
        records = json.loads(bodies[row.response_id])["data"]
        assert json.loads(row.record) == records[row.position - 1]

    pull_keys = ("account_id", "run_at")
    report = queries.extract_and_archive(spark, str(data_dir))
    row_counts = queries.paged_source(spark, str(data_dir)).groupBy(*pull_keys).count()
    assert collect_sorted(
        report.filter("rows_extracted > 0"), *pull_keys, "rows_extracted"
    ) == collect_sorted(row_counts)
    failed = collect_sorted(queries.failed_pulls(spark, str(data_dir)), *pull_keys)
    assert failed and failed == collect_sorted(
        report.filter("status = 'extract_failed'"), *pull_keys
    )
