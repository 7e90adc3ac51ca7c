"""Compare generic operators with brute-force results on inputs with many ties and edge cases."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from adledger.operators.chains import LINKS_PER_ROW, traverse_chains
from adledger.operators.changes import diff_by_key, diff_consecutive_snapshots
from adledger.operators.history import join_as_of, versions
from adledger.operators.quantiles import exact_quantiles
from adledger.reports.operations import quota_usage
from tests.support import at, create_df, sort_rows, collect_sorted

START = at("2026-03-08 09:55")


@pytest.mark.parametrize("links_per_row", [LINKS_PER_ROW, 6])
def test_traverse_chains_matches_sequential_traversal(spark, links_per_row):
    rng, links, expected = random.Random(2), [], []
    for group in range(40):
        nodes = [None, *map(str, rng.sample(range(99), rng.choice([0, 1, 3, 8, 20])))]
        successors = dict(
            zip(nodes, [*nodes[1:], rng.choice([None, "gone", rng.choice(nodes)])])
        )
        successors["stray"] = rng.choice(nodes)
        if group % 7 == 0:
            del successors[rng.choice(nodes)]
        links += [(group, node, next_node) for node, next_node in successors.items()]
        path = [None] if None in successors else []
        while (
            path
            and successors[path[-1]] in successors
            and successors[path[-1]] not in path
        ):
            path.append(successors[path[-1]])
        expected += [(group, node, step) for step, node in enumerate(path, 1)]
    df = create_df(spark, "pull int, node string, next_node string", links)
    result = traverse_chains(df, ["pull"], links_per_row)
    assert collect_sorted(result, "pull", "node", "step") == sort_rows(expected)


@pytest.fixture(scope="module")
def statements():
    rng = random.Random(4)
    return [
        (
            key,
            START + timedelta(seconds=second),
            rng.choice(["a"] * weight + ["b", None]),
        )
        for key, (size, weight) in enumerate([(1, 1), (8, 1), (150, 1), (150, 30)])
        for second in sorted(rng.sample(range(0, 900, 3), size))
    ]


def test_scd2_versions_are_merged_across_time_buckets(spark, statements):
    changes = [
        row
        for prev_row, row in zip([None, *statements], statements)
        if prev_row is None or (prev_row[0], prev_row[2]) != (row[0], row[2])
    ]
    expected = []
    for (key, valid_from, value), next_row in zip(changes, [*changes[1:], None]):
        valid_to = next_row[1] if next_row and next_row[0] == key else None
        expected.append((key, valid_from, valid_to, value, valid_to is None))
    df = create_df(spark, "id int, since timestamp, office string", statements)
    assert collect_sorted(versions(df, "id", "since", "office")) == sort_rows(expected)


def test_as_of_join_returns_value_effective_at_event_time(spark, statements):
    event_times = [START + timedelta(seconds=second) for second in range(-70, 1000, 2)]
    events = [
        (key, event_time) for key in (None, 0, 1, 2, 9) for event_time in event_times
    ]

    def get_value_as_of(key, event_time):
        prior_values = [
            value
            for k, valid_from, value in statements
            if k == key and valid_from <= event_time
        ]
        return prior_values[-1] if prior_values else None

    history = create_df(
        spark, "id int, valid_from timestamp, office string", statements
    )
    joined = join_as_of(
        create_df(spark, "id int, at timestamp", events), history, "id", "at", "office"
    )
    expected = [
        (*event, get_value_as_of(*event), get_value_as_of(event[0], event_times[-1]))
        for event in events
    ]
    assert collect_sorted(joined) == sort_rows(expected)


@pytest.mark.parametrize("bucket_width", [1, 25, 10_000])
def test_exact_quantiles_match_numpy(spark, bucket_width):
    rng = random.Random(6)
    groups = {
        size: [rng.randint(-100, 300) for _ in range(size)] for size in (1, 2, 11, 700)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    df = create_df(spark, "k int, v bigint", rows)
    result = exact_quantiles(df, ["k"], "v", probabilities, bucket_width)
    actual = {key: quantiles for key, *quantiles in collect_sorted(result)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_peak_hour_calls_match_brute_force_sliding_window(spark):
    rng = random.Random(8)
    midnight = at("2026-03-20")
    calls = [
        midnight + timedelta(seconds=20 * rng.randint(-400, 400)) for _ in range(900)
    ]
    peaks = Counter()
    for call in calls:
        call_count = sum(call - timedelta(hours=1) < other <= call for other in calls)
        peaks[call.date()] = max(peaks[call.date()], call_count)
    schema = "account_id string, fetched_at timestamp, http_status int, reply string"
    usage = quota_usage(
        create_df(spark, schema, [("a", call, 200, "page") for call in calls])
    )
    assert collect_sorted(usage, "date", "peak_hour_calls") == sorted(peaks.items())


def test_diffs_are_null_safe_and_count_duplicates(spark):
    before = create_df(spark, "k int, v int", [(1, None), (2, None), (3, 5)])
    after = create_df(spark, "k int, v int", [(1, None), (2, 7), (4, None)])
    assert collect_sorted(diff_by_key(before, after, ["k"])) == [
        (1, None, "unchanged"),
        (2, 7, "updated"),
        (3, 5, "deleted"),
        (4, None, "inserted"),
    ]
    snapshots = [before, after, after.union(after)]
    assert collect_sorted(diff_consecutive_snapshots(snapshots)) == [
        (1, 2, 2),
        (2, 3, 0),
    ]
