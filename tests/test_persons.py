"""Tests for identity resolution of leads into persons. Phones and emails are synthetic."""

import random
from datetime import timedelta

import pytest

from adledger.operators.components import (
    EDGES_PER_TASK,
    ConvergenceError,
    connected_components,
)
from adledger.operators.persons import (
    assign_persons,
    deduplicate_leads,
    nullify_contacts,
)
from tests.support import at, create_df, collect_sorted

LEADS_SCHEMA = "lead_id bigint, created_at timestamp, phone string, email string"


def resolve_persons_brute_force(leads):
    groups = []
    for lead in leads:
        matched_groups = [
            group
            for group in groups
            if any(
                lead[n] is not None and lead[n] == other[n]
                for other in group
                for n in (2, 3)
            )
        ]
        groups = [group for group in groups if group not in matched_groups] + [
            sum(matched_groups, [lead])
        ]
    rows = []
    for group in groups:
        _, survivor_id = min((created_at, lead_id) for lead_id, created_at, *_ in group)
        rows += [
            (lead[0], survivor_id, lead[0] == survivor_id, len(group)) for lead in group
        ]
    return sorted(rows)


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 10, 0])
def test_assign_persons_matches_brute_force_for_any_edges_per_task(
    spark, edges_per_task
):
    rng = random.Random(5)

    def generate_contact():
        return rng.choice([None, str(rng.randrange(260)), str(rng.randrange(260))])

    timestamps = [at("2026-01-01") + timedelta(hours=n) for n in range(5)]
    leads = [
        (n, rng.choice(timestamps), generate_contact(), generate_contact())
        for n in range(500)
    ]
    result = assign_persons(create_df(spark, LEADS_SCHEMA, leads), edges_per_task)
    columns = ("lead_id", "person_id", "is_survivor", "lead_count")
    assert collect_sorted(result, *columns) == resolve_persons_brute_force(leads)


def test_matching_is_transitive_and_excludes_nulls_and_different_contact_types(spark):
    now = at("2026-01-01")
    contacts = [
        ("1", None),
        ("1", "a"),
        (None, "a"),
        (None, None),
        (None, None),
        (None, "1"),
    ]
    leads = create_df(
        spark, LEADS_SCHEMA, [(n, now, *pair) for n, pair in enumerate(contacts)]
    )
    persons = deduplicate_leads(leads)
    assert collect_sorted(persons, "lead_id", "lead_count") == [
        (0, 3),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_only_ignored_contacts_are_excluded_from_matching(spark):
    now = at("2026-01-01")
    contacts = [("000", "a"), ("000", "b"), ("000", "b"), (None, "000"), (None, "000")]
    leads = create_df(
        spark, LEADS_SCHEMA, [(n, now, *pair) for n, pair in enumerate(contacts)]
    )
    ignored_contacts = create_df(
        spark, "contact_type string, contact string", [("phone", "000")]
    )
    persons = deduplicate_leads(nullify_contacts(leads, ignored_contacts))
    assert collect_sorted(persons, "lead_id", "lead_count") == [(0, 1), (1, 2), (3, 2)]


def test_long_chain_and_star_graphs_converge_in_few_passes(spark):
    chain_edges = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(20_000).selectExpr("-1L AS a", "-id - 2 AS b")
    labels = connected_components(
        chain_edges.union(star_edges), edges_per_task=500, max_passes=8
    )
    assert collect_sorted(labels.groupBy("component").count(), "count") == [
        (20_001,),
        (20_001,),
    ]


def test_connected_components_raises_when_not_converged(spark):
    chain_edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    with pytest.raises(ConvergenceError):
        connected_components(chain_edges, edges_per_task=0, max_passes=1)
