"""Tests comparing hierarchies and clusters with naive implementations on edge-case graphs. All people are fictional."""

import random
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from keyfold.operators.clusters import cluster_by_tokens
from keyfold.operators.hierarchy import resolve_chain_ends, subtree_totals
from keyfold.operators.matching import MatchField, match_rows
from keyfold.workforce import sql
from keyfold.workforce.organisation import fuzzy_duplicate_employees, match_people
from keyfold.workforce.tables import PLACEHOLDER_EMAIL
from tests.support import (
    query_warehouse_rows,
    make_df,
    measure_max_broadcast_rows,
    rows,
)


@pytest.fixture(scope="module")
def parents():
    """Build a parent map with deep and broken chains, cycles of several lengths, a long path into a cycle, a star and random leaves."""
    rng = random.Random(3)
    node_ids = iter(rng.sample(range(-500, 500), 400))
    parent_by_node = {}

    def add_chain(length, parent=None, cyclic=False):
        nodes = [next(node_ids) for _ in range(length)]
        parent_by_node.update(pairwise([*nodes, nodes[0] if cyclic else parent]))
        return nodes[0]

    hub = add_chain(33)
    add_chain(4, parent=9999)
    for length in (1, 2, 3, 8):
        add_chain(length, cyclic=True)
    add_chain(18, parent=add_chain(17, cyclic=True))
    for _ in range(120):
        add_chain(1, parent=rng.choice([hub, rng.choice(list(parent_by_node))]))
    return parent_by_node


def walk_ancestors(parents, node):
    """Return ``node`` followed by its ancestors, visiting each node once."""
    visited = [node]
    while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
        visited.append(parents[visited[-1]])
    return visited


def test_chain_ends_match_naive_traversal(spark, parents):
    expected = []
    for node in sorted(parents):
        *path, last_node = walk_ancestors(parents, node)
        end_type = "top" if parents[last_node] is None else "broken"
        expected.append(
            (node, "loop", None, None)
            if parents[last_node] in parents
            else (node, end_type, last_node, len(path))
        )
    assert (
        rows(
            resolve_chain_ends(
                make_df(spark, "node bigint, parent bigint", *parents.items())
            )
        )
        == expected
    )


def test_subtree_totals_match_naive_traversal(spark, parents):
    weights = {node: None if node % 7 == 0 else node for node in parents}
    descendants = defaultdict(list)
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[1:]:
            descendants[ancestor].append(node)

    def compute_totals(node):
        num_children = sum(
            parents[descendant] == node for descendant in descendants[node]
        )
        return (
            node,
            num_children,
            len(descendants[node]),
            sum(weights[descendant] or 0 for descendant in descendants[node]),
        )

    records = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = make_df(spark, "node bigint, parent bigint, weight int", *records)
    assert rows(subtree_totals(nodes_df)) == [
        compute_totals(node) for node in sorted(parents)
    ]


def test_clusters_match_naive_connected_components(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 200)
    tokens = [
        (node, f"chain {i}")
        for i, pair in enumerate(pairwise(nodes[:40]))
        for node in pair
    ]
    tokens += [(node, "hot") for node in nodes[40:110]] * 2
    tokens += [
        (rng.choice(nodes[105:]), f"random {rng.randrange(70)}") for _ in range(120)
    ]
    tokens += [(None, "hot"), (None, "chain 1"), (2000, None), (2001, None)]

    cluster_by_node = {node: {node} for node, _ in tokens if node is not None}
    for shared_token in {token for _, token in tokens} - {None}:
        merged = set().union(
            *(
                cluster_by_node[node]
                for node, token in tokens
                if token == shared_token and node is not None
            )
        )
        cluster_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(cluster), len(cluster)) for node, cluster in cluster_by_node.items()
    )
    assert (
        rows(cluster_by_tokens(make_df(spark, "node bigint, token string", *tokens)))
        == expected
    )


def test_matches_spelling_variants_but_not_different_people_with_same_name(spark):
    hire_date = date(2020, 1, 1)
    later_hire_date = date(2023, 5, 5)
    people_df = make_df(
        spark,
        "emp_id bigint, full_name string, email string, hire_date date, address struct<postcode:string>",
        (1, "René Bo", "rene@x", hire_date, None),
        (1, "René Bo", "rene@x", hire_date, None),
        (2, ' BO, Rene "Ren" ', "other@x", hire_date, None),
        (3, "René Bo", "Other+work@X ", later_hire_date, None),
        (4, "René Bo", "namesake@x", date(2001, 1, 1), {"postcode": "1"}),
        (5, "Jon Smith", PLACEHOLDER_EMAIL, later_hire_date, {"postcode": "AB1 2CD"}),
        (6, "John Smyth", None, later_hire_date, {"postcode": "ab12cd"}),
        (7, "Ana Li", PLACEHOLDER_EMAIL, later_hire_date, {"postcode": "ab12cd"}),
        (8, None, "", hire_date, {"postcode": None}),
        (9, " ", "", hire_date, {"postcode": None}),
        (10, "Ana Okafor", "married@x", later_hire_date, {"postcode": "AB12CD"}),
        (
            11,
            "Jonathan Miller",
            "jonathan.miller@x",
            date(2010, 1, 1),
            {"postcode": "9"},
        ),
        (
            12,
            "Jonathon Miller",
            "jonathon.miller@x",
            date(2015, 1, 1),
            {"postcode": "9"},
        ),
    )
    matches = rows(
        match_people(people_df),
        "emp_id",
        "cluster_id",
        "cluster_size",
        "matched_on",
        "confidence",
    )
    assert [row[:4] for row in matches] == [
        (1, 1, 3, "name, hire_date"),
        (2, 1, 3, "name, mailbox"),
        (3, 1, 3, "name, mailbox"),
        (5, 5, 2, "similar name, postcode, hire_date"),
        (6, 5, 2, "similar name, postcode, hire_date"),
        (7, 7, 2, "similar name, postcode, hire_date"),
        (10, 7, 2, "similar name, postcode, hire_date"),
        (11, 11, 2, "similar name, similar mailbox, postcode"),
        (12, 11, 2, "similar name, similar mailbox, postcode"),
    ]
    confidence = {row[0]: row[4] for row in matches}
    assert 0.8 < confidence[1] < confidence[7] < confidence[5] < confidence[2] < 1


def test_rows_match_within_block_without_matching_its_first_or_last_row(spark):
    fields = [
        MatchField("badge", same=0.9, coincidence=1e-4),
        MatchField("desk", same=0.99),
        MatchField("phone", same=0.99),
    ]
    people_df = make_df(
        spark,
        "id bigint, badge string, desk string, phone string",
        (1, "b", "d1", "p1"),
        (2, "b", None, "p2"),
        (3, "b", "d3", None),
        (4, "b", "d3", None),
        (5, "b", "d3", None),
        (6, "b", "d6", "p6"),
    )
    assert rows(match_rows(people_df, "id", fields), "id", "cluster_id") == [
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


def test_matching_does_not_broadcast_row_variants(spark):
    rng, matches = random.Random(4), []
    names = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(300)]
    people_df = make_df(
        spark,
        "emp_id bigint, full_name string, email string, hire_date date, address struct<postcode:string>",
        *(
            (emp_id, name, f"{name}@x", None, None)
            for emp_id, name in enumerate(names + names[:2])
        ),
    )
    max_broadcast_rows = measure_max_broadcast_rows(
        spark,
        lambda: matches.extend(rows(match_people(people_df), "emp_id", "cluster_id")),
    )
    assert matches == [(0, 0), (1, 1), (300, 0), (301, 1)]
    assert max_broadcast_rows <= len(matches)


def test_value_frequency_counts_each_key_once(spark):
    fields = [
        MatchField("badge", same=0.9, coincidence=1e-2),
        MatchField("desk", same=0.5),
    ]
    people_df = make_df(
        spark,
        "id bigint, badge string, desk string",
        (1, "b", "d1"),
        (1, "b", "d2"),
        (2, "b", None),
    )
    odds = 0.05 * 0.9 / 1e-2
    confidence = pytest.approx(odds / (1 + odds))
    assert rows(match_rows(people_df, "id", fields), "id", "confidence") == [
        (1, confidence),
        (2, confidence),
    ]


def test_detects_misspelled_duplicates_injected_into_sample_employees(
    spark, sample_dir
):
    rng = random.Random(9)

    def add_typo(text):
        position = rng.choice(
            [
                i
                for i, letter in enumerate(text.partition("@")[0])
                if "a" <= letter <= "z"
            ]
        )
        return (
            text[:position]
            + rng.choice(["", "y", text[position] + "h"])
            + text[position + 1 :]
        )

    ddl = "emp_id bigint, full_name string, email string, hire_date date, address struct<postcode:string>"
    employees = query_warehouse_rows(
        sample_dir,
        """SELECT emp_id, full_name, email, hire_date, {'postcode': address.postcode} FROM employee_extract
        WHERE full_name SIMILAR TO '.*[a-z].*' AND email SIMILAR TO '.*[a-z].*@.*'
        QUALIFY count(*) OVER (PARTITION BY lower(trim(email))) = 1 ORDER BY 1""",
    )
    # Add typos to each duplicate's name and email, and give those with odd IDs a new hire date.
    duplicates = [
        (
            -emp_id,
            add_typo(name),
            add_typo(email),
            date(2024, 5, 1 + emp_id % 28) if emp_id % 2 else hire_date,
            address,
        )
        for emp_id, name, email, hire_date, address in rng.sample(employees, 200)
    ]
    matches = set(
        rows(
            match_people(make_df(spark, ddl, *employees, *duplicates)),
            "emp_id",
            "cluster_id",
        )
    )
    expected = {
        (emp_id, duplicate[0])
        for duplicate in duplicates
        for emp_id in (duplicate[0], -duplicate[0])
    }
    assert len(matches & expected) >= 0.95 * len(expected) and len(
        matches & expected
    ) >= 0.98 * len(matches)


def test_current_employees_with_same_email_share_a_cluster(spark, any_dir):
    cluster_by_emp_id = dict(
        rows(fuzzy_duplicate_employees(spark, any_dir), "emp_id", "cluster_id")
    )
    shared_email_query = f"""
        SELECT list(DISTINCT emp_id) FROM {sql.LIVE_EMPLOYEES}
        WHERE lower(trim(email)) NOT IN ('', '{PLACEHOLDER_EMAIL}')
        GROUP BY lower(trim(email)) HAVING count(DISTINCT emp_id) > 1"""
    assert all(
        len({cluster_by_emp_id[emp_id] for emp_id in emp_ids}) == 1
        for (emp_ids,) in query_warehouse_rows(any_dir, shared_email_query)
    )
    assert cluster_by_emp_id.keys() <= {
        emp_id
        for (emp_id,) in query_warehouse_rows(
            any_dir, f"SELECT emp_id FROM {sql.LIVE_EMPLOYEES}"
        )
    }
