from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from rulepress.operators.components import connected_groups
from rulepress.operators.similarity import MAX_PAIRED_SET_SIZE, find_similar_sets
from rulepress.plans import related
from rulepress.queries import insights
from rulepress.queries.views_sql import FIELD_VIEWS
from rulepress.sources.tables import FieldTables
from tests import brute_force
from tests.support import assert_same_rows, run_sql, table


@pytest.mark.parametrize("edges_per_task", [100_000, 150])
def test_connected_components_of_chain_star_and_sparse_graphs(spark, edges_per_task):
    rng = Random(0)
    nodes = [f"{n:04}" for n in rng.sample(range(4000), 4000)]
    chain, (hub, *spokes), sparse_nodes = nodes[:1500], nodes[1500:2500], nodes[2500:]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        (hub, hub),
        (spokes[0], hub),
    ]
    edges += [tuple(rng.choices([*sparse_nodes, "no node"], k=2)) for _ in range(700)]

    ids = table(spark, "id string", zip(nodes))
    components = connected_groups(
        ids, table(spark, "a string, b string", edges), edges_per_task
    )
    assert_same_rows(components, brute_force.find_connected_components(nodes, edges))


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_leader_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    units = [
        id_ for (id_,) in run_sql(data_dir, f"{FIELD_VIEWS} SELECT id FROM units")[1]
    ]
    _, pairs = run_sql(data_dir, f"{FIELD_VIEWS} SELECT * FROM clean_datasheets_leader")
    expected = brute_force.find_connected_components(
        units, [pair for pair in pairs if {*pair} <= {*units}]
    )
    assert_same_rows(insights.leader_groups(spark, data_dir), expected)
    tables = FieldTables(spark, data_dir)
    partitioned = related.leader_groups(
        tables["datasheets"], tables["datasheets_leader"], 200
    )
    assert_same_rows(partitioned, expected)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_ability_families(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, abilities = run_sql(
        data_dir, f"{FIELD_VIEWS} SELECT id, name, description FROM master"
    )
    edges = [
        (id_, (field_index, text.lower()))
        for id_, *texts in abilities
        for field_index, text in enumerate(texts)
        if text
    ]
    expected = brute_force.find_connected_components(
        [row[0] for row in abilities], edges
    )
    assert_same_rows(insights.ability_families(spark, data_dir), expected)
    master = table(spark, "id string, name string, description string", abilities)
    assert_same_rows(related.ability_families(master, edges_per_task=1000), expected)


@pytest.mark.parametrize(
    ("threshold", "largest_listed"),
    [
        (Fraction(4, 5), 1000),
        (Fraction(1, 3), 1000),
        (Fraction(1), 1000),
        (Fraction(4, 5), 200),
    ],
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, largest_listed):
    rng = Random(0)
    sets = {}
    for size in [
        1,
        2,
        3,
        4,
        5,
        9,
        15,
        52,
        MAX_PAIRED_SET_SIZE,
        MAX_PAIRED_SET_SIZE + 4,
        200,
    ] * 2:
        base_features = rng.sample(range(400), size)
        for _ in range(12):
            max_changes = rng.randint(0, size // 5 + 1)
            retained = rng.sample(
                base_features, max(1, size - rng.randint(0, max_changes))
            )
            added = rng.sample(
                range(rng.choice([400, 10**6])), rng.randint(0, max_changes)
            )
            sets[f"{len(sets):04}"] = {*retained, *added}
    sets |= {"giant": set(range(500)), "other giant": set(range(20, 510))}

    expected = [
        (a, b, float(similarity))
        for a, b in combinations(sets, 2)
        if (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= threshold
    ]
    members = [(id_, feature) for id_, features in sets.items() for feature in features]
    df = table(spark, "id string, feature int", members * 2)
    result = find_similar_sets(df, threshold, largest_listed)
    assert_same_rows(result, expected)
