"""Compare graph algorithms and entity resolution with brute-force results. Customer names are synthetic."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tests.builders import time_at, make_df, route, rows, table, make_trip
from waybill.operators import graph, identity
from waybill.sources.fleet import Export


def collect_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_edit_distance(a: str, b: str, max_edits: int = 2) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def expected_groups(deliveries: list[tuple[str, str]]) -> list[tuple]:
    package_counts = Counter(name for name, _ in deliveries)
    normalized = {
        name: re.sub(" +", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")
        for name in package_counts
    }
    names_by_address = defaultdict(set)
    for name, address in deliveries:
        if address:
            names_by_address[address].add(normalized[name])
    edges = [
        pair
        for texts in names_by_address.values()
        for pair in combinations(texts, 2)
        if within_edit_distance(*pair)
    ]
    expected = []
    for component in collect_components(normalized.values(), edges):
        names = [name for name in package_counts if normalized[name] in component]
        canonical_name = min(names, key=lambda name: (-package_counts[name], name))
        expected += [
            (name, canonical_name, len(names), sum(map(package_counts.get, names)))
            for name in names
        ]
    return sorted(expected)


def test_connected_components_handles_long_chains_stars_and_duplicate_edges(
    many_partitions,
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 901), (901, 900)]
    )
    actual = defaultdict(set)
    for node, component in graph.connected_components(
        make_df("a int, b int", edges)
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == collect_components(
        {node for edge in edges for node in edge}, edges
    )


def test_shortest_paths_prefer_fewer_legs_at_equal_cost():
    rng, cities = random.Random(1), range(14)
    edge_costs = {(n, n + 1): 1 for n in range(9)}
    edge_costs |= {tuple(rng.sample(cities, 2)): rng.randrange(2, 9) for _ in range(18)}
    best = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    for via, a, b in product(cities, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            candidate = tuple(map(sum, zip(best[a, via], best[via, b])))
            best[a, b] = min(best.get((a, b), candidate), candidate)
    paths_df = graph.shortest_paths(
        make_df(
            "origin int, destination int, cost bigint",
            [(*k, v) for k, v in edge_costs.items()],
        )
    )
    assert rows(paths_df) == sorted((*pair, *path) for pair, path in best.items())


def test_edge_cost_is_lower_median_duration_in_whole_seconds():
    routes_df = table(
        "routes", route("B", origin_city="A"), route("A", origin_city="A")
    )
    trips = [
        make_trip(arrival_datetime=time_at(seconds=seconds))
        for seconds in (0.9, 10.9, 20.9, 30, 40)
    ] + [make_trip(route_id=2)]
    assert rows(graph.find_city_fastest_paths(table("trips", *trips), routes_df)) == [
        ("A", "B", 20, 1, 20)
    ]


@pytest.mark.parametrize("crowded_bucket", [2, identity.BUCKET_SPLIT_THRESHOLD])
def test_similar_text_pairs_match_brute_force_components_within_two_edits(
    crowded_bucket,
):
    rng = random.Random(2)
    texts = {"".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(70)}
    texts |= {f"tienda número {rng.randrange(300)} ltda." for _ in range(60)}
    for _ in range(60):
        chars = list("almacenes del 📦 norte")
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(["", "x", "é"])
        texts.add("".join(chars))
    expected = [
        pair for pair in combinations(sorted(texts), 2) if within_edit_distance(*pair)
    ]
    texts_df = make_df(
        "place int, text string", [(1, text) for text in texts] + [(2, "abc")]
    )
    actual = rows(identity.find_similar_text_pairs(texts_df, crowded_bucket))
    assert set(actual) <= set(expected) and collect_components(
        texts, actual
    ) == collect_components(texts, expected)


def test_clique_of_similar_texts_yields_few_pairs_and_preserves_connectivity():
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789"
    texts = [*map("".join, product(alphabet, repeat=2)), "#z#9", "##q", "%%%%"]
    pairs = rows(
        identity.find_similar_text_pairs(
            make_df("place int, text string", [(1, text) for text in texts])
        )
    )
    assert len(pairs) < 4 * len(texts)
    assert collect_components(texts, pairs) == {
        frozenset(texts[:-1]),
        frozenset(["%%%%"]),
    }


def test_normalized_names_match_globally_and_fuzzy_matches_require_same_address():
    deliveries = [
        ("José Paz", "Calle 1"),
        (" JOSÉ  PAZ ", "Calle 2"),
        ("Josá Pas", "Calle 2"),
        ("Josá Pas", "Calle 3"),
        ("Rosá Mas", "Calle 3"),
        ("José Pax", "Calle 4"),
        ("José Pay", ""),
        ("José Paw", ""),
        ("", "Calle 5"),
        ("  ", "Calle 6"),
    ]
    deliveries_df = table(
        "deliveries",
        *(
            {"customer_name": name, "delivery_address": address}
            for name, address in deliveries
        ),
    )
    actual = rows(identity.resolve_customer_identities(deliveries_df))
    assert actual == expected_groups(deliveries)
    assert ("José Paz", "Josá Pas", 4, 5) in actual


def test_export_customer_groups_match_brute_force(spark, export):
    deliveries_df = Export(spark, export)["deliveries"]
    expected = expected_groups(rows(deliveries_df, "customer_name", "delivery_address"))
    assert rows(identity.resolve_customer_identities(deliveries_df)) == expected
