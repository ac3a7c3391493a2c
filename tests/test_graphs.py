"""Test the graph, fuzzy matching and itemset operators against brute-force implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pyarrow as pa

from tests.comparing import assert_same_rows, collect_rows
from wardline.operators import graphs
from wardline.operators.itemsets import SupportThreshold, frequent_itemsets
from wardline.operators.near_matches import one_edit_links


def table(spark, column_names: str, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *((300, leaf) for leaf in range(301, 500)),
        (599, 599),
    ]
    edges += [(rng.randrange(500, 590), rng.randrange(500, 590)) for _ in range(50)]
    labels_df = graphs.component_labels(table(spark, "source target", edges))
    members_df = spark.range(600).selectExpr("id", "id AS node")

    component_ids = reference_components(range(600), edges)
    sizes = Counter(component_ids.values())
    expected = [
        (node, component_id, sizes[component_id])
        for node, component_id in component_ids.items()
    ]
    assert_same_rows(graphs.assign_group_ids(members_df, "id", labels_df), expected)


def test_finds_all_transitively_reachable_nodes(spark):
    edges_df = table(spark, "source target", [(n, n + 3) for n in range(100)])
    reachable_df = graphs.find_reachable_nodes(
        table(spark, "node", [(1,), (500,)]), edges_df
    )
    assert_same_rows(reachable_df, [(n,) for n in [*range(1, 101, 3), 500]])


def test_temporal_reachability_extends_longer_path_with_earlier_arrival(spark):
    contacts = [
        ("a", "c", 9),
        ("a", "b", 1),
        ("b", "c", 2),
        ("c", "d", 3),
        ("d", "e", 3),
    ]
    reachable_df = graphs.find_temporally_reachable_nodes(
        table(spark, "node time", [("a", 0)]),
        table(spark, "source target time", contacts),
        4,
    )
    assert_same_rows(reachable_df, [("a", 0, 0), ("b", 1, 1), ("c", 1, 9), ("d", 3, 3)])


def test_page_rank_with_dangling_nodes_and_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 3)
    rng = random.Random(2)
    edges = [(0, n) for n in range(1, 20)]
    edges += [(rng.randrange(10), rng.randrange(20)) for _ in range(40)]

    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(range(20), 1 / 20)
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / 20)
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    ranks_df = graphs.page_rank(table(spark, "source target", edges), iterations=7)
    assert_same_rows(ranks_df.select("node", "score"), scores.items())


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_one_edit_link_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(letters)
        for size in (3, 4, 5)
        for letters in product("aé😀", repeat=size)
    ]
    unique_profiles = {
        (rng.choice(texts), rng.choice("FM"), rng.randrange(12)) for _ in range(400)
    }
    long_text = "".join(rng.choice("abc") for _ in range(700))
    unique_profiles |= {
        (long_text, "F", 1),
        (long_text[:-1], "F", 2),
        ("xy" + long_text, "F", 1),
    }
    profiles = [
        (node, *profile) for node, profile in enumerate(sorted(unique_profiles))
    ]
    matching_pairs = [
        (a[0], b[0])
        for a, b in combinations(profiles, 2)
        if a[2] == b[2] and abs(a[3] - b[3]) <= 1 and within_one_edit(a[1], b[1])
    ]

    links_df = one_edit_links(
        table(spark, "node name sex age", profiles), "name", ["sex"], "age", 1
    )
    nodes = range(len(profiles))
    expected = reference_components(nodes, matching_pairs)
    assert reference_components(nodes, collect_rows(links_df)) == expected
    assert 10 < len(set(expected.values())) < len(profiles)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefgh", rng.randint(1, 5)) for _ in range(100)]
    baskets += [list("abcdefghijklmnopqrstuvwxyz")] * 2
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    support_counts = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in combinations(sorted(basket), n)
    )

    itemsets_df = frequent_itemsets(
        table(spark, "basket item", rows), SupportThreshold(2, Fraction(1, 25)), 4
    )
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 5
    ]
    assert_same_rows(itemsets_df.select("items", "baskets"), expected)
