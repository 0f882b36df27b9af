"""Tests for connected components and for tiling the members of a group for pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from postlens.llm.components import connected_components
from postlens.llm.tiles import deal_tiles
from tests.llm.brute_force import least_reachable
from tests.support import create_df, rows


def test_handles_chains_stars_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(-20, 40), 60)
    star_edges = [(500, leaf) for leaf in range(100, 160)]
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        *star_edges,
        (900, 900),
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_edge_table_returns_no_rows(spark):
    assert rows(connected_components(create_df(spark, "a long, b long", []))) == []


def test_tiles_have_bounded_size_and_cover_all_pairs_not_already_connected(spark):
    known_components = {
        member: 7 if member < 300 else None if member % 2 else member % 3
        for member in range(340)
    }
    members = [
        ("mixed", member, 1, component)
        for member, component in known_components.items()
    ]
    members += [("copies", member, 1, 7) for member in range(300)]
    tiles = defaultdict(list)
    for row in deal_tiles(
        create_df(spark, "key string, id long, load int, kin long", members),
        ["key"],
        20,
    ).collect():
        tiles[row.key, row.low_block, row.high_block].append(row.id)

    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert all(
        (a, b) in covered_pairs
        for a, b in combinations(known_components, 2)
        if known_components[a] is None or known_components[a] != known_components[b]
    )
    assert max(map(len, tiles.values())) <= 60
    assert Counter(member for tile in tiles.values() for member in tile)[0] == 2
    assert {key for key, *_ in tiles} == {"mixed"}
