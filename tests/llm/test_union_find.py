"""Tests for the distributed union-find against a sequential reference implementation."""

import random

from ordermart.llm import storage
from ordermart.llm.union_find import union_links, with_components
from ordermart.operators.frames import create_small_df
from tests.support import collect_tuples


def create_links_df(spark, links):
    return create_small_df(spark, links, "a long, b long")


def reference_roots(links: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in links:
        component = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(component, component)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_root_is_min_id_for_chains_hubs_and_incremental_links(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(-60, 0), 60)
    links = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    links += [(2000, leaf) for leaf in range(1000, 1300)] * 2
    forest_df = union_links(create_links_df(spark, links))
    assert collect_tuples(forest_df) == collect_tuples(
        create_links_df(spark, list(reference_roots(links).items()))
    )

    new_links = [(100, 1299), (5000, 50), (-100, 5000)]
    assert dict(
        collect_tuples(union_links(create_links_df(spark, new_links), forest_df))
    ) == reference_roots(links + new_links)


def test_roots_match_reference_when_forest_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(storage, "_BROADCAST_ROWS", 0)
    links = [(9, 1), (9, 2), (2, 8), (8, 0), (5, 6), (6, 7)]
    assert dict(
        collect_tuples(union_links(create_links_df(spark, links)))
    ) == reference_roots(links)


def test_ignores_self_loops_nulls_and_redundant_links(spark):
    assert (
        collect_tuples(
            union_links(create_links_df(spark, [(1, 1), (None, 2), (None, None)]))
        )
        == []
    )
    forest_df = union_links(
        create_links_df(spark, [(1, 2), (2, 3)]),
        union_links(create_links_df(spark, [])),
    )
    assert (
        union_links(create_links_df(spark, [(3, 1), (4, None)]), forest_df) is forest_df
    )
    nodes_df = create_small_df(spark, [(1,), (3,), (4,), (None,)], "id long")
    assert dict(collect_tuples(with_components(nodes_df, forest_df))) == {
        1: 1,
        3: 1,
        4: 4,
        None: None,
    }
