"""Test exact, near-duplicate and substring deduplication against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.llm import jobs, relative_lz
from clicklens.llm.arrays import Ragged, lengths_to_offsets
from clicklens.llm.bk_trees import BkTrees
from clicklens.llm.components import connected_components, find_local_components
from clicklens.llm.exact_dedup import group_exact_copies
from clicklens.llm.simhash import build_cell_masks, link_fingerprints
from clicklens.llm.substring_dedup import remove_repeated_passages
from clicklens.storage import Scratch, create_small_dataframe
from tests.llm import brute_force
from tests.support import sort_rows, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def test_exact_duplicates_match_brute_force(spark, corpus):
    assert collect_sorted_rows(
        jobs.find_exact_copies(spark, corpus.folder)
    ) == sort_rows(brute_force.exact_copies(corpus.texts))


def test_exact_dedup_distinguishes_texts_at_radix_digit_boundaries(spark):
    texts = [
        "",
        "a",
        "aa",
        "aa",
        "aa\0",
        "aaa",
        "é",
        "è",
        *("a" * n + suffix for n in (33, 34, 35) for suffix in "ab"),
    ]
    docs = list(enumerate(texts * 2 + ["alone"]))
    grouped_df = group_exact_copies(
        create_small_dataframe(spark, docs, DOCS_SCHEMA), first_digit=2
    )
    expected = sort_rows(row[:4] for row in brute_force.exact_copies(docs))
    assert (
        collect_sorted_rows(
            grouped_df.select("doc_id", "keep_id", "group_size", "kept")
        )
        == expected
    )
    assert grouped_df.select("group").distinct().count() == len(set(texts)) + 1


def test_near_duplicates_match_brute_force(spark, corpus):
    assert collect_sorted_rows(
        jobs.find_near_copies(spark, corpus.folder)
    ) == sort_rows(brute_force.find_near_duplicates(corpus.texts))


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints that form chains and dense clusters by flipping a few bits of earlier ones."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 0x123456789ABCDEF]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_finds_exactly_the_pairs_within_the_radius(radius):
    fingerprints = np.unique(generate_clustered_fingerprints(400))
    cells = np.zeros_like(fingerprints)
    pairs = {
        (a, b)
        for a, b in zip(
            *BkTrees.build(cells, fingerprints).search(cells, fingerprints, radius)
        )
        if a < b
    }
    assert pairs == {
        tuple(sorted(pair))
        for pair in brute_force.find_hamming_pairs(fingerprints.tolist(), radius)
    }


@pytest.mark.parametrize("count, masks", [(0, 4), (10**8, 10), (10**11, 20)])
def test_at_least_one_mask_excludes_any_three_flipped_bits(count, masks):
    cell_masks = build_cell_masks(count, 3)
    rng = random.Random(1)
    assert len(cell_masks) == masks
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in cell_masks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_skewed_shards_preserve_connected_components(spark, max_broadcast_nodes):
    fingerprints = generate_clustered_fingerprints(500)
    component_by_node = brute_force.components(
        fingerprints, brute_force.find_hamming_pairs(fingerprints, 3)
    )
    with Scratch() as scratch:
        fingerprints_df = create_small_dataframe(
            spark, zip(fingerprints), "fingerprint bigint"
        )
        edges_df = link_fingerprints(
            fingerprints_df,
            3,
            scratch,
            part_size=16,
            max_broadcast_nodes=max_broadcast_nodes,
        )
        roots = collect_sorted_rows(connected_components(edges_df, scratch))
    assert roots == sorted(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )


def test_long_chain_forms_single_component(spark):
    chain_df = create_small_dataframe(
        spark, ((node + 1, node) for node in range(200)), "node bigint, root bigint"
    )
    with Scratch() as scratch:
        assert collect_sorted_rows(connected_components(chain_df, scratch)) == [
            (node, 0) for node in range(1, 201)
        ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_local_components_match_brute_force(edges):
    component_by_node = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    root_by_node = dict(
        zip(
            *find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T),
            strict=True,
        )
    )
    assert root_by_node == {
        node: min(nodes)
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    }


def test_substring_dedup_matches_brute_force(spark, corpus):
    expected = [
        (*fields, brute_force.sha256(deduped_text))
        for *fields, deduped_text in brute_force.without_repeats(corpus.texts)
    ]
    assert collect_sorted_rows(
        jobs.cut_repeated_passages(spark, corpus.folder)
    ) == sort_rows(expected)


@pytest.mark.parametrize("window, crowded", [(6, 10**6), (6, 10), (1, 10), (20, 100)])
def test_removes_repeated_passages_across_small_blocks(spark, window, crowded):
    rng = random.Random(window)
    shared_words = rng.choices("abcdefg", k=60)
    texts = [
        rng.choices("abc", k=rng.randint(0, 40))
        + shared_words[rng.randint(0, 60) :][:30]
        for _ in range(150)
    ]
    docs = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), 150), texts, strict=True)
    ]
    deduped_df = remove_repeated_passages(
        create_small_dataframe(spark, docs, DOCS_SCHEMA).repartition(3),
        window,
        200,
        crowded,
    )
    assert collect_sorted_rows(
        deduped_df.drop("removed")
    ) == brute_force.without_repeats(docs, window)


def test_removes_repeated_passage_spanning_two_lz_factors(spark):
    docs = [(1, "a b c d x"), (2, "y c d e y"), (3, "z a b c d e z")]
    row = (
        remove_repeated_passages(
            create_small_dataframe(spark, docs, DOCS_SCHEMA), window=3
        )
        .where("doc_id = 3")
        .first()
    )
    assert (row.text, row.removed) == ("z z", [(1, 6)])


def test_window_hash_collisions_do_not_change_lz_factors(monkeypatch):
    texts = Ragged(np.array([1, 2, 3, 4, 5, 6, 9, 4, 5, 6]), lengths_to_offsets([6, 4]))
    original_combine = relative_lz.combine
    monkeypatch.setattr(
        relative_lz,
        "combine",
        lambda symbols, salt: original_combine(symbols * (salt > 1), salt),
    )
    assert [
        offsets.tolist() for offsets in relative_lz.find_long_factors(texts, 3)
    ] == [[7], [10]]
