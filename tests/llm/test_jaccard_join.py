"""Tests comparing the Jaccard join, overlap search and connected components with brute force."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm import divide_skip, jaccard_join
from roadtally.llm.components import connected_components
from roadtally.llm.divide_skip import InvertedLists, merge_skip
from roadtally.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from roadtally.llm.jaccard_tile import Tile
from roadtally.llm.postings import BUCKET_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    lower_ascii,
    generate_text,
    spaced_words,
)
from tests.settings import session_settings


def shingles(text, width):
    words = spaced_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        ):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def groups_of(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def brute_force(rows, similarity):
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    for row_index, group in groups_of(
        range(len(rows)), all_links(sets, similarity.threshold)
    ).items():
        doc_ids = {rows[member][0] for member in group} - {None}
        yield rows[row_index][0], len(sets[row_index]), min(doc_ids, default=None), len(
            group
        )


def generate_near_duplicates(seed):
    """Generate chains and clusters of near-duplicates, many near any threshold, some sharing a passage."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 25).split()
    texts = []
    for _ in range(12):
        variants = [
            generate_text(rng, rng.randint(1, 70)).split()
            + shared_passage * rng.randint(0, 1)
        ]
        for _ in range(rng.choice([0, 1, 5, 40])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    "xyZz", k=1
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(1_000), len(texts)), texts))


@pytest.mark.parametrize(
    "seed, similarity",
    [
        (1, SimilarityConfig()),
        (2, SimilarityConfig(4, 0.85, 400)),
        (3, SimilarityConfig(2, 0.6, 900)),
    ],
)
def test_components_match_brute_force_regardless_of_tile_size(spark, seed, similarity):
    rows = generate_near_duplicates(seed)
    with session_settings(spark, {BUCKET_SETTING: "8000"}):
        result_df = near_duplicate_groups(documents(spark, rows), similarity)
    expected = list(brute_force(rows, similarity))
    assert max(size for *_, size in expected) > 10
    assert_same_rows(result_df, expected)


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "One two"),
        (21, "one\nTWO"),
        (22, "one two three"),
        (None, "z"),
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        brute_force(rows, SimilarityConfig()),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(4))
    pairs_df, members_df = similar_pairs(
        documents(spark, rows), SimilarityConfig(tile_shingles=500)
    )
    min_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    doc_ids = list(min_id_by_set.values())
    expected = [
        (*sorted([doc_ids[i], doc_ids[j]]), jaccard)
        for i, j, jaccard in all_links(list(min_id_by_set), 0.8)
    ]
    assert len(expected) > 30
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        members_df,
        [(doc_id, min_id_by_set[shingles(text, 5)]) for doc_id, text in rows],
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = enumerate(
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ]
    )
    result_df = near_duplicate_groups(documents(spark, rows), SimilarityConfig(1, 0.85))
    assert collect_by_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_tile_row_count_is_linear_in_near_duplicate_group_size(spark, monkeypatch):
    tile_row_counts = []
    original_search = jaccard_join._search

    def counting_search(layout, sets, similarity, links_of):
        tile_row_counts.append(layout.tiles(similarity.tile_shingles).count())
        return original_search(layout, sets, similarity, links_of)

    def make_variant(doc_id):
        """Return an edited copy. Every fifth has seven words replaced, too many to match any other."""
        positions = range(5 + doc_id % 20, 180, 175 if doc_id % 5 else 25)
        return " ".join(
            f"w{doc_id}" if i in positions else word for i, word in enumerate(words)
        )

    monkeypatch.setattr(jaccard_join, "_search", counting_search)
    words = generate_text(1, 200).split()
    docs_df = documents(
        spark, [(doc_id, make_variant(doc_id)) for doc_id in range(1_500)]
    )
    component_ids = collect_by_id(
        near_duplicate_groups(docs_df, SimilarityConfig(tile_shingles=10_000)),
        "component_id",
    )
    assert component_ids == {
        doc_id: 1 if doc_id % 5 else doc_id for doc_id in range(1_500)
    }
    assert sum(tile_row_counts) < 4 * len(component_ids)


def test_row_numbering_is_deterministic_when_retry_reorders_input(spark):
    docs_df = documents(spark, generate_near_duplicates(5)).coalesce(1)
    ascending_df, descending_df = (
        jaccard_join._index_documents(
            docs_df.sort("text", ascending=ascending).checkpoint(), SimilarityConfig()
        )
        for ascending in (True, False)
    )
    assert_same_rows(ascending_df, descending_df)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 120)
    other_text = generate_text(2, 120)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, other_text),
    ]
    rows += [
        (6, None),
        (7, None),
        (8, "tied " + generate_text(3, 120)),
        (8, generate_text(3, 120)),
        (None, "z"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(doc_id for doc_id, _ in deduplicated) == {
        3: 2,
        6: 1,
        7: 1,
        8: 1,
        None: 1,
    }
    assert {(3, f"{text} more"), (3, other_text), (None, "z")} < set(deduplicated)


def test_empty_input_returns_no_groups_or_pairs(spark):
    result_dfs = near_duplicate_groups(documents(spark, [])), *similar_pairs(
        documents(spark, [])
    )
    assert [df.collect() for df in result_dfs] == [[], [], []]


@pytest.mark.parametrize("threshold", [0.6, 0.75, 0.85])
def test_tile_merges_same_components_as_brute_force(threshold):
    rng = random.Random(threshold)
    for _ in range(100):
        nodes = range(rng.randint(1, 60))
        sets = [set(rng.sample(range(14), rng.randint(1, 11))) for _ in nodes]
        components = [rng.choice([node, node, node, 0, 1]) for node in nodes]
        columns = {"node": nodes, "component": components, "size": list(map(len, sets))}
        columns |= {
            "typicality": [rng.random() for _ in nodes],
            "shingles": map(sorted, sets),
        }
        actual = Tile(pa.table(columns), Fraction(str(threshold))).spanning_links()
        expected = (
            (components[i], components[j]) for i, j, _ in all_links(sets, threshold)
        )
        assert groups_of(components, actual) == groups_of(components, expected)


@pytest.mark.parametrize("least", [1, 2, 4, 9])
def test_merge_skip_matches_brute_force_counts(least):
    rng = random.Random(least)
    for _ in range(50):
        posting_lists = [
            sorted(rng.sample(range(30), rng.randint(0, 25))) for _ in range(8)
        ]
        counts = sorted(Counter(sum(posting_lists, [])).items())
        assert list(merge_skip(posting_lists, least)) == [
            (i, n) for i, n in counts if n >= least
        ]


@pytest.mark.parametrize("probe_cost", [0, 0.002, 0.2, 1_000])
def test_divide_skip_is_exact_regardless_of_split_point(probe_cost, monkeypatch):
    monkeypatch.setattr(divide_skip, "_PROBE_COST", probe_cost)
    rng = np.random.default_rng(1)
    sets = [np.flatnonzero(rng.random(300) < np.linspace(0, 1, 300)) for _ in range(60)]
    inverted_index = InvertedLists(sets[10:])
    for query in sets[:20]:
        overlaps = [len(np.intersect1d(query, candidate)) for candidate in sets[10:]]
        for min_overlap in (1, 95, 105, 400):
            actual = list(zip(*inverted_index.search(query, min_overlap)))
            assert actual == [
                (set_id, n) for set_id, n in enumerate(overlaps) if n >= min_overlap
            ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (7, 7),
        (800, 800),
    ]
    groups = groups_of({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
