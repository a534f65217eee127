import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    create_corpus_df,
    words,
)
from tripweave.llm import near_duplicates
from tripweave.llm.components import connected_components
from tripweave.llm.dart_minhash import compute_signatures
from tripweave.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tripweave.llm.shingle_sets import (
    TileMember,
    parity_bitmaps,
    iter_candidate_pairs,
    similarities,
)
from tripweave.llm.words import mix64


def shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def links(texts: list[str]) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if similarity(left, right) >= 0.8
    }


def compute_reference_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_near_duplicate_texts(n_groups: int, group_size: int) -> list[str]:
    """Generate texts by editing up to four words of an earlier one, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(5), []
    for group_id in range(n_groups):
        variants = [words(rng.choice([70, 130, 134]), group_id)]
        for variant_id in range(group_size - 1):
            edited = list(rng.choice(variants))
            for new_word in words(rng.randint(0, 4), f"{group_id}/{variant_id}"):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 2)] = [new_word]
            variants.append(edited)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 1], [1, 1, 1, 5]),
        ([0.2, 3.5, 0.01], [0.9, 1.5, 0.02]),
        ([1] * 3000, [2] * 3000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    elements = np.tile(mix64(np.arange(1, len(left) + 1, dtype=np.uint64)), 2)
    left_signature, right_signature = compute_signatures(
        np.repeat([0, 1], len(left)), elements, np.array(left + right), 8000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    elements = mix64(np.arange(1, 301, dtype=np.uint64))
    batched = compute_signatures(np.arange(300) // 3, elements, np.ones(300), 125)
    unbatched = [
        compute_signatures(np.zeros(3, int), doc_elements, np.ones(3), 125)[0]
        for doc_elements in elements.reshape(-1, 3)
    ]
    assert (batched == unbatched).all()


def test_exact_similarity_matches_reference():
    left = make_near_duplicate_texts(1, 30)
    right = ["a a a a a a a", "", *make_near_duplicate_texts(1, 30)[:-2]]
    actual = similarities(
        pa.array([*left, "A a a a a a"]), pa.array([*right, right[0]]), 5
    )["similarity"]
    assert actual.tolist() == [
        similarity(shingles(a), shingles(b)) for a, b in zip(left, right)
    ] + [2 / 3]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives():
    texts = make_near_duplicate_texts(3, 40)
    sketches = parity_bitmaps(pa.array(texts), 5)
    assert len(set(map(len, sketches["bitmap"]))) > 1
    members = [
        TileMember(node, node, *sketch, True, True, True)
        for node, sketch in enumerate(zip(*sketches.values()))
    ]
    candidate_pairs = {
        pair[:2] for pair in iter_candidate_pairs(members, 0.8, nearest_only=False)
    }
    true_pairs = links(texts)
    assert candidate_pairs >= true_pairs and len(candidate_pairs) < 1.3 * len(
        true_pairs
    )


def test_clusters_match_brute_force_with_small_tiles(spark):
    texts = make_near_duplicate_texts(6, 40) + [
        " ".join(words(60, f"alone {i}")) for i in range(20)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, *texts), NearDuplicateSettings(tile_size=5)
    )
    assert collect_sorted_by_id(
        clusters_df, "class_id"
    ) == compute_reference_components(len(texts), links(texts))


def test_large_cluster_needs_about_one_exact_comparison_per_distinct_text(
    spark, monkeypatch
):
    base_words = words(200, "family")
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        " ".join([*base_words[: i % 200], f"new{i}", *base_words[i % 200 + 1 :]])
        for i in range(3000)
    ]
    assert set(
        collect_sorted_by_id(
            near_duplicate_classes(documents(spark, *texts, *texts[:1] * 3000)),
            "class_id",
        )
    ) == {0}
    assert sum(pair_counts) < 3100


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((39, leaf) for leaf in range(25, 39)), (22, 22)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert [
        roots.get(node, node) for node in range(40)
    ] == compute_reference_components(40, edges)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_duplicate = (
        30,
        EDGE_CASE_DOCUMENTS[21][1].upper().lower() + " and more",
        None,
    )
    duplicates = [
        (None, EDGE_CASE_DOCUMENTS[0][1], "b"),
        (1, EDGE_CASE_DOCUMENTS[1][1] + " tail", "b"),
        long_duplicate,
    ]
    docs = create_corpus_df(
        spark, "documents", EDGE_CASE_DOCUMENTS + duplicates
    ).selectExpr("*", "7 AS row_key", "8 AS node")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(row[0] for row in EDGE_CASE_DOCUMENTS) - Counter(
        [21, 22, None, 23]
    )
    assert Counter(
        tuple(row) for row in deduped_df.select("doc_id", "row_key", "node").collect()
    ) == Counter((doc_id, 7, 8) for doc_id in expected.elements())
