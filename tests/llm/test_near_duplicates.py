"""Test MinHash signatures against weighted Jaccard similarity, and duplicate clusters against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.arrays import mix64, sizes_to_offsets
from skyledger.llm.darts import (
    WeightedSets,
    build_shingle_sets,
    compute_minhash_signatures,
)
from skyledger.llm.near_duplicates import NearDuplicateDetector
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
)


def brute_force_duplicate_classes(texts):
    word_lists = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in word_lists
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum(
            min(shingles[a][key], shingles[b][key])
            for key in shingles[a].keys() & shingles[b].keys()
        )
        if 5 * intersection >= 4 * (
            shingles[a].total() + shingles[b].total() - intersection
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts():
    """Build near-threshold variants, a transitive chain, texts sharing a passage, exact duplicates and edge cases."""
    words = prose(1, 400).split()
    passage = prose(2, 80)
    return [
        *(
            replace_random_words(prose(0, 150), 1 + seed % 5, seed)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{prose(100 + seed, 9 + seed % 12)} {passage}" for seed in range(80)),
        *(prose(300 + seed % 20, 30) for seed in range(60)),
        prose(300, 30).upper().replace(" ", " \t"),
        *EDGE_CASE_TEXTS,
        "X",
        "spam " * 50,
        "spam " * 200,
    ]


@pytest.mark.parametrize("scale", [0.05, 1, 40])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(scale):
    weights_a, weights_b = scale * np.random.default_rng(0).exponential(1, (2, 60))
    hashes = mix64(np.arange(1, 61, dtype=np.uint64))
    sets = WeightedSets(
        hashes,
        np.tile(np.arange(60), 3),
        np.r_[weights_a, weights_b, 3 * weights_a],
        sizes_to_offsets([60] * 3),
    )

    signature_a, signature_b, signature_tripled = compute_minhash_signatures(sets, 2000)

    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.04)
    assert (signature_a == signature_tripled).mean() == pytest.approx(1 / 3, abs=0.04)


def test_signatures_are_finite_and_independent_of_batch():
    texts = ["", "one", prose(1), prose(2, 3000)]

    batch_signatures = compute_minhash_signatures(
        build_shingle_sets(pa.array(texts), 5), 120
    )

    assert np.isfinite(batch_signatures).all()
    assert (
        batch_signatures
        == [
            compute_minhash_signatures(build_shingle_sets(pa.array([text]), 5), 120)[0]
            for text in texts
        ]
    ).all()


@pytest.mark.parametrize("cell_bytes", [8_000, NearDuplicateDetector.cell_bytes])
def test_clusters_match_brute_force_regardless_of_cell_size(spark, cell_bytes):
    texts = make_near_duplicate_texts()

    actual = collect_by_doc_id(
        NearDuplicateDetector(cell_bytes=cell_bytes).classes(documents(spark, texts)),
        "class_id",
    )

    assert actual == brute_force_duplicate_classes(texts)


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [f"a{i}" for i in range(104)], [f"b{i}" for i in range(104)]
    texts = [
        " ".join(words)
        for words in (
            word_lists[0],
            word_lists[0][:84],
            word_lists[1],
            word_lists[1][:83],
        )
    ]

    assert collect_by_doc_id(
        NearDuplicateDetector().classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    texts = [
        prose(1),
        prose(1),
        replace_random_words(prose(1), 1, 1),
        prose(1),
        prose(2),
        prose(3),
        prose(4),
        None,
    ]
    ids = [-5, -5, 7, None, 8, 9, 9, 2**62]
    docs = documents(spark, texts, doc_id=ids, class_id=list("abcdefgh"), row=[1] * 8)

    deduplicated_df = NearDuplicateDetector().drop(docs)

    assert deduplicated_df.schema == docs.schema
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -5,
        8,
        9,
        2**62,
        None,
    ]
