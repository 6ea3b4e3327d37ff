import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from itinera.llm import queries
from itinera.llm.arrays import offsets_of
from itinera.llm.jaccard import drop_near_duplicates, similarity_groups
from itinera.llm.shingles import Incidence
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
)
from tests.llm.graphs import find_connected_components
from tests.rows import tuples


def all_pairs(
    texts, shingle_size: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in token_lists
    ]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    pairs = (
        (i, a, j, b)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and b
    )
    edges = [
        (i, j)
        for i, a, j, b in pairs
        if (numerator + denominator) * len(a & b) >= numerator * (len(a) + len(b))
    ]
    roots = find_connected_components(len(shingles), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(shingles))
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in range(len(shingles))
    ]


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr("itinera.llm.shingles.ENTRIES_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    left, right = (
        rng.random((num_rows, 400)) < np.linspace(0, 0.9, 400) ** 4
        for num_rows in (70, 50)
    )
    sparse = [
        Incidence(np.nonzero(matrix)[1], offsets_of(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (sparse[0].overlaps(sparse[1]) == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_similarity_join_matches_reference_with_long_columns_and_tiled_blocks(
    spark, no_broadcast, monkeypatch, width, threshold
):
    monkeypatch.setattr("itinera.llm.jaccard.SHORT_COLUMN_ROWS", 4)
    monkeypatch.setattr("itinera.llm.jaccard.STRIP_ROWS", 25)
    edit_chain = [generate_text(150, 1)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    large_group = [
        apply_random_edits(generate_text(120, 2), seed % 4, seed) for seed in range(90)
    ]
    small_groups = [
        apply_random_edits(generate_text(20 + 9 * group, group), variant, variant)
        for group in range(10, 40)
        for variant in range(3)
    ]
    boilerplate = [
        f"{generate_text(80, 3)} {generate_text(seed % 15, seed)}"
        for seed in range(100, 140)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *large_group,
        *small_groups,
        *boilerplate,
        *generate_fuzz_texts(60, ["a ", "B ", "b ", "c\n"], 14),
    ]
    random.Random(1).shuffle(texts)
    result = similarity_groups(documents(spark, texts), width, float(threshold))
    assert tuples(result) == all_pairs(texts, width, threshold)


def test_deduplication_finds_same_groups_without_all_edges_of_large_group(
    spark, monkeypatch
):
    monkeypatch.setattr("itinera.llm.jaccard.STRIP_ROWS", 12)
    large_group = [
        apply_random_edits(generate_text(300, 1), 1 + seed % 9, seed)
        for seed in range(130)
    ]
    texts = [
        *large_group,
        *(apply_random_edits(text, 1, 1) for text in large_group[::3]),
    ]
    expected = [
        (doc_id,)
        for doc_id, _, component, _ in all_pairs(texts, 5, "0.8")
        if doc_id == component
    ]
    assert (
        tuples(drop_near_duplicates(documents(spark, texts)).select("doc_id"))
        == expected
        and len(expected) > 5
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numeric_texts = [
        " ".join(map(str, range(start, start + count)))
        for start, count in ((0, 100), (0, 90), (11, 89))
    ]
    long_text = " ".join(f"w{n}" for n in range(200_000))
    texts = [
        *numeric_texts,
        long_text,
        f"{long_text} more",
        " ".join([long_text, *(f"v{n}" for n in range(30_000))]),
    ]
    result = collect_sorted(similarity_groups(documents(spark, texts), 1, 0.9))
    assert [row["component_id"] for row in result] == [0, 0, 2, 3, 3, 5]


def test_handles_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(100, seed) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, apply_random_edits(a, 1, 1)),
        (None, a),
        (3, b),
        (4, b),
        (4, c),
        (5, c),
        (6, None),
        (6, None),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    ids, _, components, degrees = zip(*tuples(similarity_groups(docs)))
    assert ids == (None, 1, 1, 2, 3, 4, 4, 5, 6, 6)
    assert components == (None, 1, 1, 1, 3, 3, 3, 3, 6, 6) and degrees == (
        0,
        2,
        2,
        2,
        1,
        1,
        1,
        1,
        0,
        0,
    )
    assert tuples(drop_near_duplicates(docs)) == [
        (None, a),
        (1, a),
        (3, b),
        (6, None),
        (6, None),
    ]


def test_near_duplicate_query_matches_reference(spark, small_folder):
    texts = [doc["text"] for doc in stored_rows(small_folder)]
    assert tuples(queries.near_duplicate_groups(spark, small_folder)) == [
        row[:3] for row in all_pairs(texts, 3, "0.9")
    ]
