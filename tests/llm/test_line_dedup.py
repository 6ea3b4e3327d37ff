import random
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import remove_repeated_lines
from itinera.llm import line_dedup, queries
from itinera.llm.line_dedup import (
    anchored_edits,
    drop_repeated_lines,
    without_common_ends,
)
from itinera.llm.line_hashes import hashed_lines
from itinera.llm.line_segments import segment_candidates
from itinera.sources.scratch import staged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
    words,
)
from tests.llm.graphs import find_connected_components
from tests.rows import tuples


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def simhashes(line: str) -> list[list[int]]:
    """Return the line's SimHash blocks for each applicable band (character trigrams, words)."""

    def digest(*parts: str) -> int:
        return reduce(
            lambda seed, part: xxhash.xxh64_intdigest(part.encode(), seed), parts, 42
        )

    tokens, padded = line.split(), f" {line} "
    trigram_hashes = [digest(padded[i : i + 3]) for i in range(len(line))]
    word_hashes = [
        digest(*tokens[i : i + 1 + (len(word.encode()) <= 4)])
        for i, word in enumerate(tokens)
    ]
    bands = [trigram_hashes] * (len(line) < 64 or len(line) // 16 > len(tokens)) + [
        word_hashes
    ] * (len(line) >= 54)

    def compute_blocks(features: list[int]) -> list[int]:
        hashes = np.array(features, np.uint64)
        unique_hashes = np.unique(hashes.view(np.int64))
        starts = np.searchsorted(unique_hashes, [2**61 * i for i in range(-4, 4)])
        samples = [
            unique_hashes.take(range(start, start + 5), mode="wrap") for start in starts
        ]
        return [
            sum(1 << bit for bit in range(64) if (sample >> bit & 1).sum() > 2)
            for sample in samples
        ]

    return list(map(compute_blocks, bands))


def edit_distance(left: str, right: str) -> int:
    """Compute Levenshtein distance with the bit-parallel algorithm of Myers (1999), one integer per column vector."""
    match_masks = dict.fromkeys(left + right, 0)
    full_mask = (1 << len(left)) - 1
    for i, char in enumerate(left):
        match_masks[char] |= 1 << i
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        diag_zero = (
            ((match_masks[char] & vert_pos) + vert_pos) ^ vert_pos
            | match_masks[char]
            | vert_neg
        ) & full_mask
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | full_mask ^ (diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def similar_pairs(lines: list[str], similarity: str) -> list[tuple[int, int]]:
    """Return the index pairs of lines whose edit distance meets the similarity threshold.

    An edit changes at most three trigrams, so most pairs are pruned without computing the distance.
    """
    max_edits = [int((1 - Fraction(similarity)) * len(line)) for line in lines]
    trigrams = [{line[i : i + 3] for i in range(len(line) - 2)} for line in lines]

    def is_similar(i: int, j: int) -> bool:
        limit = max(max_edits[i], max_edits[j])
        is_candidate = (
            abs(len(lines[i]) - len(lines[j])) <= limit
            and len(trigrams[i] - trigrams[j]) <= 3 * limit
        )
        return is_candidate and edit_distance(lines[i], lines[j]) <= limit

    return [pair for pair in combinations(range(len(lines)), 2) if is_similar(*pair)]


def reference_dedup(texts, similarity: str = "0.85") -> list[str | None]:
    """Deduplicate lines by comparing all distinct pairs, keeping the first occurrence in each group."""
    lines = list(
        dict.fromkeys(
            filter(
                None,
                (
                    normalised(line)
                    for text in texts
                    for line in (text or "").split("\n")
                ),
            )
        )
    )
    group_by_line = dict(
        zip(
            lines,
            find_connected_components(len(lines), similar_pairs(lines, similarity)),
        )
    )
    seen = set()

    def should_keep(line: str) -> bool:
        group = group_by_line.get(normalised(line))
        return group is None or group not in seen and not seen.add(group)

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_simhash_matches_reference_for_any_length_and_punctuation(spark):
    texts = [
        *(generate_text(count, count) for count in range(1, 60)),
        "Ünï, ÜNÏ… 汉字 x_1",
        " ".join(map(str, range(150_000))),
    ]
    texts += ["汉字没有空格" * 30, "la " * 50]
    texts += generate_fuzz_texts(
        400,
        [
            "a",
            "B",
            "É",
            "½",
            "汉",
            "😀",
            "𝔲",
            " ",
            ". ",
            ", ",
            ".",
            "_",
            "×",
            "\r",
            "\x85",
        ],
        8,
    )
    normalised_lines = list(filter(None, map(normalised, texts)))
    actual = sorted(hashed_lines(documents(spark, texts)).collect())
    expected = [
        (blocks, len(line)) for line in normalised_lines for blocks in simhashes(line)
    ]
    assert [
        ([block % 2**64 for block in row.simhash], row.length) for row in actual
    ] == expected
    assert len({row.line for row in actual}) == len(set(normalised_lines))


def test_stripping_affixes_preserves_distance_and_anchored_cost_is_upper_bound(spark):
    pairs = [
        ("", ""),
        ("", "a"),
        ("aaa", "aaaaa"),
        ("same", "same"),
        ("la " * 90 + "x", "x" + "la " * 80),
    ]
    pairs += pairwise(generate_fuzz_texts(150, ["a", "b ", "é ", "😀"], 60))
    pairs += [
        (
            generate_text(80, seed),
            apply_random_edits(generate_text(80, seed), seed % 9, seed),
        )
        for seed in range(40)
    ]
    distance_exprs = without_common_ends("a", "b", "levenshtein(x, y)"), anchored_edits(
        "a", "b", "96"
    )
    distances_df = spark.createDataFrame(pairs, "a string, b string").selectExpr(
        "*", *distance_exprs
    )
    assert all(
        exact == edit_distance(a, b) <= bound
        for a, b, exact, bound in distances_df.collect()
    )


def test_exact_mode_matches_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    chain = [generate_text(70, 1, 10**6)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1, step))
    cluster = [
        apply_random_edits(generate_text(50, 2, 10**6), seed % 5, seed)
        for seed in range(60)
    ]
    # Permutations of the same words have the same hash, so one bucket holds several groups.
    permutations = [" ".join(rng.sample(words(40, 3, 10**6), 40)) for _ in range(5)]
    reordered = [
        apply_random_edits(line, seed % 2, seed)
        for line in permutations
        for seed in range(6)
    ]
    lines = [
        *chain,
        *cluster,
        *reordered,
        *(generate_text(12, seed) for seed in range(60)),
        *["", "---", "Share!", "share"] * 8,
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
    ]
    actual = collect_sorted(
        drop_repeated_lines(documents(spark, texts), 0.95, exact=True)
    )
    assert (
        [row["text"] for row in actual]
        == reference_dedup(texts, "0.95")
        != reference_dedup(texts, "1")
    )


def test_detects_near_duplicates_of_any_length_up_to_max_edit_distance(spark):
    # Synthetic lines with evenly spaced typos.
    texts = []
    for seed, count in enumerate([3, 5, 12, 30, 50, 110, 400] * 6):
        line = generate_text(count, seed, 10**6)
        chars, n_typos = list(line), len(line) * 15 // 100 + seed % 2
        for i in (n * len(line) // n_typos for n in range(n_typos)):
            chars[i] = ["", "é", chars[i] + "𝔲"][seed % 3]
        texts += [line, "".join(chars), apply_random_edits(line, 1, seed)]
    actual = collect_sorted(drop_repeated_lines(documents(spark, texts), exact=True))
    assert [row["text"] for row in actual] == reference_dedup(texts)
    assert {row["n_removed"] for row in actual[1::3]} == {0, 1}


@pytest.mark.parametrize("similarity", ["0.4", "0.85"])
def test_multi_pass_segment_candidates_include_all_similar_pairs(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr("itinera.llm.line_segments.SEGMENTS_PER_PASS", 700)
    # Synthetic strings, truncated or padded at either end to shift their segments as far as possible.
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices("abcdé𝔲", k=length))
        for length in [*range(2, 70, 3), *[20] * 25]
    ]
    edit_limits = [
        (line, int((1 - Fraction(similarity)) * len(line))) for line in base_lines
    ]
    variants = [
        (
            x,
            x[n:],
            x[: len(x) - n],
            x[n // 2 :] + "z" * (n // 2),
            "z" * n + x,
            x + "z" * n,
        )
        for x, n in edit_limits
    ]
    lines = sorted({line for group in variants for line in group})
    rows = [(n, line, len(line), n) for n, line in enumerate(lines)]
    lines_df = staged(
        spark.createDataFrame(
            rows, "line bigint, plain string, length int, component bigint"
        )
    )
    candidates = (
        segment_candidates(lines_df, 1 - Fraction(similarity))
        .select("line", "other")
        .collect()
    )
    assert (
        {tuple(sorted(pair)) for pair in candidates}
        >= set(similar_pairs(lines, similarity))
        != set()
    )


def test_approximate_mode_has_high_recall_and_no_false_positives(spark, no_broadcast):
    lines = [
        generate_text(count, seed, 10**6)
        for seed, count in enumerate([6, 12, 25, 50, 110, 400] * 25)
    ]
    near_duplicates = [
        apply_random_edits(line, 1 + line.count(" ") // 20, 1) for line in lines
    ]
    texts = [
        *lines,
        *near_duplicates,
        generate_text(30_000, 1),
        apply_random_edits(generate_text(30_000, 1), 3, 1),
    ]
    actual = [
        row["n_removed"]
        for row in collect_sorted(drop_repeated_lines(documents(spark, texts)))
    ]
    expected = np.array([not text for text in reference_dedup(texts[:-2])])
    assert (
        actual[-2:] == [0, 1]
        and (actual[:-2] <= expected).all()
        and sum(actual[:-2]) >= 0.95 * expected.sum() > 100
    )


def test_links_large_clusters_via_representatives_and_resolves_simhash_collisions(
    spark,
):
    rng = random.Random(1)
    cluster = [
        apply_random_edits(generate_text(60, 2, 10**6), 2, seed) for seed in range(300)
    ]
    permutations = [" ".join(rng.sample(words(40, 3, 10**6), 40)) for _ in range(8)]
    texts = [
        *cluster,
        *(f"{line} {extra}" for line in permutations for extra in line.split()[:2]),
    ]
    assert [
        row["text"]
        for row in collect_sorted(drop_repeated_lines(documents(spark, texts)))
    ] == reference_dedup(texts)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nA.\nb"),
        (1, "a\nA.\nb"),
        (2, "b\nc"),
        (2, "d\n\na\n"),
        (3, "b"),
        (4, None),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    assert tuples(drop_repeated_lines(docs)) == [
        (None, "a\nb", 0),
        (1, "a\nb", 1),
        (1, "a\nb", 1),
        (2, "c", 1),
        (2, "d\n\n", 1),
        (3, "", 1),
        (4, None, 0),
    ]


def test_query_has_high_recall_and_no_false_positives(spark, small_folder):
    texts = [doc["text"] for doc in stored_rows(small_folder)]
    exact_df = drop_repeated_lines(
        queries.read_corpus_table(spark, small_folder), exact=True
    )
    assert [row["text"] for row in collect_sorted(exact_df)] == (
        expected := reference_dedup(texts)
    )
    actual = [
        row["text"]
        for row in collect_sorted(queries.deduplicated_lines(spark, small_folder))
    ]
    retained, lower_bound, upper_bound = (
        {
            (doc_index, line)
            for doc_index, text in enumerate(result)
            for line in text.split("\n")
            if line
        }
        for result in (actual, expected, reference_dedup(texts, "1"))
    )
    assert lower_bound <= retained < upper_bound and len(
        retained - lower_bound
    ) <= 0.05 * len(upper_bound - lower_bound)


@pytest.fixture
def crowded_pairs(monkeypatch) -> list[str]:
    """Return ten unrelated lines and a near-duplicate of each, with SimHashes patched to all share just one block."""
    blocks = F.expr("transform(sequence(0, 7), n -> IF(n = 0, 1L, xxhash64(line, n)))")
    monkeypatch.setattr(
        line_dedup,
        "hashed_lines",
        lambda docs: hashed_lines(docs).withColumn("simhash", blocks),
    )
    lines = [generate_text(30, seed, 10**6) for seed in range(10)]
    return [*lines, *(apply_random_edits(line, 1, 1) for line in lines)]


def test_links_near_duplicates_sharing_only_a_hot_bucket(spark, crowded_pairs):
    actual = [
        row["text"]
        for row in collect_sorted(drop_repeated_lines(documents(spark, crowded_pairs)))
    ]
    assert actual == reference_dedup(crowded_pairs) == [*crowded_pairs[:10], *[""] * 10]


def test_pipeline_drops_near_duplicates_sharing_only_a_hot_bucket(spark, crowded_pairs):
    deduplicated_df = remove_repeated_lines(spark, documents(spark, crowded_pairs), "")
    assert [row["text"] for row in collect_sorted(deduplicated_df)] == crowded_pairs[
        :10
    ]
