import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from itinera.llm import queries
from itinera.llm.factorization import HASH_SLOTS, Batch, Machine
from itinera.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    term_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    stored_rows,
)
from tests.rows import make_df


def scores(docs, model) -> np.ndarray:
    return np.array(
        [row["score"] for row in collect_sorted(score_toxicity(docs, model))]
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic XOR labels: one adjective is toxic only with a fictional group, the other only with an object.
    rng = random.Random(1)
    cases = [
        (rng.choice(["rotten", "disposable"]), rng.choice(["zorbians", "apples"]))
        for _ in range(800)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(8, n, 50)} {a} {generate_text(5, -n, 50)} {b}"
            for n, (a, b) in enumerate(cases)
        ],
    )
    toxic = np.array(
        [(adjective == "rotten") == (noun == "zorbians") for adjective, noun in cases]
    )
    labels = make_df(spark, doc_id=range(600), toxic=toxic[:600].astype(int))
    pairwise_accuracy, linear_accuracy = (
        (
            (
                scores(
                    docs, fit_toxicity(docs, labels, TrainingConfig(factors=factors))
                )
                >= 0.5
            )
            == toxic
        )[600:].mean()
        for factors in (4, 0)
    )
    assert pairwise_accuracy > 0.97 and linear_accuracy < 0.65


def test_learns_term_interactions_in_large_vocabulary(spark):
    # Synthetic adjectives and nouns. The label depends only on how they are paired.
    rng = random.Random(1)
    terms = ["".join(rng.choices("bcdfgklmpvz", k=7)) for _ in range(40)]
    pairs = np.array([(rng.randrange(20), rng.randrange(20, 40)) for _ in range(8000)])
    docs = documents(
        spark,
        [
            f"{generate_text(60, n, 10**5)} {terms[a]} {terms[b]}"
            for n, (a, b) in enumerate(pairs)
        ],
    )
    toxic = pairs.sum(axis=1) % 2
    model = fit_toxicity(docs, make_df(spark, doc_id=range(6400), toxic=toxic[:6400]))
    assert ((scores(docs, model) >= 0.5) == toxic)[6400:].mean() > 0.95


def test_logits_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 0, 1])
    x = term_features(
        pa.array([generate_text(12, 1), None, generate_text(9, 2), "word"])
    )
    model = Machine(
        0.3, rng.normal(size=HASH_SLOTS), rng.normal(0, 0.3, (2, HASH_SLOTS))
    )
    rows = np.split(np.arange(len(x.slots)), x.lengths.cumsum()[:-1])
    vectors = model.factors[:, x.slots].T * x.values[:, None]
    pairwise_terms = [
        sum(vectors[i] @ vectors[j] for i, j in combinations(row, 2)) for row in rows
    ]
    linear_terms = [model.weights[x.slots[row]] @ x.values[row] for row in rows]
    np.testing.assert_allclose(
        model.logits(x), 0.3 + np.add(linear_terms, pairwise_terms)
    )

    def compute_loss() -> float:
        return (np.logaddexp(0, model.logits(x)) - model.logits(x) * labels).sum()

    for params, gradients in zip(
        [model.weights, *model.factors], model.slopes(Batch(x, labels))[1]
    ):
        for slot in x.slots[::7]:
            loss_before = compute_loss()
            params[slot] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[x.slots == slot].sum(), abs=1e-4
            )


def test_sampled_training_is_partition_invariant_and_long_text_is_not_truncated(spark):
    # "Grobnik" is a made-up insult.
    texts = [
        (
            f"{generate_text(30, n)} grobnik{'aeiou'[n % 5]}"
            if n % 4 == 0
            else generate_text(30, n)
        )
        for n in range(400)
    ]
    toxic = [int(n % 4 == 0) for n in range(400)]
    labels = make_df(
        spark, doc_id=[*range(400), 0, None, 999], toxic=[*toxic, None, 1, 1]
    )
    docs = documents(spark, texts)
    config = TrainingConfig(max_examples=160)
    eval_docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(5000, 1),
            f"{generate_text(5000, 1)} {'GROBNIKS! ' * 60}",
        ],
    )
    first, second = (
        scores(eval_docs, fit_toxicity(df, labels, config))
        for df in (docs, docs.repartition(7))
    )
    assert first.tolist() == second.tolist() and first[0] == first[1]
    assert (first[:-1] < 0.5).all() and 0.5 < first[-1] <= 1 and first.min() >= 0


@pytest.mark.parametrize("marks", [[], [0, 0], [1, 1]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks):
    docs = documents(spark, ["one", "two", None])
    labels = spark.createDataFrame(enumerate(marks), "doc_id long, toxic int")
    [score] = set(scores(docs, fit_toxicity(docs, labels)))
    assert (score >= 0.5) == (1 in marks)


def test_toxicity_query_is_accurate_on_held_out_labels(spark, medium_folder):
    predictions = {
        row["doc_id"]: row
        for row in collect_sorted(queries.toxicity_scores(spark, medium_folder))
    }
    assert len(predictions) == len(stored_rows(medium_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in stored_rows(medium_folder, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    toxic, clean = (
        [
            predictions[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic) >= 0.6 and np.mean(clean) <= 0.02
