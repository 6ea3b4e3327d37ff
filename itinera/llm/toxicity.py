"""A toxicity classifier that applies the factorization machine in `itinera.llm.factorization` to hashed terms.

The model can learn that an insult and the name of a group are toxic together although each is harmless alone. Terms are
lower-cased words and their prefixes, which inflected forms share, hashed into a fixed-size feature space. Training runs
in a single task on a bounded sample, and scoring takes one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import mix64
from itinera.llm.documents import returning_memory, with_results
from itinera.llm.factorization import (
    HASH_SLOTS,
    Batch,
    Features,
    Machine,
    fit_factorization_machine,
)
from itinera.llm.texts import ALPHANUMERIC, Texts
from itinera.operators.blocks import Columns
from itinera.operators.joins import union_all
from itinera.operators.sampling import SEED, uniform
from itinera.sources.scratch import staged

# Lengths in bytes of the word prefixes used as terms.
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_BATCHES = 10

_ENTRY_DTYPE = np.dtype([("slot", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `max_examples` caps the labelled texts used and `factors` caps the latent factors."""

    max_examples: int = 20_000
    factors: int = 4
    batch_size: int = 256
    seed: int = SEED


def term_features(texts: pa.Array) -> Features:
    """Return sublinear term frequencies, length-normalised so that spurious matches do not add up in long texts."""
    words = Texts(pc.utf8_lower(texts)).runs(ALPHANUMERIC)
    prefixes = words.heads()
    word_lengths = words.ends - words.starts
    hashes = [words.hashes()]
    text_indices = [words.owners]
    for stem_length in STEM_LENGTHS:
        eligible = np.flatnonzero(word_lengths >= stem_length)
        hashes.append(mix64(prefixes[eligible] << (64 - 8 * stem_length)))
        text_indices.append(words.owners[eligible])
    slots = np.concatenate(hashes).view(np.int64) & (HASH_SLOTS - 1)
    flat_indices, counts = np.unique(
        np.concatenate(text_indices) * HASH_SLOTS + slots, return_counts=True
    )
    row_lengths = np.diff(
        np.searchsorted(flat_indices, np.arange(len(texts) + 1) * HASH_SLOTS)
    )
    values = np.sqrt(counts) / np.repeat((words.counts + 20) ** 0.25, row_lengths)
    return Features(
        row_lengths, flat_indices & (HASH_SLOTS - 1), values.astype(np.float32)
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Machine:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Each class is randomly downsampled to at most half of `max_examples`, and the bias is corrected for the sampling.
    Null labels and ids are ignored, and an id with both labels counts as toxic. Texts are deduplicated so that a
    frequently repeated one does not dominate. If either class is missing, the model predicts a constant score, which is
    below 0.5 when there are no toxic examples.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    max_per_class = max(config.max_examples // 2, 1)
    sort_keys = uniform("doc_id", config.seed), "doc_id"
    sampled_labels = union_all(
        doc_labels.where(F.col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_per_class)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = staged(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))
    num_clean, num_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    if not num_clean or not num_toxic:
        return Machine.of_bias(math.log((num_toxic + 0.5) / (num_clean + 1)))
    model = _train_model(examples, config)
    model.bias += math.log(
        max(class_counts[1] / max_per_class, 1)
        / max(class_counts[0] / max_per_class, 1)
    )
    return model


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """Add `score`, the probability that the text is toxic. Null or empty texts are scored from the bias alone."""
    return with_results(
        docs,
        lambda texts: {"score": model.scores(term_features(texts))},
        "score double",
    )


def _train_model(examples: DataFrame, config: TrainingConfig) -> Machine:
    """Extract features in parallel, then fit the model in a single task with the examples in deterministic order."""

    def serialise_features(texts: pa.Array) -> Columns:
        features = term_features(texts)
        entries = np.rec.fromarrays([features.slots, features.values], _ENTRY_DTYPE)
        return {
            "entries": [
                row.tobytes()
                for row in np.split(entries, features.lengths.cumsum()[:-1])
            ]
        }

    def train(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in record_batches for row in batch.to_pylist()
        )
        num_batches = min(max(len(rows) // config.batch_size, MIN_BATCHES), len(rows))
        batches = []
        # Assign rows round-robin to stratify the batches by class, deleting consumed rows to free memory.
        for remaining in range(num_batches, 0, -1):
            labels, _, payloads = zip(*rows[::remaining])
            del rows[::remaining]
            entries = np.frombuffer(b"".join(payloads), _ENTRY_DTYPE)
            row_lengths = np.array(list(map(len, payloads))) // _ENTRY_DTYPE.itemsize
            # A plain copy would keep the dtypes pickled with the task, for which `np.add.at` has no fast path.
            features = Features(
                row_lengths,
                entries["slot"].astype(np.int32),
                entries["value"].astype(np.float32),
            )
            batches.append(Batch(features, np.array(labels)))
        with returning_memory():
            model = fit_factorization_machine(batches, config.factors, config.seed)
            batches.clear()
        yield pa.record_batch(
            {
                "bias": [model.bias],
                "tables": [np.vstack([model.weights, model.factors]).tobytes()],
            }
        )

    features_df = with_results(examples, serialise_features, "entries binary").select(
        "toxic", F.xxhash64("text"), "entries"
    )
    [(bias, params)] = (
        features_df.repartition(1)
        .mapInArrow(train, "bias double, tables binary")
        .collect()
    )
    params = np.frombuffer(params, np.float32).reshape(-1, HASH_SLOTS)
    return Machine(bias, params[0], params[1:])
