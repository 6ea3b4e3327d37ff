"""Run each operator with its production settings on a folder of Parquet tables such as `documents` and `labels`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.collocations import find_collocations
from itinera.llm.decontamination import find_contamination
from itinera.llm.factorization import Machine
from itinera.llm.jaccard import similarity_groups
from itinera.llm.licences import scan_licences
from itinera.llm.line_dedup import drop_repeated_lines
from itinera.llm.personal_data import CORE_RECOGNISERS, RECOGNISERS, find_personal_data
from itinera.llm.pieces import encode_pieces
from itinera.llm.quality import check_quality
from itinera.llm.secrets import (
    PATTERNS,
    find_secrets,
    fit_character_model,
    labelled_samples,
)
from itinera.llm.token_store import TokenStore, write_token_store
from itinera.llm.tokens import resolve_tokenizer_path
from itinera.llm.top_k_search import quantise_embeddings, top_inner_products
from itinera.llm.toxicity import fit_toxicity, score_toxicity
from itinera.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 2
TOXICITY_THRESHOLD = 0.5

# Hold out 20% of the labels from training so the classifier can be evaluated on them.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `folder` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return five quality metrics per document, plus the `base_failed` (too short or repetitive) and `kept` flags."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    quality_df = check_quality(read_corpus_table(spark, folder), report=metrics)
    return quality_df.selectExpr("doc_id", *metrics, base_failed, "kept")


def token_shards(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset, token count and checksum."""
    docs = read_corpus_table(spark, folder)
    output_path = output_path or new_scratch_path(spark, "tokens")
    write_token_store(
        docs,
        output_path,
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        EOS_ID,
    )
    return (
        TokenStore.open(output_path)
        .fetch(docs)
        .selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and matched word counts, benchmark item count and digest, and a contamination flag per document."""
    matches_df = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return matches_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> Machine:
    """Fit the toxicity classifier on the documents in `folder`, excluding held-out labels."""
    train_labels = read_corpus_table(spark, folder, "labels").where(
        f"NOT {_HOLDOUT_PREDICATE}"
    )
    return fit_toxicity(read_corpus_table(spark, folder), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout flag, toxicity score and predicted label for each document."""
    scored_df = score_toxicity(
        read_corpus_table(spark, folder), fit_toxicity_model(spark, folder)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def piece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, folder),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's three-word shingle count and near-duplicate group at a Jaccard threshold of 0.9."""
    return similarity_groups(
        read_corpus_table(spark, folder), words=3, threshold=0.9, count_links=False
    )


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document names or quotes, with the position and score of each match."""
    return scan_licences(read_corpus_table(spark, folder)).select(
        "doc_id", "licences", "matches"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans by kind, with counts and a digest of e-mail, IP, card and phone matches."""
    kinds = [recogniser.kind for recogniser in RECOGNISERS]
    spans_df = find_personal_data(read_corpus_table(spark, folder))
    return _build_span_report(
        spans_df, kinds, len(CORE_RECOGNISERS), order=("rank", "start")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the number removed."""
    return drop_repeated_lines(read_corpus_table(spark, folder)).select(
        "doc_id", "n_removed", "text"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of assignments, access keys and hex keys."""
    docs = read_corpus_table(spark, folder)
    spans_df = find_secrets(docs, fit_character_model(labelled_samples(docs)))
    return _build_span_report(
        spans_df, [*PATTERNS, "random"], len(PATTERNS), order=("start", "rank")
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product (quantised at scale 256) for each id divisible by 50."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, folder, "embeddings"), scale=256
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations of two to five words per language, with the counts used to score them."""
    return find_collocations(read_corpus_table(spark, folder))


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], n_base_kinds: int, order: Sequence[str]
) -> DataFrame:
    """List spans as `kind:start:end`, sorted by `order`, with counts and a digest of the first `n_base_kinds` kinds."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "start": span["start"],
            "rank": F.array_position(F.lit(list(kinds)), span["kind"]),
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[name].alias(name) for name in order), label.alias("label")
        )

    sorted_df = spans_df.select(
        "doc_id", F.sort_array(F.transform("spans", to_sort_struct)).alias("listed")
    )
    ranked_kinds = enumerate(kinds[:n_base_kinds], 1)
    count_exprs = (
        f"bigint(size(filter(listed, x -> x.rank = {rank}))) AS n_{kind}"
        for rank, kind in ranked_kinds
    )
    digest_expr = f"sha2(array_join(filter(listed, x -> x.rank <= {n_base_kinds}).label, ','), 256) AS base_sha256"
    return sorted_df.selectExpr(
        "doc_id", *count_exprs, digest_expr, "array_join(listed.label, ',') AS spans"
    )
