"""Corpus pipeline from raw documents to token ids: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. Its result is written to shared
storage as Parquet and read back, so no stage is recomputed, even if executors are lost.
Stages that pass text to Python cap the Arrow batch size (see `bound_batches`); this does not affect results.
Each stage first releases unused driver memory, so that peak usage does not accumulate across stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.decontamination import find_contamination
from itinera.llm.documents import bound_batches, keeping_columns
from itinera.llm.jaccard import drop_near_duplicates
from itinera.llm.line_dedup import drop_repeated_lines
from itinera.llm.pieces import encode_pieces
from itinera.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    fit_toxicity_model,
)
from itinera.llm.tokens import resolve_tokenizer_path
from itinera.llm.toxicity import score_toxicity
from itinera.session import release_driver_memory
from itinera.sources.scratch import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a classifier trained on the labelled documents in `sf_dir`.

    Each row is scored on its full text only, with null treated as empty, so duplicate rows get the same result.
    Other columns are preserved regardless of their names or nulls. Empty input returns an empty result.
    """
    release_driver_memory(spark)
    bound_batches(spark)
    model = fit_toxicity_model(spark, sf_dir)
    return keeping_columns(
        docs,
        lambda df: score_toxicity(df, model).where(F.col("score") < TOXICITY_THRESHOLD),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and recompute `n_chars` where the text changed.

    Documents that become blank are dropped. Those that were already null or blank are kept, as are rows without an id.
    The occurrence of a line with the smallest id is kept, and duplicate rows keep the same lines. Texts and lines are
    never truncated. Other columns are preserved regardless of their names or nulls. Empty input returns an empty result.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = drop_repeated_lines(df).where(r"n_removed = 0 OR text RLIKE r'\S'")
        return deduped_df.withColumns(
            {
                name: F.expr(f"IF(n_removed = 0, {name}, length(text))")
                for name in length_columns
            }
        )

    release_driver_memory(spark)
    length_columns = {"n_chars"} & set(docs.columns)
    return keeping_columns(docs, deduplicate_lines, *length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Rows without words or without an id never match and are all kept. Texts are never
    truncated. Other columns are preserved regardless of their names or nulls. Empty input returns an empty result.
    """
    release_driver_memory(spark)
    bound_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where 5% or more of the text overlaps with passages from the benchmark in `sf_dir`.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result. Other
    columns are preserved regardless of their names or nulls. Empty input returns an empty result.
    """
    release_driver_memory(spark)
    bound_batches(spark)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return keeping_columns(
        docs, lambda df: find_contamination(df, benchmark).where("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids`, `n_tokens` and a `lossless` flag (the ids decode back to the text).

    Null or empty text has no ids, long texts are encoded in full, and duplicate rows get identical ids. Other columns
    are preserved unless they have one of these three names. Empty input returns an empty result.
    """
    release_driver_memory(spark)
    bound_batches(spark)
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the encoded documents. Empty input returns an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
