"""Read input tables from a single directory, where each is a file or subdirectory named `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from itinera.layouts import LAYOUTS, Layout

SCHEMAS = {
    **{
        layout.table: ", ".join(
            ["row_id bigint", *(f"{name} string" for name in layout.names)]
        )
        for layout in LAYOUTS
    },
    "extract_files": "file_id bigint, file_name string, layout string, received_at timestamp_ntz, content binary",
    "fee_requests": "request_id bigint, id_passagem bigint, percentual int, requested_at timestamp_ntz",
    "delete_requests": "request_id bigint, id_processo string, requested_at timestamp_ntz",
    "phrase_corpus": "doc_id bigint, text string",
    "phrase_vectors": "doc_id bigint, phrase string, vector array<double>, theme int",
    "stop_lists": "word string, list_name string",
    "tag_lexicon": "token string, tag string",
    "lemma_lexicon": "token string, word_class string, lemma string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_extracts(
    spark: SparkSession, input_dir: str, *layouts: Layout
) -> dict[Layout, DataFrame]:
    """Read the extracts for the given layouts, defaulting to all four."""
    return {
        layout: read_table(spark, input_dir, layout.table)
        for layout in layouts or LAYOUTS
    }


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata-only fingerprint that changes when a file under `paths` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    agg_exprs = (
        "count(*)",
        "sum(length)",
        "bit_xor(xxhash64(path, length, modificationTime))",
    )
    file_count, total_bytes, digest = files.selectExpr(*agg_exprs).first()
    return f"{file_count} files of {total_bytes or 0} bytes, digest {digest}"


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the named table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default, Spark ignores arriving files whose modification time is over a week older than the latest file's.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a plain path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")
