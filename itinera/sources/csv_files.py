"""CSV file I/O for the published extracts and the cleaned corpus that text mining produces for clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import cells, csv
from itinera.layouts import Field, Layout
from itinera.sources.csv_records import read_records
from itinera.sources.scratch import staged

# Shared CSV dialect: Latin-1, semicolon-delimited, with a header row and quotes escaped by doubling.
CSV_OPTIONS = {
    "encoding": "ISO-8859-1",
    "sep": ";",
    "header": True,
    "quote": '"',
    "escape": '"',
}
# Prevent Spark from trimming values or rewriting embedded line breaks.
VERBATIM_WRITE_OPTIONS = {
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
CORPUS_HEADER = "justificativa_urgencia_viagem"


def read_extract_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the files at `path` by column position, ignoring header names. `row_id` increases in file and line order.

    A record with the wrong field count or an unterminated quote has null fields and keeps its raw text in
    `malformed_record`, so the load quarantines it. After a runaway quote, each line becomes a separate malformed row.
    The result is staged so that the text is parsed only once.
    """
    parsed = read_records(spark, path, len(layout.fields)).selectExpr(
        "*", f"{csv.fields('record')} AS fields"
    )
    is_valid = f"NOT runaway AND size(fields) = {len(layout.fields)}"
    validated = parsed.selectExpr(
        "position",
        f"IF({is_valid}, fields, NULL) AS fields",
        f"IF({is_valid}, NULL, record) AS record",
    )
    columns = (
        f"{cells.text(f'fields[{i}]')} AS {name}" for i, name in enumerate(layout.names)
    )
    return staged(
        validated.selectExpr(
            "position AS row_id", *columns, "record AS malformed_record"
        )
    )


def write_corpus(documents: DataFrame, path: str) -> None:
    """Write each non-empty `text` to the new directory `path`, unchanged except that non-Latin-1 characters become `?`."""
    latin1_text = F.regexp_replace("text", r"[^\x00-\xFF]", "?").alias(CORPUS_HEADER)
    documents.where("text <> ''").select(latin1_text).write.options(
        **CSV_OPTIONS, **VERBATIM_WRITE_OPTIONS
    ).csv(path)


def read_corpus_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the texts written by `write_corpus`, dropping missing values. Each file is read by a single task."""
    records = (
        spark.read.schema("text string")
        .options(**CSV_OPTIONS, **VERBATIM_WRITE_OPTIONS, multiLine=True)
        .csv(path)
    )
    return records.where(cells.is_present("text"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read single-column corpus files of any size or origin as (doc_id, text), dropping missing texts."""
    records = read_extract_csv(spark, path, Layout("corpus", (Field("text"),)))
    if malformed := records.where("malformed_record IS NOT NULL").first():
        raise ValueError(
            f"The corpus must have one column, but not so at position {malformed.row_id} of {path}"
        )
    return records.where("text IS NOT NULL").selectExpr("row_id AS doc_id", "text")
