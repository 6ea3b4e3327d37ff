"""Parse extract files delivered as (file_id, layout, content) rows of a table or stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions import cells, csv
from itinera.layouts import LAYOUTS, Layout


def split_records(files: DataFrame) -> DataFrame:
    """Split files into records: file_id, layout, record_no, fields, `well_formed`, and the raw `record` if malformed.

    Headers, empty lines and files with unknown layouts are skipped. A record is malformed if it has the wrong field
    count or an unterminated quote at the end of the file. `files` must not contain duplicates.
    """
    field_counts = (
        "map("
        + ", ".join(f"'{layout.kind}', {len(layout.fields)}" for layout in LAYOUTS)
        + ")"
    )
    records_expr = csv.records("decode(content, 'ISO-8859-1')")
    return (
        known_files(files)
        .selectExpr(
            "file_id", "layout", f"posexplode({records_expr}) AS (record_no, record)"
        )
        .where("record_no > 0")
        # Repartition so that the records of a single large file are distributed across all tasks.
        .repartition("file_id", "record_no")
        .selectExpr("*", f"{csv.fields('record')} AS fields")
        .selectExpr("*", f"size(fields) = {field_counts}[layout] AS well_formed")
        .withColumn("record", F.expr("IF(well_formed, NULL, record)"))
    )


def known_files(files: DataFrame) -> DataFrame:
    """Return the files that use one of the four supported layouts."""
    return files.where(F.col("layout").isin([layout.kind for layout in LAYOUTS]))


def named_fields(
    records: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Parse a layout's well-formed records into one string column per field, retaining any `passthrough_columns`."""
    layout_records = records.where(f"well_formed AND layout = '{layout.kind}'")
    field_exprs = (
        f"{cells.text(f'fields[{position}]')} AS {name}"
        for position, name in enumerate(layout.names)
    )
    return layout_records.selectExpr(
        "file_id", "record_no", *passthrough_columns, *field_exprs
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text and source file."""
    return records.where("NOT well_formed").select(
        "file_id", "layout", "record_no", "record"
    )


def build_file_log(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the well-formed (`records`) and `malformed` records per file, including empty files."""
    record_statuses = records.select("file_id", "layout", "well_formed").unionByName(
        known_files(files).select("file_id", "layout"), allowMissingColumns=True
    )
    counts = F.expr("count_if(well_formed) AS records"), F.expr(
        "count_if(NOT well_formed) AS malformed"
    )
    return record_statuses.groupBy("file_id", "layout").agg(*counts)
