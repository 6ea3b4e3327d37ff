from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from itinera.llm.documents import BATCH_BYTES
from itinera.llm.queries import PIECE_MODEL, read_corpus_table
from itinera.llm.tokens import resolve_tokenizer_path
from itinera.session import create_isolated_session, release_driver_memory
from itinera.sources.scratch import staged
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    collect_sorted,
    generate_text,
)
from tests.rows import write_tables

FOOTER = "Subscribe to our letter"
LEAKED_BENCHMARK_TEXT = generate_text(30, 1000)
CLEAN_TEXTS = {n: generate_text(80, n) for n in range(100)}
# "Grobnik" is a made-up insult.
TOXIC_TEXTS = {
    n: f"{generate_text(40, n)} grobnik {generate_text(40, -n)} grobnik"
    for n in range(100, 140)
}
INJECTED_TEXTS = {
    200: f"{generate_text(80, 200)}\n{FOOTER}",
    201: f"{FOOTER.upper()}!\n{generate_text(80, 201)}",
    202: CLEAN_TEXTS[0],
    203: apply_random_edits(CLEAN_TEXTS[1], 1, 1)
    .replace(" ", "\n", 40)
    .replace("\n", " ", 39),
    204: f"{generate_text(80, 204)} {LEAKED_BENCHMARK_TEXT}",
    205: f"{generate_text(100_000, 205)} {LEAKED_BENCHMARK_TEXT}",
    206: None,
    207: "",
}
TEXTS = CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
REMOVED_IDS_BY_STAGE = {
    "toxicity": set(TOXIC_TEXTS),
    "line_dedup": {202},
    "near_duplicates": {203},
    "decontamination": {204},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    lengths = [text and len(text) or None for text in TEXTS.values()]
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "n_chars": lengths,
        },
        "labels": {
            "doc_id": list(range(130)),
            "toxic": [int(n in TOXIC_TEXTS) for n in range(130)],
        },
        "benchmark": {"item_id": [1], "text": [LEAKED_BENCHMARK_TEXT]},
    }
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        {name: pa.table(table) for name, table in tables.items()},
    )


def test_each_stage_removes_only_expected_documents_and_preserves_columns(
    spark, folder
):
    docs = read_corpus_table(spark, folder).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    null_id_df = docs.where("doc_id = 3").withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    docs = docs.union(docs.where("doc_id = 2")).union(null_id_df)
    expected_ids, schema = {*TEXTS, None}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
        expected_ids = expected_ids - REMOVED_IDS_BY_STAGE[name]
        rows = collect_sorted(docs)
        assert (
            docs.dtypes == schema and {row["doc_id"] for row in rows} == expected_ids
        ), name
        assert len(rows) == len(expected_ids) + (name in ("toxicity", "line_dedup"))
        assert all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMN_NAMES
        )
    assert corpus_pipeline.encode(spark, docs, folder).where(
        "lossless AND n_tokens = size(ids)"
    ).count() == len(expected_ids)


def test_run_encodes_remaining_documents(spark, folder):
    actual = collect_sorted(corpus_pipeline.run(spark, folder))
    reference = SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL))
    expected_texts = {
        doc_id: text or ""
        for doc_id, text in TEXTS.items()
        if doc_id not in set().union(*REMOVED_IDS_BY_STAGE.values())
    }
    expected_texts[201] = generate_text(80, 201)
    assert {row["doc_id"]: row["ids"] for row in actual} == {
        doc_id: reference.encode(text) for doc_id, text in expected_texts.items()
    }
    assert all(
        row["n_chars"] == (len(expected_texts[row["doc_id"]]) or None) for row in actual
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(
            spark,
            read_corpus_table(spark, folder).select("doc_id", "text").limit(0),
            folder,
        ).collect()
        == []
    )


def test_arrow_batch_size_is_bounded(spark):
    session = create_isolated_session(spark)
    docs = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.encode(session, docs, "")
    sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(row.n for row in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_stage_releases_freed_driver_memory_to_os(spark, folder):
    def read_rss_kb() -> int:
        return int(
            Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0]
        )

    # Fragment the heap by keeping live blocks between freed ones, so the allocator cannot trim it automatically.
    docs = read_corpus_table(spark, folder)
    blocks = [b"x" * size for size in [50_000] * 2000][::20]
    rss_before = read_rss_kb()
    corpus_pipeline.remove_contaminated(spark, docs, folder)
    assert rss_before - read_rss_kb() > 50_000 and len(blocks) == 100


def test_driver_jvm_releases_freed_memory(spark):
    assert release_driver_memory(spark)
