import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from itinera.jobs import intake
from itinera.layouts import LAYOUTS, PAYMENT
from itinera.sources.csv_files import (
    CORPUS_HEADER,
    read_corpus,
    read_corpus_texts,
    read_extract_csv,
    write_corpus,
)
from itinera.sources.csv_records import LINES_PER_FILE
from tests import brute_force
from tests.rows import make_df, tuples

COLUMN_NAMES_BY_LAYOUT = {layout.kind: layout.names for layout in LAYOUTS}


def expected_fields(files: list[dict]) -> set[tuple]:
    return {
        (
            file["file_id"],
            record_no,
            name,
            None if value in brute_force.NULL_VALUES else value,
        )
        for file in files
        for record_no, record in enumerate(
            brute_force.csv_records(file["content"].decode("latin-1"))
        )
        if record_no
        and record
        and len(record) == len(COLUMN_NAMES_BY_LAYOUT.get(file["layout"], ()))
        for name, value in zip(COLUMN_NAMES_BY_LAYOUT[file["layout"]], record)
    }


def scrambled_files(count: int, max_lines: int) -> list[str]:
    """Generate synthetic CSV file contents from values that exercise parser edge cases."""
    rng = random.Random(5)
    edge_cases = [
        "",
        "a",
        "é ",
        "NA",
        '"NA"',
        '""',
        '"x;y"',
        '"a""b"',
        '"l\r\nm\n"',
        'a"b',
        '"a"b"',
    ]
    edge_cases += ["\rx", "\x85", '"', "\\", '"\n\n;\n"']

    def generate_line() -> str:
        fields = rng.choices(edge_cases, k=rng.choice([0, 9, 10, 10, 10, 11]))
        return ";".join(fields) + rng.choice(["\n", "\r\n", ""])

    contents = [
        "".join(generate_line() for _ in range(rng.randrange(max_lines)))
        for _ in range(count)
    ]
    return [*contents, "\n\r\nh\n" + ";" * 10 + '"cut', "h\n" + ";" * 9 + '"cut""']


def test_ingesting_fuzzed_files_is_idempotent_and_accounts_for_every_record(
    spark, warehouse
):
    contents = [*scrambled_files(400, 6), 'h\n"' + 'ab""\n' * 50_000 + '"' + ";" * 9]
    files = [
        {"file_id": n, "layout": "payment", "content": text.encode("latin-1")}
        for n, text in enumerate(contents)
    ]
    input_files = [
        *files,
        *files[:5],
        {"file_id": -1, "layout": "other", "content": b"h\nx"},
    ]
    for _ in range(2):
        intake.take_in_files(
            make_df(
                spark, **{key: [file[key] for file in input_files] for key in files[0]}
            ),
            warehouse,
        )

    stored_df = warehouse.read(intake.records_table_name(PAYMENT)).unpivot(
        ["file_id", "record_no"], None, "name", "value"
    )
    assert set(tuples(stored_df)) == expected_fields(
        files
    ) and stored_df.count() == len(expected_fields(files))
    valid_flags_by_file = [
        [len(record or ()) == 10 for record in brute_force.csv_records(text)[1:]]
        for text in contents
    ]
    expected_log = [
        (n, "payment", sum(flags), len(flags) - sum(flags))
        for n, flags in enumerate(valid_flags_by_file)
    ]
    assert tuples(warehouse.read(intake.LOG_TABLE)) == expected_log
    assert warehouse.read(intake.MALFORMED_TABLE).count() == sum(
        entry[3] for entry in expected_log
    )


@pytest.mark.parametrize("block_bytes", ["150", "128MB"])
def test_csv_parsing_is_independent_of_partition_size(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    contents = [*scrambled_files(6, 120), 'h\n"' + 'ab""\n' * 200 + '"' + ";" * 9]
    for file_index, text in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode("latin-1"))
    expected = [
        (
            [None if value in brute_force.NULL_VALUES else value for value in record]
            if len(record or ()) == 10
            else None
        )
        for text in contents
        for record in brute_force.csv_records(text)[1:]
    ]
    rows = tuples(read_extract_csv(spark, str(tmp_path), PAYMENT))
    assert [
        values if malformed is None else None for _, *values, malformed in rows
    ] == expected
    assert rows[-1][0] == (len(contents) - 1) * LINES_PER_FILE + 2


def test_lines_after_unclosed_quote_are_quarantined_individually_and_intact(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "200000")
    lines = ['1;"stray', *(f"{n};a;b;c;d;e;f;g;h;i" for n in range(50_000))]
    (tmp_path / "0.csv").write_text("\n".join(["header", lines[1], *lines]))
    rows = read_extract_csv(spark, str(tmp_path), PAYMENT).toArrow().sort_by("row_id")
    assert rows["malformed_record"].to_pylist() == [None, *lines] and rows[
        "id_processo"
    ].null_count == len(lines)


def test_long_multiline_record_is_parsed_only_if_field_count_matches(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "200000")
    long_value = 'a;"b"\n' * 100_000
    quoted_field = '"' + long_value.replace('"', '""') + '"'
    (tmp_path / "0.csv").write_text(
        f"header\n1;{quoted_field};;;;;;;;9\r\n2;{quoted_field};;\n3;;;;;;;;;\n"
    )
    df = read_extract_csv(spark, str(tmp_path), PAYMENT)
    assert tuples(
        df.where("malformed_record IS NULL").select("id_processo", "pcdp")
    ) == [("1", long_value), ("3", None)]
    assert df.where("length(malformed_record) < 20").count() == 100_001


def test_read_corpus_accepts_unquoted_text_but_requires_one_column(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(b"texto\r\nprazo curto\r\nnan\r\nreuniao\r\n")
    assert tuples(read_corpus(spark, str(tmp_path / "good.csv"))) == [
        (2, "prazo curto"),
        (4, "reuniao"),
    ]
    (tmp_path / "bad.csv").write_bytes(b"id;texto\n1;prazo\n")
    with pytest.raises(ValueError, match="one column"):
        read_corpus(spark, str(tmp_path / "bad.csv"))


def test_corpus_round_trip_preserves_latin1_text(spark, tmp_path):
    valid_texts = [
        " a ",
        " ",
        '"',
        'a""b',
        "x;y",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "#c",
        "ação",
        "\t",
    ]
    valid_texts += [
        CORPUS_HEADER,
        "a\x00b",
        "palavra " * 20_000,
        "x" * 300_000 + "\n" + "y" * 300_000,
    ]
    write_corpus(
        make_df(spark, text=[*valid_texts, "€😀", "nan", "", None]).coalesce(1),
        str(tmp_path / "corpus"),
    )
    assert [
        text for _, text in tuples(read_corpus(spark, str(tmp_path / "corpus")))
    ] == [*valid_texts, "??"]
    assert [
        row.text for row in read_corpus_texts(spark, str(tmp_path / "corpus")).collect()
    ] == [*valid_texts, "??"]
    [output_file] = (tmp_path / "corpus").glob("*.csv")
    assert (
        output_file.read_bytes().splitlines()[0].strip(b'"') == CORPUS_HEADER.encode()
    )
    assert "ação".encode("latin-1") in output_file.read_bytes()
