from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from itinera.functions import cells, display, money
from itinera.layouts import PAYMENT_TYPE, STATUS, TRANSPORT
from tests.rows import make_df


@pytest.fixture(params=["true", "false"], autouse=True)
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def assert_reads(spark, parser, expected: dict) -> None:
    assert (
        dict(
            make_df(spark, cell=list(expected))
            .selectExpr("cell", parser("cell"))
            .collect()
        )
        == expected
    )


def test_only_exact_null_tokens_parse_to_null(spark):
    non_null = [" ", "na", "NAN", " NA", "NA,", ",", "None", "Sem Informação"]
    assert_reads(
        spark,
        cells.text,
        dict.fromkeys([None, *cells.NULL_TOKENS]) | dict(zip(non_null, non_null)),
    )


def test_strips_leading_zeros_only_from_numeric_process_ids(spark):
    unchanged = ["00R-1", "012 ", "01\n", "100", "0٣"]
    stripped = {
        "0000017821": "17821",
        "000": "0",
        "0" + "9" * 30: "9" * 30,
        "nan": None,
    }
    assert_reads(spark, cells.process_id, stripped | dict(zip(unchanged, unchanged)))


def test_parses_codes(spark):
    assert_reads(
        spark,
        cells.code,
        {"-1": -1, "007": 7, "-0": 0}
        | dict.fromkeys(["+1", " 1", "1.0", "1" * 10, "1\n"]),
    )


def test_parses_amounts(spark):
    valid = {
        "1234,56": Decimal("1234.56"),
        "-0.5": Decimal("-0.5"),
        "9" * 12: Decimal("9" * 12),
    }
    assert_reads(
        spark,
        cells.amount,
        valid | dict.fromkeys(["1.234,56", "1,234", ",5", "1,", "1e2", "9" * 13, None]),
    )


def test_parses_only_valid_calendar_dates(spark):
    def try_make_date(day: int, month: int, year: int) -> date | None:
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (day, month, year)
        for year in (0, 2022, 2024)
        for month in range(14)
        for day in range(33)
    ]
    date_parts += [(29, 2, year) for year in (*range(1580, 2420), 4, 400, 9996)]
    expected = {
        f"{d:0{width}}/{m:0{width}}/{y:04}": try_make_date(d, m, y)
        for d, m, y in date_parts
        for width in (1, 2)
    }
    assert_reads(
        spark,
        cells.date,
        expected | dict.fromkeys(["14/06/22", "2022-06-14", "1/1/2022 ", "001/1/2022"]),
    )


def test_parses_times(spark):
    expected = {"7:5": "7:5", "00:00": "00:00", "23:59": "23:59"} | dict.fromkeys(
        ["24:00", "1:60", "14h30", "1:2:3"]
    )
    assert_reads(spark, cells.time_of_day, expected)


def test_enum_parsing_ignores_case_and_accents_but_does_not_trim(spark):
    transports = {
        "Veículo Próprio": "VEICULO_PROPRIO",
        "veiculo_oficial": "VEICULO_OFICIAL",
        "Aéreo": "AEREO",
    }
    assert_reads(
        spark,
        TRANSPORT.form,
        transports | dict.fromkeys(["Aéreo ", "Aéreo,Fluvial", "", None]),
    )
    assert_reads(
        spark, STATUS.form, {"Não realizada": "NAO_REALIZADA", "REALIZADA:": None}
    )
    assert_reads(
        spark,
        PAYMENT_TYPE.form,
        {"serviço correlato: SEGURO": "SERVICO_CORRELATO_SEGURO"},
    )


def test_flags_require_exact_match_and_are_never_null(spark):
    assert_reads(
        spark,
        lambda cell: cells.parse_flag(cell, "SIM"),
        {"SIM": True, "Sim": False, None: False},
    )


def test_timestamp_in_dst_gap_is_parsed_and_formatted_without_shift(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    df = make_df(
        spark, day=["4/11/2018", "4/11/2018", "NA"], time=["0:30", "15:07", "15:07"]
    )
    timestamps = df.selectExpr(f"{cells.parse_timestamp('day', 'time')} AS at")
    formatted = timestamps.selectExpr(
        "at",
        display.timestamp_label("at"),
        display.timestamp_label("at", twelve_hour=True),
    )
    assert list(map(tuple, formatted.collect())) == [
        (datetime(2018, 11, 4, 0, 30), "04/11/2018 00:30:00", "04/11/2018 12:30:00"),
        (datetime(2018, 11, 4, 15, 7), "04/11/2018 15:07:00", "04/11/2018 03:07:00"),
        (None, None, None),
    ]


def test_mean_is_rounded_once_half_away_from_zero(spark):
    totals = make_df(
        spark,
        total=list(map(Decimal, ["2.01", "-2.01", "49999.99", "0.00"])),
        n=[2, 2, 10_000_000, 0],
    )
    assert [
        row[0] for row in totals.select(money.rounded_mean("total", "n")).collect()
    ] == [1.01, -1.01, 0.0, None]


def test_clamping_preserves_null_and_integer_multiples_truncate_toward_zero(spark):
    df = make_df(spark, percent=[20, 150, -250, None]).withColumn(
        "fare", F.lit(Decimal("10.10"))
    )
    fees = (
        money.percent_of("fare", "percent", truncate).cast("double")
        for truncate in (True, False)
    )
    assert list(
        map(tuple, df.select(money.at_least_zero("percent"), *fees).collect())
    ) == [
        (20, 0.0, 2.02),
        (150, 10.1, 15.15),
        (0, -20.2, -25.25),
        (None, None, None),
    ]
