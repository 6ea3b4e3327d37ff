import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from itinera.jobs.load import CONFLICTS_TABLE, FINDINGS_TABLE, load_extracts
from itinera.layouts import PAYMENT, TRIP
from itinera.operators.travel import quality
from itinera.operators.travel.records import SOURCE_LAYOUTS
from itinera.operators.travel.tables import TravelTables
from itinera.schema import PAYMENTS, POSTS, ROLES, SERVANTS, TABLES, TRIPS
from itinera.sources.folder import read_extracts
from itinera.sources.warehouse import Warehouse
from tests.rows import tuples


@pytest.fixture(scope="module")
def extracts(spark, odd_folder):
    return read_extracts(spark, odd_folder)


@pytest.fixture(scope="module")
def loaded(spark, extracts) -> Warehouse:
    warehouse = Warehouse(spark)
    load_extracts(extracts, warehouse, serial_ids=True)
    return warehouse


def counting_reads(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        ),
        rows_read,
    )


def test_every_extract_row_is_either_stored_or_quarantined(extracts, loaded):
    for table, layout in SOURCE_LAYOUTS.items():
        quarantined_df = loaded.read(layout.quarantine_table)
        output_ids_df = (
            loaded.read(table).select("row_id").union(quarantined_df.select("row_id"))
        )
        assert tuples(output_ids_df) == tuples(extracts[layout].select("row_id"))
        assert set(tuples(quarantined_df.select(extracts[layout].columns))) < set(
            tuples(extracts[layout])
        )


def test_tables_have_declared_schemas_and_serial_ids(loaded):
    for table in TABLES.values():
        stored_df = loaded.read(table.name)
        assert stored_df.dtypes == [
            (attribute.name, attribute.type) for attribute in table.attributes
        ]
        if table.key == "id":
            ids = tuples(stored_df.select("id"))
            assert ids == [(n,) for n in range(1, len(ids) + 1)]


def test_only_agency_codes_are_reported_as_foreign_key_violations(loaded):
    findings = loaded.read(FINDINGS_TABLE)
    assert findings.where("rule = 'foreign_key'").count() == 16
    assert tuples(
        findings.where("violations > 0").select(
            "table_name", "column_name", "violations"
        )
    ) == [
        ("cargo", "orgao_id", 1),
        ("orgao_subordinado", "orgao_superior", 1),
        ("pagamento", "orgao_pagador_id", 1),
    ]
    assert tuples(loaded.read(CONFLICTS_TABLE).select("key_value")) == [
        ("10",),
        ("11",),
        ("12",),
    ]


def test_findings_report_each_constraint_violation_type(loaded):
    trips = loaded.read("viagem")
    invalid_columns = {
        "situacao": F.lit("TALVEZ"),
        "motivo": F.lit("x" * 1001),
        "numero_proposta": F.lit(None),
    }
    corrupted_trips = trips.where("id > 1").union(
        trips.where("id = 2").withColumns(invalid_columns)
    )
    tables = TravelTables(
        {"viagem": corrupted_trips, "pagamento": loaded.read("pagamento")}.get
    )
    violations = quality.findings(tables, [TRIPS, PAYMENTS]).where("violations > 0")
    assert tuples(violations.select("column_name", "rule", "violations")) == [
        ("id", "unique", 1),
        ("id_processo", "unique", 1),
        ("motivo", "length", 1),
        ("numero_proposta", "not_null", 1),
        ("situacao", "enum", 1),
        ("viagem_id", "foreign_key", 4),
    ]


def test_failed_load_resumes_without_rerunning_committed_stages(
    extracts, loaded, warehouse, no_broadcast
):
    failing_extracts = {
        **extracts,
        PAYMENT: extracts[PAYMENT].withColumn(
            "pcdp", F.raise_error(F.lit("lost")).cast("string")
        ),
    }
    with pytest.raises(Exception, match="lost"):
        load_extracts(failing_extracts, warehouse, serial_ids=True, validate=False)
    partial_snapshot = warehouse.snapshot()
    assert (
        "viagem" in partial_snapshot.tables
        and not {"passagem", "trecho", "pagamento"} & partial_snapshot.tables.keys()
    )

    load_extracts(extracts, warehouse, serial_ids=True, validate=False)
    final_snapshot = warehouse.snapshot()
    assert all(
        final_snapshot.tables[name] == entry
        for name, entry in partial_snapshot.tables.items()
    )
    for name in TABLES:
        actual, expected = (
            tuples(source.read(name).drop("data_hora_criacao"))
            for source in (final_snapshot, loaded)
        )
        assert actual == expected
    assert (
        len(
            {
                final_snapshot.read(name).first().data_hora_criacao
                for name in ("local", "pagamento")
            }
        )
        == 1
    )

    load_extracts(extracts, warehouse, serial_ids=True)
    assert warehouse.snapshot().tables == final_snapshot.tables


def test_load_with_different_label_is_rejected_instead_of_resumed(extracts, loaded):
    with pytest.raises(ValueError, match="different load"):
        load_extracts(extracts, loaded, label="next year", serial_ids=True)


def test_posts_roles_and_servants_share_one_scan(
    spark, extracts, warehouse, no_broadcast
):
    trips, rows_read = counting_reads(extracts[TRIP])
    load_extracts({TRIP: trips}, warehouse, [POSTS, ROLES, SERVANTS], validate=False)
    assert rows_read.value == extracts[TRIP].count()
