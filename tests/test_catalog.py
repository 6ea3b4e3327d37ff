"""Tests for accessing the travel database through the catalog from other sessions."""

import re

import pytest
from pyspark.sql import DataFrame

from itinera.jobs.catalog import create_database, object_totals
from itinera.jobs.load import load_folder
from itinera.operators.travel.tables import StoredTables
from itinera.plans.maintenance import publish_travel_catalog
from itinera.plans.maintenance_sql import NAMED_OBJECT_TOTALS_SQL
from itinera.schema import TABLES
from itinera.session import create_isolated_session
from itinera.sources import catalog
from itinera.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.rows import tuples

CATALOG_QUERY = publish_travel_catalog, NAMED_OBJECT_TOTALS_SQL


@pytest.fixture(scope="module")
def named(spark, small_folder) -> StoredTables:
    warehouse = Warehouse(spark)
    create_database(warehouse, "named")
    return load_folder(small_folder, warehouse)


@pytest.fixture
def other(spark):
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_executed_plan(df: DataFrame):
    return df._jdf.queryExecution().executedPlan()


def test_catalog_query_matches_sql_and_is_idempotent(
    spark, small_folder, odd_folder, warehouse
):
    query, statement = CATALOG_QUERY
    assert_matches_sql(query(spark, small_folder), statement, small_folder)
    for _ in range(2):
        assert_matches_sql(
            query(spark, odd_folder, target=warehouse.root), statement, odd_folder
        )


def test_tickets_and_payments_aggregate_and_join_by_trip_without_shuffle(named, other):
    statement = """
        SELECT id, fares, paid FROM {viagem}
        JOIN (SELECT viagem_id AS id, sum(valor) AS fares FROM {passagem} GROUP BY viagem_id) USING (id)
        JOIN (SELECT viagem_id AS id, sum(valor) AS paid FROM {pagamento} GROUP BY viagem_id) USING (id)"""
    totals = other.sql(statement.format(**{name: f"named.{name}" for name in TABLES}))
    assert "Exchange" not in get_executed_plan(totals).toString()
    stored_tables = {name: named[name] for name in re.findall(r"{(\w+)}", statement)}
    assert (
        tuples(totals)
        == tuples(named.snapshot.spark.sql(statement, **stored_tables))
        != []
    )


def test_empty_database_is_queryable_and_inserts_use_column_defaults(warehouse, other):
    create_database(warehouse, "blank")
    assert {row.row_count for row in object_totals(other, "blank").collect()} == {0}
    other.sql(
        "INSERT INTO blank.passagem (id, viagem_id, taxa_servico) VALUES (1, 103, NULL)"
    )
    inserted = other.sql(
        "SELECT valor, taxa_servico, changed, data_hora_criacao IS NOT NULL FROM blank.passagem"
    )
    assert tuples(inserted) == [(0, None, False, True)]


def test_create_database_does_not_replace_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.local")
    with pytest.raises(ValueError, match="not an external table"):
        create_database(warehouse, "taken")
    assert spark.table("taken.local").count() == 3
