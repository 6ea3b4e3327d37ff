"""Extract rows for tests. Each is sound unless a test says otherwise; all people and agencies are made up."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from itinera.layouts import Layout
from itinera.operators.vectors.points import Points

BRASILIA = ("Brasília", "Distrito Federal", "Brasil")
SAO_PAULO = ("São Paulo", "São Paulo", "Brasil")
LISBON = ("Lisboa", None, "Portugal")
UNKNOWN = ("Sem Informação",) * 3
NULL_PLACE = (None, None, None)


def places(**roles: tuple) -> dict:
    return {
        f"{part}_{role}": value
        for role in roles
        for part, value in zip(("cidade", "uf", "pais"), roles[role])
    }


def make_trip(process: str | None, **values: str | None) -> dict:
    return {
        "id_processo": process,
        "pcdp": "000001/22",
        "situacao": "Realizada",
        "urgente": "NÃO",
        "orgao_superior": "10",
        "nome_orgao_superior": "Ministério",
        "orgao_solicitante": "11",
        "nome_orgao_solicitante": "Órgão A",
        "nome": "Ana",
        "cargo": "Analista",
        "data_inicio": "01/03/2022",
        "data_fim": "4/3/2022",
        **values,
    }


def make_ticket(
    process: str | None,
    route: Sequence[tuple] = (BRASILIA, SAO_PAULO),
    **values: str | None,
) -> dict:
    roles = dict(
        zip(
            ("origem_ida", "destino_ida", "origem_volta", "destino_volta"),
            (*route, UNKNOWN, UNKNOWN),
        )
    )
    issue = {"data_emissao": "20/02/2022", "hora_emissao": "15:07"}
    amounts = {"valor_passagem": "100,00", "taxa_servico": "5,00"}
    return {
        "id_processo": process,
        "meio_transporte": "Aéreo",
        **places(**roles),
        **amounts,
        **issue,
        **values,
    }


def make_leg(
    process: str | None,
    route: Sequence[tuple] = (BRASILIA, LISBON),
    **values: str | None,
) -> dict:
    days = {
        "data_origem": "01/03/2022",
        "data_destino": "02/03/2022",
        "numero_diarias": "1,5",
    }
    return {
        "id_processo": process,
        **places(origem=route[0], destino=route[1]),
        **days,
        "missao": "Sim",
        **values,
    }


def make_payment(
    process: str | None,
    valor: str | None = "10,00",
    agency: str | None = "11",
    **values: str | None,
) -> dict:
    parent = {"codigo_orgao_superior": "10", "nome_orgao_superior": "Ministério"}
    payer = {
        "codigo_orgao_pagador": agency,
        "nome_orgao_pagador": {"11": "Órgão A", "12": "Órgão B"}.get(agency),
    }
    return {
        "id_processo": process,
        **parent,
        **payer,
        "tipo_pagamento": "DIÁRIAS",
        "valor": valor,
        **values,
    }


def make_extract_table(
    layout: Layout, rows: Sequence[Mapping], first_row_id: int = 1
) -> pa.Table:
    """The rows as an extract, with gaps between their positions."""
    schema = pa.schema(
        [("row_id", pa.int64()), *((name, pa.string()) for name in layout.names)]
    )
    return pa.Table.from_pylist(
        [{"row_id": first_row_id + 2 * n, **row} for n, row in enumerate(rows)], schema
    )


def make_extract_df(
    spark: SparkSession, layout: Layout, rows: Sequence[Mapping], first_row_id: int = 1
) -> DataFrame:
    return spark.createDataFrame(make_extract_table(layout, rows, first_row_id))


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def vector_rows(
    spark: SparkSession, vectors: np.ndarray, **columns: Sequence
) -> DataFrame:
    """One row per vector, whose `doc_id` is its position."""
    lists = pa.array(np.asarray(vectors, dtype=float).tolist(), pa.list_(pa.float64()))
    return make_df(spark, doc_id=np.arange(len(vectors)), vector=lists, **columns)


def make_points(spark: SparkSession, vectors: np.ndarray) -> Points:
    return Points.of(vector_rows(spark, vectors))


def column(rows: DataFrame, name: str, order: str = "doc_id") -> np.ndarray:
    return np.array(rows.toArrow().sort_by(order)[name].to_pylist())


def tuples(rows: DataFrame) -> list[tuple]:
    """All rows, sorted with nulls first."""
    return sorted(
        map(tuple, rows.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
