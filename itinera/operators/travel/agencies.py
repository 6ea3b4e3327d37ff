"""Build agency dimension tables from the denormalized, sometimes inconsistent references in the extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.layouts import PAYMENT, TRIP, Layout
from itinera.operators.joins import union_all

# Code and name columns for the parent agency and for each agency role, by extract.
PARENT_COLUMNS = {
    TRIP: ("orgao_superior", "nome_orgao_superior"),
    PAYMENT: ("codigo_orgao_superior", "nome_orgao_superior"),
}
ROLE_COLUMNS = (
    (PAYMENT, "codigo_orgao_pagador", "nome_orgao_pagador"),
    (PAYMENT, "codigo_unidade_gestora_pagadora", "nome_unidade_gestora_pagadora"),
    (TRIP, "orgao_solicitante", "nome_orgao_solicitante"),
)


def agency_columns(extract_df: DataFrame, layout: Layout) -> DataFrame:
    """Select and deduplicate the agency columns. The small result can replace the extract anywhere in this module."""
    role_columns = [
        column
        for source_layout, *columns in ROLE_COLUMNS
        if source_layout is layout
        for column in columns
    ]
    return extract_df.select(*PARENT_COLUMNS[layout], *role_columns).distinct()


def agency_mentions(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return (codigo, nome, orgao_superior) for each raw agency variant, including those in invalid rows."""
    raw_df = union_all(
        extracts[layout]
        .select(code_col, name_col, PARENT_COLUMNS[layout][0])
        .toDF("code", "name", "parent")
        for layout, code_col, name_col in ROLE_COLUMNS
        if layout in extracts
    )
    return raw_df.distinct().selectExpr(
        f"{cells.code('code')} AS codigo",
        f"{cells.text('name')} AS nome",
        f"{cells.code('parent')} AS orgao_superior",
    )


def parent_mentions(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return (codigo, nome) for each raw parent agency variant, including those in invalid rows."""
    raw_df = union_all(
        extracts[layout].select(*columns).toDF("code", "name")
        for layout, columns in PARENT_COLUMNS.items()
        if layout in extracts
    )
    return raw_df.distinct().selectExpr(
        f"{cells.code('code')} AS codigo", f"{cells.text('name')} AS nome"
    )


def agencies(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Deduplicate named agencies by code, keeping the minimum name and then the minimum parent (nulls last)."""
    canonical_agg = F.expr(
        "min(struct(nome, orgao_superior IS NULL, orgao_superior)) AS choice"
    )
    deduplicated_df = _named_agencies(extracts).groupBy("codigo").agg(canonical_agg)
    return deduplicated_df.select("codigo", "choice.nome", "choice.orgao_superior")


def parent_agencies(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Deduplicate parent agencies by code, keeping the minimum name and ignoring the "no information" placeholder."""
    return _named_parents(extracts).groupBy("codigo").agg(F.min("nome").alias("nome"))


def agency_conflicts(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return (table_name, key_value, copies) for codes with conflicting source values for either agency table."""
    candidates = {
        "orgao_superior": _named_parents(extracts),
        "orgao_subordinado": _named_agencies(extracts),
    }
    return union_all(
        df.distinct()
        .groupBy("codigo")
        .count()
        .where("count > 1")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "CAST(codigo AS string) AS key_value",
            "count AS copies",
        )
        for table_name, df in candidates.items()
    )


def suspicious_agencies(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return agencies with a placeholder code or missing name, plus placeholder parents, with one row per `reason`."""
    reason_expr = """explode(array(IF(codigo = -1, 'code_minus_1', NULL), IF(codigo = -3, 'code_minus_3', NULL),
                               IF(nome IS NULL, 'no_name', NULL))) AS reason"""
    flagged_agencies_df = (
        agency_mentions(extracts)
        .selectExpr(reason_expr, "*")
        .where("reason IS NOT NULL")
    )
    flagged_parents_df = (
        parent_mentions(extracts)
        .where("codigo = -1")
        .selectExpr(
            "'parent_minus_1' AS reason", "*", "CAST(NULL AS int) AS orgao_superior"
        )
    )
    return flagged_agencies_df.unionByName(flagged_parents_df).distinct()


def _named_agencies(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    return agency_mentions(extracts).dropna(subset=["codigo", "nome"])


def _named_parents(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    return (
        parent_mentions(extracts).dropna().where(F.col("nome") != cells.UNKNOWN_AGENCY)
    )
