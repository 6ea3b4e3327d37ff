"""Publish the five standard reports in a single transaction."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from itinera.operators.joins import union_all
from itinera.operators.travel import reports
from itinera.operators.travel.tables import TravelTables
from itinera.operators.travel.views import register_trip_details
from itinera.session import run_concurrently
from itinera.sources.warehouse import Warehouse


@dataclass(frozen=True)
class _Report:
    """A report builder and the SQL expressions that map its columns to the combined output schema."""

    build: Callable[[TravelTables], DataFrame]
    measure: str
    label: str = "NULL"
    detail: str = "NULL"
    rank: str = "rank"


def publish_reports(
    tables: TravelTables, warehouse: Warehouse, classic: bool = True
) -> DataFrame:
    """Overwrite the five report tables in one commit and register the trip detail view.

    Returns the union of the published reports as (report, rank, label, detail, measure).
    """
    build_spend, build_urgency, build_travellers = (
        partial(report, classic=classic)
        for report in (
            reports.top_agencies_by_spend,
            reports.top_agencies_by_urgency,
            reports.top_travellers,
        )
    )
    report_specs = {
        "top_agencies_by_spend": _Report(build_spend, "gasto_total", "orgao"),
        "top_agencies_by_urgency": _Report(build_urgency, "total_urgencias", "orgao"),
        "top_travellers": _Report(build_travellers, "qtd_viagens", "nome", "orgao"),
        "top_destinations": _Report(reports.top_destinations, "quantidade", "destino"),
        "average_fare_to": _Report(
            reports.average_fares, "media" if classic else "media_corrigida", rank="1"
        ),
    }
    with warehouse.change() as txn:
        write_tasks = [
            lambda name=name: txn.replace(name, report_specs[name].build(tables))
            for name in report_specs
        ]
        run_concurrently(
            warehouse.spark,
            [*write_tasks, partial(register_trip_details, tables, classic)],
        )
    return union_all(
        txn.read(name).selectExpr(
            f"'{name}' AS report",
            f"{report.rank} AS rank",
            f"string({report.label}) AS label",
            f"string({report.detail}) AS detail",
            f"double({report.measure}) AS measure",
        )
        for name, report in report_specs.items()
    )
