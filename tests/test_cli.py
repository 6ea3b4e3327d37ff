"""End-to-end CLI tests, from published CSV files to reports, a database and themes."""

import csv

import pyarrow.parquet as pq
import pytest

from itinera.cli import main
from itinera.jobs.mining import CORPUS_FILE
from itinera.plans.maintenance_sql import ROWS_AFTER_DELETION_SQL
from itinera.plans.reports_sql import SPEND_PER_TICKET_SQL
from tests.rows import tuples


@pytest.fixture
def files(small_folder, tmp_path) -> list[str]:
    paths = [
        tmp_path / f"{kind}_extract.csv"
        for kind in ("payment", "ticket", "leg", "trip")
    ]
    for path in paths:
        table = (
            pq.read_table(f"{small_folder}/{path.stem}.parquet")
            .sort_by("row_id")
            .drop_columns("row_id")
        )
        with path.open("w", encoding="latin-1", newline="") as file:
            rows = [table.column_names, *(row.values() for row in table.to_pylist())]
            csv.writer(file, delimiter=";", quoting=csv.QUOTE_ALL).writerows(rows)
    return list(map(str, paths))


def test_themes_command_clusters_sample_of_mined_corpus(
    spark, files, warehouse, capsys
):
    main(["mine", files[-1], warehouse.root])
    [corpus_path] = warehouse.snapshot().paths(CORPUS_FILE)
    main(
        [
            "themes",
            corpus_path,
            warehouse.root,
            "--method",
            "ward",
            "--k",
            "5",
            "--sample",
            "120",
        ]
    )
    assert tuples(
        warehouse.read("themes").selectExpr("count(*)", "sum(cluster_size)")
    ) == [(5, 120)]
    main(["--rows", "3", "sql", warehouse.root, "SELECT * FROM first_phrases"])
    assert "only showing top 3 rows" in capsys.readouterr().out
