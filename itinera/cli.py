"""The command line: `python -m itinera <command>`, or `spark-submit itinera/__main__.py <command>`."""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itinera.jobs import maintenance, mining, themes, tuning
from itinera.jobs.catalog import DATABASE, create_database, object_totals
from itinera.jobs.export import export_tables
from itinera.jobs.load import FINDINGS_TABLE, load_extracts, table_totals
from itinera.jobs.merge import after_stored_rows, merge_into
from itinera.jobs.publish import publish_reports
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP, Layout
from itinera.operators.sampling import SEED, exact_samples
from itinera.operators.text.cleaning import Lexicon
from itinera.operators.text.lsa import DIMENSIONS, Features
from itinera.operators.text.stopwords import default_stop_lists
from itinera.operators.text.tfidf import DOC_FREQ_BOUNDS, to_documents
from itinera.operators.travel import views
from itinera.operators.travel.arrangement import Arrangement
from itinera.operators.travel.tables import StoredTables
from itinera.operators.vectors.dbscan import MIN_NEIGHBOURS, RADIUS
from itinera.session import build_session, run_concurrently
from itinera.sources.csv_files import read_corpus, read_extract_csv
from itinera.sources.folder import fingerprint_files
from itinera.sources.jdbc import Database
from itinera.sources.partitioning import RANGE_SIZE
from itinera.sources.warehouse import Warehouse

_LOAD_ORDER = (PAYMENT, TICKET, LEG, TRIP)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the head of its result."""
    options = _build_parser().parse_args(arguments)
    options.run(SparkSession.getActiveSession() or build_session(), options).show(
        options.rows, truncate=80
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the four extracts into ten linked tables; run again to carry on after a stop."""
    reads = [partial(_extract, spark, options, layout) for layout in _LOAD_ORDER]
    warehouse = Warehouse(spark, options.target)
    extracts = dict(zip(_LOAD_ORDER, run_concurrently(spark, reads)))
    Arrangement(options.range_size, options.buckets, options.serial_ids).settled_in(
        warehouse
    )
    if options.write_rules:
        maintenance.enable_write_rules(warehouse)
    label = fingerprint_files(
        spark, [options.payments, options.tickets, options.legs, options.trips]
    )
    tables = load_extracts(
        extracts, warehouse, label=label, serial_ids=options.serial_ids
    )
    warehouse.read(FINDINGS_TABLE).where("violations > 0").show(100, truncate=False)
    return table_totals(tables)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a later delivery of trips, tickets, legs or payments into the loaded tables; twice is the same as once."""
    given = [layout for layout in _LOAD_ORDER if getattr(options, f"{layout.kind}s")]
    if not given:
        raise SystemExit("Name at least one extract to merge.")
    with Warehouse(spark, options.warehouse).change() as change:
        delivery = {layout: _extract(spark, options, layout) for layout in given}
        if options.format == "csv":
            labels = {
                layout: fingerprint_files(spark, [getattr(options, f"{layout.kind}s")])
                for layout in given
            }
            delivery = {
                layout: after_stored_rows(
                    change, delivery[layout], layout, labels[layout]
                )
                for layout in given
            }
        return merge_into(change, delivery).groupBy("outcome").count()


def _delete(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete the trips that a Parquet table names in id_processo, with their tickets, legs and payments."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.delete_trips(warehouse, spark.read.parquet(options.requests))
    return table_totals(StoredTables(warehouse.snapshot()))


def _fees(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Set service fees by a Parquet table of (request_id, id_passagem, percentual, requested_at)."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.set_service_fees(warehouse, spark.read.parquet(options.requests))
    return warehouse.read("passagem").selectExpr(
        "count(*) AS tickets", "sum(taxa_servico) AS total_fees"
    )


def _catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Name the ten tables, the detail views and the payment routine in the catalog, where they follow every change."""
    create_database(Warehouse(spark, options.warehouse), options.database)
    return object_totals(spark, options.database)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the five standard reports on the loaded tables."""
    warehouse = Warehouse(spark, options.warehouse)
    return publish_reports(
        StoredTables(warehouse.snapshot()), warehouse, classic=not options.corrected
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deliver the ten tables to a relational database under their rules, and list the keys that have orphans."""
    tables = StoredTables(Warehouse(spark, options.warehouse).snapshot())
    return export_tables(tables, Database(spark, options.url))


def _mine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the justifications of urgent trips into a cleaned corpus with its word and phrase counts."""
    read = spark.read.parquet
    trips = _extract(spark, options, TRIP)
    stop_lists = (
        read(options.stop_lists) if options.stop_lists else default_stop_lists(spark)
    )
    lexicon = Lexicon(*map(read, options.lexicon)) if options.lexicon else None
    warehouse = Warehouse(spark, options.target)
    mining.publish_corpus(
        mining.urgent_corpus(trips, stop_lists, lexicon, options.thorough), warehouse
    )
    print("Corpus file:", *warehouse.snapshot().paths(mining.CORPUS_FILE))
    return warehouse.read("top_words")


def _themes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Group a cleaned corpus into scored and described themes."""
    documents = _documents(spark, options)
    warehouse = Warehouse(spark, options.target)
    if options.method == "dbscan":
        density = options.radius, options.min_neighbours
        themes.find_dense_themes(
            documents,
            warehouse,
            *density,
            options.seed,
            options.curve_recall,
            _features(options),
        )
    elif options.method == "ward-tree":
        themes.find_theme_tree(
            documents, warehouse, options.k, options.seed, _features(options)
        )
    else:
        themes.find_themes(
            documents,
            warehouse,
            options.method,
            options.k,
            options.seed,
            _features(options),
        )
    warehouse.read("scores").show()
    return (
        warehouse.read("themes").drop("centre").orderBy("cluster_size", ascending=False)
    )


def _sweep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score every number of clusters worth trying on a cleaned corpus."""
    return tuning.sweep_cluster_counts(
        _documents(spark, options), options.method, options.seed, _features(options)
    )


def _settings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the themes of a cleaned corpus under several frequency bounds and vector widths."""
    documents = _documents(spark, options)
    warehouse = Warehouse(spark, options.target)
    return tuning.sweep_theme_settings(
        documents, warehouse, widths=options.widths, seed=options.seed
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the stored tables, the two trip detail views and the payment lookup."""
    stored = Warehouse(spark, options.warehouse).snapshot()
    stored.register_views()
    tables = StoredTables(stored)
    routines = {
        views.CLASSIC_DETAILS_VIEW: partial(views.register_trip_details, classic=True),
        views.DETAILS_VIEW: views.register_trip_details,
        views.PAYMENTS_FUNCTION: views.register_trip_payments,
    }
    for name, register in routines.items():
        if name in options.query.lower():
            register(tables)
    return spark.sql(options.query)


def _extract(
    spark: SparkSession, options: argparse.Namespace, layout: Layout
) -> DataFrame:
    path = getattr(options, f"{layout.kind}s")
    return (
        spark.read.parquet(path)
        if options.format == "parquet"
        else read_extract_csv(spark, path, layout)
    )


def _documents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "parquet":
        documents = to_documents(spark.read.parquet(options.corpus)).select(
            "doc_id", "text"
        )
    else:
        documents = read_corpus(spark, options.corpus)
    if options.sample:
        return exact_samples(documents, "doc_id", [options.sample], options.seed).drop(
            "sample_size"
        )
    return documents


def _features(options: argparse.Namespace) -> Features:
    return Features(
        options.width, (options.min_share, options.max_share), options.max_terms
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="itinera")
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of the result to print"
    )
    commands = parser.add_subparsers(required=True)

    def command(run, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    load = command(_load, *(f"{layout.kind}s" for layout in _LOAD_ORDER), "target")
    load.add_argument(
        "--serial-ids",
        action="store_true",
        help="number rows 1 to n, at the cost of a sort per table",
    )
    load.add_argument(
        "--write-rules",
        action="store_true",
        help="zero negative amounts and null unknown places",
    )
    load.add_argument(
        "--range-size",
        type=int,
        default=RANGE_SIZE,
        help="the most trips in a partition",
    )
    load.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="bucket each partition by trip, for SQL by name",
    )

    command(_catalog, "warehouse").add_argument("--database", default=DATABASE)
    command(_report, "warehouse").add_argument(
        "--corrected", action="store_true", help="drop the classic counting"
    )
    command(_export, "warehouse", "url")
    command(_sql, "warehouse", "query")
    merge = command(_merge)
    merge.add_argument("trips", nargs="?")
    merge.add_argument("warehouse")
    for layout in (TICKET, LEG, PAYMENT):
        merge.add_argument(f"--{layout.kind}s")
    command(_delete, "requests", "warehouse")
    command(_fees, "requests", "warehouse")

    mine = command(_mine, "trips", "target")
    mine.add_argument("--stop-lists", help="a Parquet table of (word, list_name)")
    mine.add_argument(
        "--lexicon",
        nargs=2,
        metavar=("TAGS", "LEMMAS"),
        help="the two Parquet tables for lemmas",
    )
    mine.add_argument(
        "--thorough", action="store_true", help="also drop links, mentions and entities"
    )

    find = command(_themes, "corpus", "target")
    sweep = command(_sweep, "corpus")
    find.add_argument(
        "--method", choices=[*themes.METHODS, "ward-tree", "dbscan"], default="kmeans"
    )
    find.add_argument(
        "--k", type=int, help="the number of themes, if not the method's usual one"
    )
    find.add_argument("--radius", type=float, default=RADIUS)
    find.add_argument("--min-neighbours", type=int, default=MIN_NEIGHBOURS)
    find.add_argument(
        "--curve-recall",
        type=float,
        help="approximate the distance curve of dbscan, such as 0.99",
    )
    sweep.add_argument("--method", choices=["kmeans", "bisecting"], default="kmeans")
    settings = command(_settings, "corpus", "target")
    settings.add_argument("--widths", type=int, nargs="+", default=tuning.VECTOR_WIDTHS)
    for embedding in (find, sweep):
        embedding.add_argument(
            "--width",
            type=int,
            default=DIMENSIONS,
            help="the number of latent components",
        )
        embedding.add_argument(
            "--min-share",
            type=float,
            default=DOC_FREQ_BOUNDS[0],
            help="of documents that must hold a term",
        )
        embedding.add_argument(
            "--max-share",
            type=float,
            default=DOC_FREQ_BOUNDS[1],
            help="of documents that may hold a term",
        )
        embedding.add_argument(
            "--max-terms",
            type=int,
            help="keep only so many terms, those in most documents",
        )
    for clustering in (find, sweep, settings):
        clustering.add_argument(
            "--sample", type=int, help="use only this many random documents"
        )
        clustering.add_argument("--seed", type=int, default=SEED)
    for reader in (load, merge, mine, find, sweep, settings):
        reader.add_argument("--format", choices=["csv", "parquet"], default="csv")
    return parser
