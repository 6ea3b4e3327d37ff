"""The ten travel tables, read from the warehouse or derived from the extracts. Reports and checks run on either."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.layouts import TRIP, Layout
from itinera.operators.joins import JoinSpec, lookup_all, union_all
from itinera.operators.ranking import latest_per_key, with_sequence_number
from itinera.operators.sizing import with_size_stats
from itinera.operators.travel import records
from itinera.operators.travel.agencies import agencies, parent_agencies
from itinera.schema import (
    AGENCIES,
    PARENT_AGENCIES,
    PLACES,
    POSTS,
    ROLES,
    SERVANTS,
    TRIPS,
)
from itinera.session import run_concurrently
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Snapshot

# Descriptive attributes of each lookup table.
DESCRIPTIVE_COLUMNS = {
    PLACES.name: ("cidade", "estado", "pais"),
    AGENCIES.name: ("nome",),
    POSTS.name: ("nome", "orgao_id"),
    ROLES.name: ("nome", "orgao_id"),
    SERVANTS.name: ("cpf", "nome", "cargo_id", "funcao_id"),
}


class TravelTables:
    """Tables with surrogate ids. `read_table` loads a table by name, e.g. `warehouse.snapshot().read`."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def follow(
        self,
        rows: DataFrame,
        target: str,
        spread: str | None,
        *extra_joins: JoinSpec,
        **foreign_keys: str,
    ) -> DataFrame:
        """Resolve each `name=key` foreign key to a struct `name` of the `target` row's attributes, or null if unmatched.

        See `lookup` for `spread`. `extra_joins` share a single hot-key detection pass with these lookups.
        """
        target_df = self[target]
        primary_key = "codigo" if target == AGENCIES.name else "id"
        struct_sql = f"struct({', '.join(DESCRIPTIVE_COLUMNS[target])})"
        join_specs = [
            JoinSpec(
                target_df.selectExpr(f"{primary_key} AS _{n}", f"{struct_sql} AS {n}"),
                [f"_{n}"],
            )
            for n in foreign_keys
        ]
        keyed_df = rows.selectExpr(
            "*", *(f"{key} AS _{name}" for name, key in foreign_keys.items())
        )
        return lookup_all(
            keyed_df, [*extra_joins, *join_specs], [spread] if spread else []
        ).drop(*(f"_{name}" for name in foreign_keys))

    def numbered(self, name: str) -> DataFrame:
        """Return the table with each row's surrogate id in a `number` column."""
        return self[name].withColumn("number", F.col("id"))


class StoredTables(TravelTables):
    """The tables of a single commit, with their partition metadata."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(snapshot.read)
        self.snapshot = snapshot


class DraftTables(TravelTables):
    """The travel tables as lazy views over the extracts, with natural keys instead of surrogate ids.

    A natural key contains its row's attributes, so resolving it needs no join. Tickets, legs and payments include valid
    rows that reference unknown trips; joining to `viagem` removes them. Each table uses whichever of its source
    extracts are provided.

    A row's surrogate id is the `row_id` of its first occurrence, which avoids a sort. With `serial_ids`, rows are
    numbered 1 to n in that order instead. Places are always numbered 1 to n, as one extract row can contain several.
    """

    def __init__(self, extracts: Mapping[Layout, DataFrame], serial_ids: bool = False):
        super().__init__(self._derive)
        self.extracts = extracts
        self.spark = next(iter(extracts.values())).sparkSession
        self.serial_ids = serial_ids
        self._condensed_servants: DataFrame | None = None

    def follow(
        self,
        rows: DataFrame,
        target: str,
        spread: str | None,
        *extra_joins: JoinSpec,
        **foreign_keys: str,
    ) -> DataFrame:
        if target == AGENCIES.name:
            return super().follow(rows, target, spread, *extra_joins, **foreign_keys)
        resolved_df = rows.selectExpr(
            "*", *(f"{key} AS {name}" for name, key in foreign_keys.items())
        )
        return lookup_all(resolved_df, extra_joins, [spread] if spread else [])

    def numbered(self, name: str) -> DataFrame:
        if name == PLACES.name:
            return with_sequence_number(self[name], ["row_id", "id"], "number")
        return self._with_numbers(self[name])

    def servant_numbers(self) -> DataFrame:
        """Return only `fingerprint` and `number` of the `numbered` servants, without shuffling names or posts."""
        digest = F.unhex(F.expr(records.servant_fingerprint_sql("id"))).alias("digest")
        named_servants_df = self._servant_mentions().where("id.nome IS NOT NULL")
        first_seen_df = named_servants_df.groupBy(digest).agg(
            F.min("row_id").alias("row_id")
        )
        return self._with_numbers(first_seen_df).selectExpr(
            "lower(hex(digest)) AS fingerprint", "number"
        )

    def stage(self, *names: str, without: Sequence[str] = ()) -> None:
        """Materialise the named tables for reuse across queries, dropping the columns in `without`."""
        staged_dfs = run_concurrently(
            self.spark,
            [lambda name=name: staged(self[name].drop(*without)) for name in names],
        )
        self._frames.update(zip(names, staged_dfs))

    def condense_servants(self) -> None:
        """Stage the deduplicated servant keys so posts, roles and servants share one scan of the trip extract."""
        self._condensed_servants = staged(
            _first_appearances(self._servant_mentions()).select("id", "row_id")
        )

    def _with_numbers(self, rows: DataFrame) -> DataFrame:
        return (
            with_sequence_number(rows, ["row_id"], "number")
            if self.serial_ids
            else rows.withColumn("number", rows.row_id)
        )

    def _derive(self, name: str) -> DataFrame:
        match name:
            case PLACES.name:
                return _first_appearances(self._place_mentions())
            case PARENT_AGENCIES.name:
                return parent_agencies(self.extracts)
            case AGENCIES.name:
                return with_size_stats(agencies(self.extracts))
            case POSTS.name | ROLES.name:
                return _first_appearances(
                    self._servant_mentions().selectExpr(f"id.{name}_id AS id", "row_id")
                )
            case SERVANTS.name:
                named_servants_df = _first_appearances(
                    self._servant_mentions().where("id.nome IS NOT NULL")
                )
                return named_servants_df.withColumn(
                    "fingerprint", F.expr(records.servant_fingerprint_sql("id"))
                )
            case TRIPS.name:
                versions_df = records.trip_versions(self.extracts[TRIP])
                return latest_per_key(
                    versions_df, ["id_processo"], "row_id"
                ).selectExpr("id_processo AS id", "*")
        layout = records.SOURCE_LAYOUTS[name]
        return records.sound_parts(self.extracts[layout], layout)

    def _place_mentions(self) -> DataFrame:
        return union_all(
            extract_df.selectExpr(
                f"explode(array({', '.join(map(cells.place, layout.place_roles))})) AS id",
                "row_id",
            )
            for layout, extract_df in self.extracts.items()
            if layout.place_roles
        )

    def _servant_mentions(self) -> DataFrame:
        if self._condensed_servants is not None:
            return self._condensed_servants
        return records.with_servant_id(self.extracts[TRIP]).selectExpr(
            "servidor_id AS id", "row_id"
        )


def _first_appearances(keys_df: DataFrame) -> DataFrame:
    """Return one row per natural key `id` on any extract row, valid or not, with the key's fields as columns."""
    deduplicated_df = (
        keys_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("row_id").alias("row_id"))
    )
    return deduplicated_df.select("id", "row_id", "id.*")
