"""An edit table kept between runs, stored by the year of the edit.

``root/edits/version=<id>/edit_year=<year>/`` holds the rows of one write and
``root/revids/`` their revision ids alone, so that checking a batch against the
table never reads the wide rows. ``root/commits/version=<id>`` says, for every year
a write touched, whether its files add to the year or replace it. It is written last:
a write without it never happened. A year's current rows are those of its last
replacement and all later additions; other files are not read, and none is changed
or removed, so a reader keeps the table it began with.

Edits without a readable time are in year 0. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.schemas import EDIT_COLUMNS, EDIT_SCHEMA
from editscope.sources.store import EditStore, new_layer_id

ADDED, REPLACED = "added", "replaced"


def edit_year() -> Column:
    return F.coalesce(F.year("timestamp"), F.lit(0))


class YearlyEditTable(EditStore):
    """The kept table under ``root``; quarantined pages and keyless contributions lie beside it."""

    def __init__(self, spark: SparkSession, root: str, start: DataFrame | None = None):
        """Open the table at ``root``, made from the edits ``start`` if there is none yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], "edit_year int, change string").write.mode("ignore").parquet(f"{self.root}/commits/version=0")
        if start is not None and not self._commits():
            self.append(start)

    def _commits(self) -> list[tuple[str, int, str]]:
        """(version, year, change) in the order written; one row per write and year it touched."""
        rows = self.spark.read.schema("edit_year int, change string, version string").parquet(f"{self.root}/commits").collect()
        return sorted((r["version"], r["edit_year"], r["change"]) for r in rows)

    def _current(self, part: str, schema: str, years: set[int] | None = None) -> DataFrame:
        folders: dict[int, list[str]] = {}
        for version, year, change in self._commits():
            if change == REPLACED:
                folders[year] = []
            folders.setdefault(year, []).append(f"{self.root}/{part}/version={version}/edit_year={year}")
        paths = [p for year, held in folders.items() if years is None or year in years for p in held]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, years: set[int] | None = None) -> DataFrame:
        """The current edits, of all years or the given ones, in canonical 19-column form."""
        return self._current("edits", EDIT_SCHEMA, years)

    def revids(self) -> DataFrame:
        return self._current("revids", "revid long")

    def layer(self, layer_id: str) -> DataFrame:
        return self.spark.read.schema(EDIT_SCHEMA).parquet(f"{self.root}/edits/version={layer_id}").select(*EDIT_COLUMNS)

    def append(self, rows: DataFrame, layer_id: str | None = None) -> str:
        """Write rows whose revids the table lacks; returns the id of the version."""
        return self._write(rows, layer_id or new_layer_id(), set())

    def rewrite(self, rows: DataFrame, years: set[int]) -> str | None:
        """Replace the rows of ``years`` by ``rows``, which lie in these years; no other file is touched."""
        return self._write(rows, new_layer_id(), years) if years else None

    def _write(self, rows: DataFrame, version: str, replaced: set[int]) -> str:
        edits, revids = f"{self.root}/edits/version={version}", f"{self.root}/revids/version={version}"
        by_year = rows.select(*EDIT_COLUMNS, edit_year().alias("edit_year"))
        by_year.sortWithinPartitions("edit_year", "revid").write.partitionBy("edit_year").parquet(edits)
        written = self.spark.read.schema("revid long, edit_year int").parquet(edits)
        written.write.partitionBy("edit_year").parquet(revids)
        held = {r["edit_year"] for r in written.select("edit_year").distinct().collect()}
        for year in replaced - held:  # a year that lost all its rows still needs a folder to read
            for path, schema in ((edits, EDIT_SCHEMA), (revids, "revid long")):
                self.spark.createDataFrame([], schema).write.parquet(f"{path}/edit_year={year}")
        commit = [(year, REPLACED if year in replaced else ADDED) for year in sorted(held | replaced)]
        self.spark.createDataFrame(commit, "edit_year int, change string").coalesce(1).write.parquet(f"{self.root}/commits/version={version}")
        return version
