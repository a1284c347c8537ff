"""The stored edit table as plain Parquet: a read-only base plus layers.

``root/layers/layer=<id>/kind=<append|replace>/`` holds one folder per write.
An ``append`` layer adds rows for revids the table did not hold; a
``replace`` layer is a complete new table that supersedes the base and every
earlier layer. Layer ids grow with time, so the current table is the latest
``replace`` layer (or the base when there is none) plus every later
``append`` layer. Rows are written in revid order within each file (a local
sort, no shuffle), so row-group statistics let a revid-range filter skip most
of a layer. Layers are written with Spark's committer, so a failed write
leaves nothing behind, and a write that is repeated adds no rows because new
rows are always checked against the current revids first.

Pages an ingest cannot use and contributions without a revid are written
next to the table, under ``quarantine/`` and ``keyless/``, for inspection.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editscope.schemas import EDIT_COLUMNS, EDIT_SCHEMA
from editscope.sources.tables import read_edits

_LAYER_SCHEMA = T.StructType(EDIT_SCHEMA.fields + [
    T.StructField("layer", T.StringType()), T.StructField("kind", T.StringType())])
_EMPTY_LAYER = "0" * 20


def new_layer_id() -> str:
    """A layer id that sorts after every earlier one written by this writer."""
    return f"{time.time_ns():020d}"


class EditStore:
    """An insert-only edit table keyed by revid, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.layers_path = f"{self.root}/layers"
        # An empty first layer makes the layer folder readable from the start.
        empty = spark.createDataFrame([], EDIT_SCHEMA)
        empty.write.mode("ignore").parquet(f"{self.layers_path}/layer={_EMPTY_LAYER}/kind=append")

    def _layers(self) -> DataFrame:
        return self.spark.read.schema(_LAYER_SCHEMA).parquet(self.layers_path)

    def read(self) -> DataFrame:
        """The current table in canonical 19-column form."""
        layers = self._layers()
        last_replace = layers.filter(F.col("kind") == "replace").select(F.max("layer")).scalar()
        current = layers.filter((F.col("layer") >= F.coalesce(last_replace, F.lit(""))) &
                                ((F.col("kind") == "append") | (F.col("layer") == last_replace)))
        table = current.select(*EDIT_COLUMNS)
        if self.base_path:
            base = read_edits(self.spark, self.base_path).filter(last_replace.isNull())
            table = base.unionByName(table)
        return table

    def revids(self) -> DataFrame:
        return self.read().select("revid")

    def layer(self, layer_id: str) -> DataFrame:
        """The rows written by one layer."""
        return self._layers().filter(F.col("layer") == layer_id).select(*EDIT_COLUMNS)

    def append(self, rows: DataFrame, layer_id: str | None = None) -> str:
        """Write rows that are already known to be new; returns the layer id."""
        layer_id = layer_id or new_layer_id()
        rows.select(*EDIT_COLUMNS).sortWithinPartitions("revid").write.mode("append").parquet(
            f"{self.layers_path}/layer={layer_id}/kind=append")
        return layer_id

    def replace(self, table: DataFrame, extra: tuple[str, ...] = ()) -> str:
        """Write a complete new table that supersedes everything before it.

        ``extra`` columns of ``table`` are kept in the layer's files beside the
        19 table columns (the table itself is always read with its own schema),
        so a writer can read back what it wrote without writing it twice.
        """
        layer_id = new_layer_id()
        (table.select(*EDIT_COLUMNS, *extra).sortWithinPartitions("revid")
         .write.mode("overwrite").parquet(self._layer_path(layer_id, "replace")))
        return layer_id

    def _layer_path(self, layer_id: str, kind: str) -> str:
        return f"{self.layers_path}/layer={layer_id}/kind={kind}"

    def layer_files(self, layer_id: str, kind: str = "replace") -> DataFrame:
        """Every column one layer's files hold, extra columns included."""
        return self.spark.read.parquet(self._layer_path(layer_id, kind))

    def quarantine(self, bad_pages: DataFrame, layer_id: str) -> None:
        self._add_unseen(bad_pages, "quarantine", layer_id)

    def set_aside(self, keyless: DataFrame, layer_id: str) -> None:
        self._add_unseen(keyless, "keyless", layer_id)

    def _add_unseen(self, rows: DataFrame, side: str, layer_id: str) -> None:
        """Write the rows that a side table does not hold yet, so a repeated or replayed batch adds nothing."""
        path = f"{self.root}/{side}"
        rows.limit(0).write.mode("ignore").parquet(f"{path}/layer={_EMPTY_LAYER}")
        held = self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        rows.exceptAll(held).write.mode("append").parquet(f"{path}/layer={layer_id}")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")

    def keyless(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/keyless")
