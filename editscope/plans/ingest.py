"""Multi-step jobs that write: ingest landed pages, publish documents, refresh flags."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from editscope.operators import reports, timeline
from editscope.operators.ingest import keyless_contributions, new_edit_rows, quarantine_pages
from editscope.session import checkpoint_root
from editscope.sources import documents
from editscope.sources.edit_table import YearlyEditTable
from editscope.sources.pages import parse_pages
from editscope.sources.store import EditStore, new_layer_id


def ingest_pages(store: EditStore, pages: DataFrame, layer_id: str | None = None) -> str:
    """Ingest one batch of landed pages into ``store``; returns the layer id written.

    Unusable pages are quarantined with their reason, keyless contributions
    set aside, and the first copy of every revid the store lacks is appended.
    Running it again over the same pages appends nothing. Bodies are parsed
    once per batch and kept (memory, spilling to disk) for the three outputs;
    a lost block is recomputed from the pages.
    """
    layer_id = layer_id or new_layer_id()
    parsed = parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.quarantine(quarantine_pages(parsed), layer_id)
        store.set_aside(keyless_contributions(parsed), layer_id)
        store.append(new_edit_rows(parsed, store.revids()), layer_id)
    finally:
        parsed.unpersist()
    return layer_id


def refresh_reports(spark: SparkSession, table_place: str, report_place: str, pages: DataFrame, start: DataFrame | None = None) -> None:
    """One collection run: add its edits to the kept table, then replace both published reports.

    The table lies at ``table_place`` and begins as ``start`` if there is none. The
    documents ``top_articles`` and ``timeline`` are published below ``report_place``.
    """
    checkpoint_root(spark)
    table = YearlyEditTable(spark, table_place, start)
    ingest_pages(table, pages)
    edits = table.read()
    top = reports.nest_articles(reports.top_articles(edits))
    documents.publish_document(documents.top_articles_json(top), f"{report_place}/top_articles")
    years = timeline.timeline_objects(timeline.yearly_timeline(edits))
    documents.publish_document(documents.timeline_json(years), f"{report_place}/timeline")
