"""Ready-to-run jobs over a folder of tables, one per report or audit.

Each job takes a session and ``data_dir``, a folder holding the Parquet
tables ``revisions``, ``revisions_v1``, ``prefix_rules``, ``response_pages``,
``later_response_pages`` and ``coord_lines``, and returns a DataFrame. Jobs that must also write
(append to the edit store, publish a document, quarantine bad input) write
under a fresh folder below the session's checkpoint root and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.functions import ntz
from editscope.operators import edits as edit_ops
from editscope.operators import ingest as ingest_ops
from editscope.operators import points as point_ops
from editscope.operators import reports, rules, timeline
from editscope.operators.sync import sync_edits
from editscope.plans.ingest import ingest_pages, refresh_reports
from editscope.session import new_job_dir
from editscope.sources import documents
from editscope.sources.edit_table import YearlyEditTable, edit_year
from editscope.sources.pages import flatten_pages as flatten_page_rows
from editscope.sources.pages import triage_pages as triage_page_rows
from editscope.sources.points import load_points, rejected_lines, write_points
from editscope.sources.store import EditStore
from editscope.sources.tables import read_edits, read_legacy_edits as read_legacy, read_table, table_path

DEFAULT_PREFIX = "10.20."
DEFAULT_AS_OF = "2015-01-01 00:00:00"
DEFAULT_TOTALS_CUTOFF = "2025-01-01 00:00:00"
DEFAULT_SCHOOL = "NFU"
DEFAULT_SCHOOL_CUTOFF = "2010-01-01 00:00:00"
DEFAULT_TERM = "an"
DEFAULT_ORDINALS = (0, 7, 1000, 10**12)

_TOP_COLUMNS = ["school", "rn", "title", "total_volume", "unique_editors"]


# ---------------------------------------------------------------- inputs

def _edits(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    return read_edits(spark, table_path(data_dir, "revisions"), until)


def _raw_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revisions")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.expand_rules(read_table(spark, data_dir, "prefix_rules"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_pages")


def _all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages(spark, data_dir).unionByName(read_table(spark, data_dir, "later_response_pages"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_points(read_table(spark, data_dir, "coord_lines"))


def _once(small: DataFrame) -> DataFrame:
    """Compute a small report once (reliably checkpointed), so publishing it and
    returning it do not both scan the edit table."""
    return small.checkpoint(eager=True)


def _store(spark: SparkSession, data_dir: str, name: str) -> EditStore:
    return EditStore(spark, new_job_dir(spark, name), table_path(data_dir, "revisions"))


# ---------------------------------------------------------------- rules

def expand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared prefix rules expanded to one prioritised rule per prefix."""
    return _rules(spark, data_dir)


def attribute_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored edit attributed from its address by the first matching rule."""
    return rules.attribute_edits(_edits(spark, data_dir), _rules(spark, data_dir))


def unmatched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses no rule matches, with their edit counts."""
    return rules.unmatched_addresses(_edits(spark, data_dir), _rules(spark, data_dir))


def attribution_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits whose stored category differs from the one the rules give today."""
    return rules.attribution_mismatches(_edits(spark, data_dir), _rules(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, the edits it matches and the edits it wins."""
    return rules.rule_coverage(_edits(spark, data_dir), _rules(spark, data_dir))


def shadowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that can never win because an earlier prefix covers theirs."""
    return rules.shadowed_rules(_rules(spark, data_dir))


def edits_by_prefix(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Stored edits from addresses starting with ``prefix`` (case ignored), as stored."""
    return edit_ops.edits_by_prefix(_raw_edits(spark, data_dir), prefix).select(
        "revid", "user", "title", "timestamp", "size", "category")


def top_articles_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-articles report with organisations recomputed from addresses and rules."""
    edits = rules.attributed_by_rules(_edits(spark, data_dir), _rules(spark, data_dir))
    return reports.top_articles(edits)


def category_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category label in use with its organisation code."""
    return rules.category_schools(_raw_edits(spark, data_dir), read_table(spark, data_dir, "prefix_rules"))


def school_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's share of all attributed edits and summed size."""
    return edit_ops.school_shares(_edits(spark, data_dir))


# ---------------------------------------------------------------- reports

def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each organisation, its 15 titles with the greatest summed size."""
    return reports.top_articles(_edits(spark, data_dir))


def article_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed size, distinct editors and edits for every (organisation, title)."""
    return reports.article_stats(_edits(spark, data_dir))


def rank_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title numbered within its organisation by summed size."""
    return reports.rank_articles(reports.article_stats(_edits(spark, data_dir)))


def title_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each organisation edits more than the others do."""
    return reports.title_affinity(_edits(spark, data_dir))


def top_articles_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """The top-articles report counting only edits made by ``cutoff``."""
    return reports.top_articles_as_of(_edits(spark, data_dir, cutoff), ntz(cutoff))


def top_articles_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top-articles document; returns one row per school with its list as JSON."""
    nested = _once(reports.nest_articles(reports.top_articles(_edits(spark, data_dir))))
    path = new_job_dir(spark, "top_articles_document")
    documents.write_document(documents.top_articles_json(nested), path)
    return nested


def read_top_articles_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-articles document, then read it back into flat ranked rows."""
    nested = reports.nest_articles(reports.top_articles(_edits(spark, data_dir)))
    path = new_job_dir(spark, "top_articles_document")
    documents.write_document(documents.top_articles_json(nested), path)
    return documents.read_top_articles_document(documents.read_document(spark, path))


def approx_editors_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct editing addresses per organisation and year."""
    return timeline.approx_editors_per_school(_edits(spark, data_dir))


def talk_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation, the share of its edits and volume on talk pages."""
    return reports.talk_page_share(_edits(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles edited from two or more organisations, with their edits and volume."""
    return reports.shared_titles(_edits(spark, data_dir))


def editor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation, its busiest address and that address's share of its edits."""
    return reports.editor_concentration(_edits(spark, data_dir))


# ---------------------------------------------------------------- timeline

def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits and summed size per organisation made within each year, 2001 to 2025."""
    return timeline.yearly_activity(_edits(spark, data_dir))


def new_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles each organisation edited for the first time in each year, 2001 to 2025."""
    return timeline.new_titles_per_year(_edits(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits and volume per organisation by UTC weekday and hour."""
    return timeline.hourly_activity(_edits(spark, data_dir))


def first_and_last_edit_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation and title: edits, first and latest edit time, and the days between."""
    return timeline.first_and_last_edit_per_title(_edits(spark, data_dir))


def returning_editors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation and year: editing addresses, split into first-time and returning."""
    return timeline.returning_editors_per_year(_edits(spark, data_dir))


def category_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits and summed size per rule category made within each year, 2001 to 2025."""
    return timeline.category_yearly_activity(_edits(spark, data_dir))


def yearly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative summed size and edit count per organisation, 2001 to 2025."""
    return timeline.yearly_timeline(_edits(spark, data_dir))


def timeline_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timeline document; returns one row per year with its schools as JSON."""
    objects = _once(timeline.timeline_objects(timeline.yearly_timeline(_edits(spark, data_dir))))
    path = new_job_dir(spark, "timeline_document")
    documents.write_document(documents.timeline_json(objects), path)
    return objects


def distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations with any stored edit, and their edit counts."""
    return timeline.distinct_schools(_edits(spark, data_dir))


def totals_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_TOTALS_CUTOFF) -> DataFrame:
    """Summed size and edit count per organisation up to ``cutoff``."""
    return timeline.totals_as_of(_edits(spark, data_dir), ntz(cutoff))


def timeline_single_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative totals with both measures at the year-end cutoff."""
    return timeline.timeline_single_cutoff(_edits(spark, data_dir))


def year_school_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report year paired with every organisation."""
    schools = reports.known_schools_only(_raw_edits(spark, data_dir)).select("school").distinct()
    return timeline.year_school_grid(schools)


# ---------------------------------------------------------------- edit table

def read_legacy_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older 17-column edit table in the current 19-column form."""
    return read_legacy(spark, table_path(data_dir, "revisions_v1"))


def merge_edit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current and legacy edit tables, write it partitioned by edit year, read it back."""
    merged = edit_ops.merge_edit_snapshots(_edits(spark, data_dir),
                                           read_legacy(spark, table_path(data_dir, "revisions_v1")))
    path = new_job_dir(spark, "merged_edits")
    merged.write.mode("overwrite").partitionBy("edit_year").parquet(path)
    back = spark.read.parquet(path)
    return back.select("revid", "user", "title", "timestamp", "size", "top", "category", "school",
                       "source", F.col("edit_year").cast("int").alias("edit_year"))


def known_schools_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored edits that carry an organisation."""
    return reports.known_schools_only(_raw_edits(spark, data_dir)).select("revid", "school", "category")


def edits_as_of(spark: SparkSession, data_dir: str, school: str = DEFAULT_SCHOOL,
                cutoff: str = DEFAULT_SCHOOL_CUTOFF) -> DataFrame:
    """One organisation's edits made at or before ``cutoff``."""
    return edit_ops.edits_as_of(_edits(spark, data_dir, cutoff), ntz(cutoff), school).select(
        "revid", "timestamp", "title", "size")


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored edits from newest to oldest with their position."""
    edits = _edits(spark, data_dir).select("revid", "timestamp", "user", "title")
    return edit_ops.newest_first(edits).select("pos", "revid", "timestamp", "user", "title")


def edit_sessions(spark: SparkSession, data_dir: str, gap: str = "1 hour") -> DataFrame:
    """Each address's edits grouped into sittings."""
    return edit_ops.edit_sessions(_edits(spark, data_dir), gap)


def diff_urls(spark: SparkSession, data_dir: str, base: str = edit_ops.DEFAULT_WIKI_BASE) -> DataFrame:
    """A diff link for every stored edit."""
    return edit_ops.diff_urls(_raw_edits(spark, data_dir), base)


def validate_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each stored row breaks; the failing rows are written to a quarantine table."""
    path = new_job_dir(spark, "edit_quarantine")
    edit_ops.faulty_edits(_raw_edits(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("revid", F.explode("problems").alias("problem"))


def title_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored edits per (title, category)."""
    return edit_ops.title_category_counts(_raw_edits(spark, data_dir))


def preview_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six (title, category) counts in key order."""
    return edit_ops.preview_title_counts(edit_ops.title_category_counts(_raw_edits(spark, data_dir)))


# ---------------------------------------------------------------- pages and ingest

def triage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page labelled retry, error, more, last or corrupt."""
    return triage_page_rows(_pages(spark, data_dir))


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed contribution of every valid page, before dedup."""
    return flatten_page_rows(_pages(spark, data_dir))


def normalize_contribs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched contribution in stored column forms."""
    return ingest_ops.normalize_contribs(_pages(spark, data_dir))


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages an ingest cannot use, with the reason."""
    return ingest_ops.quarantine_pages(_pages(spark, data_dir))


def keyless_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions without a revision id, set aside."""
    return ingest_ops.keyless_contributions(_pages(spark, data_dir))


def first_per_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """One contribution per revid: the first fetched in rule and page order."""
    return ingest_ops.first_per_revision(_pages(spark, data_dir))


def unseen_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched revisions the stored table does not hold yet."""
    return ingest_ops.unseen_edits(_pages(spark, data_dir), _raw_edits(spark, data_dir).select("revid"))


def rule_yield_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection run and rule, fetched revisions that were new, refetched or already stored."""
    return ingest_ops.rule_yield_per_run(_pages(spark, data_dir), _raw_edits(spark, data_dir).select("revid"))


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions fetched per rule and overall, duplicates included."""
    return ingest_ops.ingest_totals(_pages(spark, data_dir))


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of fetched contributions per rule after each non-empty page."""
    return ingest_ops.ingest_progress(_pages(spark, data_dir))


def collection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each rule's collection stands and where a restart resumes."""
    return ingest_ops.collection_state(_pages(spark, data_dir))


def ingest_response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages into a fresh edit store; returns the rows appended."""
    store = _store(spark, data_dir, "edit_store")
    layer = ingest_pages(store, _pages(spark, data_dir))
    return store.layer(layer)


def top_articles_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed pages, then publish the top-articles report over the enlarged table."""
    store = _store(spark, data_dir, "edit_store")
    ingest_pages(store, _pages(spark, data_dir))
    top = _once(reports.top_articles(store.read()))
    documents.write_document(documents.top_articles_json(reports.nest_articles(top)),
                             f"{store.root}/reports/top_articles")
    return top


def timeline_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed pages, then publish the yearly timeline over the enlarged table."""
    store = _store(spark, data_dir, "edit_store")
    ingest_pages(store, _pages(spark, data_dir))
    series = _once(timeline.yearly_timeline(store.read()))
    documents.write_document(documents.timeline_json(timeline.timeline_objects(series)),
                             f"{store.root}/reports/timeline")
    return series


def refresh_top_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale top flags from the latest landed copies and insert unseen revisions.

    The refreshed table replaces the stored one in a fresh edit store.
    """
    store = _store(spark, data_dir, "edit_store")
    refreshed = ingest_ops.refresh_top_flags(store.read(), _pages(spark, data_dir))
    layer = store.replace(refreshed, extra=("changed", "inserted"))
    return store.layer_files(layer).select("revid", "top", "category", "changed", "inserted")


def refresh_each_run(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Refresh one kept table and its published reports once per collection run; how each title's place moved.

    Table and documents lie below ``place``, which a later call may name again.
    """
    place = place or new_job_dir(spark, "kept_edits")
    runs = []
    for pages in ("response_pages", "later_response_pages"):
        refresh_reports(spark, f"{place}/table", f"{place}/reports", read_table(spark, data_dir, pages), _edits(spark, data_dir))
        published = documents.published_document(spark, f"{place}/reports/top_articles")
        runs.append(_once(documents.read_top_articles_document(published)))
    return reports.compare_top_articles(*runs)


def sync_edits_with_source(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Give renamed pages their current title and remove hidden comments, in a table kept by year.

    Only years with a changed row are rewritten.
    """
    table = YearlyEditTable(spark, place or new_job_dir(spark, "synced_edits"), _edits(spark, data_dir))
    synced = sync_edits(table.read(), _all_runs(spark, data_dir))
    years = {r[0] for r in synced.where("changed").select(edit_year()).distinct().collect()}
    table.rewrite(synced.where(edit_year().isin(years)), years)
    return synced.select("revid", "title", "comment", "retitled", "redacted")


def merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit table rebuilt from all collection runs alone, the earliest run winning."""
    merged = ingest_ops.merge_runs(_all_runs(spark, data_dir))
    path = new_job_dir(spark, "merged_runs")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def reverted_edits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each organisation's editing was undone later, by the year of the edit."""
    return ingest_ops.reverted_by_year(_edits(spark, data_dir), _all_runs(spark, data_dir))


def page_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and rule, how long pages took to land after the one before, with retries and errors."""
    return ingest_ops.landing_delays(_all_runs(spark, data_dir))


# ---------------------------------------------------------------- points

def place_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A coordinate file computed from the edits: titles with the same editors lie near each other."""
    placed = _once(point_ops.place_titles(_edits(spark, data_dir)))
    write_points(placed, new_job_dir(spark, "coordinates"))
    return placed


def map_layer_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the map with the organisation that edits its article most."""
    return point_ops.map_layer(point_ops.scale_points(_points(spark, data_dir)), _edits(spark, data_dir))


def load_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate files parsed into points."""
    return _points(spark, data_dir)


def rejected_coordinate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lines that do not parse cleanly, also written to a quarantine table."""
    bad = rejected_lines(read_table(spark, data_dir, "coord_lines"))
    path = new_job_dir(spark, "coordinate_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def point_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest value of each axis, and the point count."""
    return point_ops.point_bounds(_points(spark, data_dir))


def scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point rescaled to [-10, 10] per axis."""
    return point_ops.scale_points(_points(spark, data_dir))


def match_titles(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Points whose title contains ``term``, ignoring case."""
    return point_ops.match_titles(_points(spark, data_dir), term).select("file_name", "idx", "title")


def search_titles(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """The first 50 title matches in file order."""
    points = _points(spark, data_dir).select("file_name", "idx", "title")
    return point_ops.search_titles(points, term)


def locate_points(spark: SparkSession, data_dir: str, ordinals=DEFAULT_ORDINALS) -> DataFrame:
    """Title and scaled position of the given point ordinals."""
    return point_ops.locate_points(point_ops.scale_points(_points(spark, data_dir)), ordinals)


def search_scaled_points(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """The first 50 title matches with their scaled positions."""
    points = _points(spark, data_dir)
    hits = point_ops.search_titles(points.select("file_name", "idx", "title"), term)
    scaled = point_ops.scale_points(points).select("file_name", "idx", "x", "y", "z")
    # The hits are at most 50 rows (a proven bound), so they are broadcast.
    return F.broadcast(hits).join(scaled, ["file_name", "idx"]).select("pos", "file_name", "idx", "title", "x", "y", "z")


def points_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many points carry each title, and where it first appears."""
    return point_ops.points_per_title(_points(spark, data_dir))
