"""Cumulative yearly totals per organisation.

The project's names are kept although they look swapped: ``edit_count`` is
the **summed size** of edits made at or before 31 December 23:59:59 of the
year, and ``edit_volume`` the **number of edits** made at or before 1 January
00:00:00 of the year. Each measure is bucketed once per edit (the size into
its own year, the count into the next year unless the edit falls exactly on
1 January 00:00:00), so one pass of pre-aggregation leaves at most a few rows
per school and year. Buckets before the first year fold into it; buckets
after the last year are dropped. A running sum over each school's years then
gives the cumulative series, zero-filled over the full year range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import year_start
from editscope.operators.reports import known_schools_only

START, END = 2001, 2025


def distinct_schools(edits: DataFrame) -> DataFrame:
    """Organisations with any stored edit, whatever its time, and their row counts."""
    return known_schools_only(edits).groupBy("school").agg(F.count(F.lit(1)).alias("edits"))


def year_school_grid(schools: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """Every year from ``start`` to ``end`` (inclusive) for every school.

    The years are generated per school row, so there is no join.
    """
    years = F.sequence(F.lit(start).cast("bigint"), F.lit(end).cast("bigint"))
    return schools.select(F.explode(years).alias("year"), "school")


def _size_bucket(t: Column) -> Column:
    return F.year(t)


def _count_bucket(t: Column) -> Column:
    y = F.year(t)
    return F.when(t == year_start(y), y).otherwise(y + 1)


def timeline_buckets(edits: DataFrame) -> DataFrame:
    """Partial totals ``school, _sb, _cb, _s, _c`` per (school, size bucket, count bucket).

    Edits without a time keep their school with NULL buckets. Partial results
    of several batches can be unioned and fed to ``timeline_from_buckets``.
    """
    t = F.col("timestamp")
    return (known_schools_only(edits)
            .groupBy("school", _size_bucket(t).alias("_sb"), _count_bucket(t).alias("_cb"))
            .agg(F.sum("size").alias("_s"), F.count(F.lit(1)).alias("_c")))


def _cumulate(parts: DataFrame, items, measures: list[str], start: int, end: int) -> DataFrame:
    """Explode each partial row into its per-year contributions plus a zero row for
    every year, sum per (year, school), then run a cumulative sum over each school's years.

    Everything derives from one scan and one partial aggregate; the zero rows
    make every school appear in every year without a join.
    """
    zeros = F.transform(F.sequence(F.lit(start).cast("bigint"), F.lit(end).cast("bigint")),
                        lambda y: F.struct(y.alias("year"), *[F.lit(0).cast("bigint").alias(m) for m in measures]))
    contributions = F.filter(F.concat(F.array(*items), zeros), lambda x: x.isNotNull())
    rows = parts.select("school", F.explode(contributions).alias("_i")).select("school", "_i.*")
    yearly = rows.groupBy("year", "school").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    running = Window.partitionBy("school").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.select("year", "school", *[F.sum(m).over(running).cast("bigint").alias(m) for m in measures])


def _clamp(bucket: Column, start: int) -> Column:
    return F.greatest(bucket, F.lit(start)).cast("bigint")


def _item(bucket: str, start: int, end: int, values: dict[str, Column]) -> Column:
    b = F.col(bucket)
    return F.when(b.isNotNull() & (b <= end),
                  F.struct(_clamp(b, start).alias("year"), *[v.cast("bigint").alias(k) for k, v in values.items()]))


def yearly_timeline(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, school, edit_count, edit_volume`` for every year and school, zero-filled.

    ``edit_count`` sums sizes through the year's last second; ``edit_volume``
    counts edits through the year's first second. Edits without a time count
    in neither but still list their school.
    """
    return timeline_from_buckets(timeline_buckets(edits), start, end)


def timeline_from_buckets(parts: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """The yearly timeline from (possibly several batches of) ``timeline_buckets`` rows."""
    zero = F.lit(0)
    items = [_item("_sb", start, end, {"edit_count": F.coalesce(F.col("_s"), zero), "edit_volume": zero}),
             _item("_cb", start, end, {"edit_count": zero, "edit_volume": F.col("_c")})]
    return _cumulate(parts, items, ["edit_count", "edit_volume"], start, end)


def timeline_single_cutoff(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, school, volume, edits``: both measures through 31 December 23:59:59 of the year."""
    items = [_item("_sb", start, end, {"volume": F.coalesce(F.col("_s"), F.lit(0)), "edits": F.col("_c")})]
    return _cumulate(timeline_buckets(edits), items, ["volume", "edits"], start, end)


def totals_as_of(edits: DataFrame, cutoff: Column) -> DataFrame:
    """``school, volume, edits`` over edits made at or before ``cutoff``; 0 when none."""
    ok = F.col("timestamp") <= cutoff
    return (known_schools_only(edits).groupBy("school")
            .agg(F.coalesce(F.sum(F.when(ok, F.col("size"))), F.lit(0)).cast("bigint").alias("volume"),
                 F.count_if(F.coalesce(ok, F.lit(False))).cast("bigint").alias("edits")))


def timeline_objects(timeline: DataFrame) -> DataFrame:
    """One row per year with ``schools``: JSON text of ``{school: {edit_count, edit_volume}}``.

    Each year holds one entry per school, so the per-year collect is bounded
    by the number of organisations.
    """
    entry = F.struct(F.col("school"), F.struct("edit_count", "edit_volume"))
    return (timeline.groupBy("year")
            .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry))),
                           {"ignoreNullFields": "false"}).alias("schools")))


def approx_editors_per_school(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct editing addresses per (school, calendar year), with exact edit counts.

    HyperLogLog++ sketches merge across tasks, so memory per group stays fixed
    however many edits a school has; ``rsd`` is the relative standard error.
    """
    t = F.col("timestamp")
    return (known_schools_only(edits).filter(t.isNotNull())
            .groupBy("school", F.year(t).alias("year"))
            .agg(F.approx_count_distinct("user", rsd).cast("bigint").alias("editors"),
                 F.count(F.lit(1)).cast("bigint").alias("edits")))


def yearly_activity(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, school, edits, volume`` made within each calendar year alone, zero-filled.

    The non-cumulative companion of the timeline: how fast each organisation's
    activity grows or shrinks. Edits outside ``start..end`` or without a time
    are left out; schools are those with any edit.
    """
    y = F.col("_sb")
    item = F.when(y.isNotNull() & (y >= start) & (y <= end),
                  F.struct(y.cast("bigint").alias("year"), F.col("_c").cast("bigint").alias("edits"),
                           F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("volume")))
    zeros = F.transform(F.sequence(F.lit(start).cast("bigint"), F.lit(end).cast("bigint")),
                        lambda v: F.struct(v.alias("year"), F.lit(0).cast("bigint").alias("edits"),
                                           F.lit(0).cast("bigint").alias("volume")))
    items = F.filter(F.concat(F.array(item), zeros), lambda x: x.isNotNull())
    rows = timeline_buckets(edits).select("school", F.explode(items).alias("_i")).select("school", "_i.*")
    return rows.groupBy("year", "school").agg(F.sum("edits").cast("bigint").alias("edits"),
                                             F.sum("volume").cast("bigint").alias("volume"))


def _first_year_counts(edits: DataFrame, key: str, start: int, end: int) -> DataFrame:
    """``year, school, new, seen`` per school and year for the distinct values of ``key``.

    ``seen`` counts the values with a timed edit in the year and ``new`` those
    whose first timed edit at the school falls in it (earlier years than
    ``start`` included). NULL values and untimed edits count nowhere. One
    partial aggregate per (school, value) keeps the value's distinct years (at
    most one per calendar year), so a hot school or value costs one row per
    task before the shuffle. Every school with any edit gets each year.
    """
    y = F.year(F.col("timestamp"))
    per_value = (known_schools_only(edits)
                 .groupBy("school", key)
                 .agg(F.min(y).alias("_first"), F.collect_set(y).alias("_years")))
    items = F.filter(
        F.transform("_years", lambda v: F.struct(
            v.cast("bigint").alias("year"),
            (v == F.col("_first")).cast("bigint").alias("new"),
            F.lit(1).cast("bigint").alias("seen"))),
        lambda x: F.col(key).isNotNull() & (x["year"] >= start) & (x["year"] <= end))
    seen = per_value.select("school", F.explode(items).alias("_i")).select("school", "_i.*")
    zeros = (year_school_grid(per_value.select("school").distinct(), start, end)
             .select("year", "school", F.lit(0).cast("bigint").alias("new"), F.lit(0).cast("bigint").alias("seen")))
    return (seen.unionByName(zeros).groupBy("year", "school")
            .agg(F.sum("new").cast("bigint").alias("new"), F.sum("seen").cast("bigint").alias("seen")))


def new_titles_per_year(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, school, new_titles, titles``: titles first edited in the year, and all edited in it.

    Separates breadth of interest from repeat editing. A title's first year
    counts all of the school's timed edits of it, also those before ``start``.
    """
    counts = _first_year_counts(edits, "title", start, end)
    return counts.select("year", "school", F.col("new").alias("new_titles"), F.col("seen").alias("titles"))


def returning_editors_per_year(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, school, editors, new_editors, returning_editors`` per school and year.

    Shows whether a network's editing comes from the same addresses year
    after year: ``returning_editors`` edited from the school in an earlier
    year (also before ``start``), ``new_editors`` did not.
    """
    counts = _first_year_counts(edits, "user", start, end)
    return counts.select("year", "school", F.col("seen").alias("editors"), F.col("new").alias("new_editors"),
                         (F.col("seen") - F.col("new")).alias("returning_editors"))


def hourly_activity(edits: DataFrame) -> DataFrame:
    """``school, weekday, hour, edits, volume`` over every UTC weekday (ISO, 1 = Monday) and hour.

    Tells working-hours editing from evening and weekend editing on the same
    network. Edits without a time count nowhere; every school with any edit
    gets all 168 cells, zero when empty. One partial aggregate per
    (school, weekday, hour) precedes the only shuffle.
    """
    t = F.col("timestamp")
    known = known_schools_only(edits)
    seen = (known.filter(t.isNotNull())
            .select("school", (F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour"),
                    F.lit(1).cast("bigint").alias("edits"), F.coalesce(F.col("size"), F.lit(0)).alias("volume")))
    cells = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda d: F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(d.alias("weekday"), h.alias("hour")))))
    zeros = (known.select("school").distinct()
             .select("school", F.explode(cells).alias("_c"))
             .select("school", "_c.weekday", "_c.hour", F.lit(0).cast("bigint").alias("edits"),
                     F.lit(0).cast("bigint").alias("volume")))
    return (seen.unionByName(zeros).groupBy("school", "weekday", "hour")
            .agg(F.sum("edits").cast("bigint").alias("edits"), F.sum("volume").cast("bigint").alias("volume")))


def first_and_last_edit_per_title(edits: DataFrame) -> DataFrame:
    """``school, title, edits, first_edit, last_edit, span_days`` for every edited title.

    Separates one-off edits from long-running attention. ``edits`` counts all
    of the school's edits of the title; the times come from timed edits only
    (NULL when none is timed), and ``span_days`` is the number of UTC calendar
    days from the first edit's date to the last's. NULL titles are left out.
    One partial aggregate per (school, title) precedes the only shuffle.
    """
    t = F.col("timestamp")
    per = (known_schools_only(edits).filter(F.col("title").isNotNull())
           .groupBy("school", "title")
           .agg(F.count(F.lit(1)).cast("bigint").alias("edits"),
                F.min(t).alias("first_edit"), F.max(t).alias("last_edit")))
    return per.withColumn("span_days", F.datediff(F.to_date("last_edit"), F.to_date("first_edit")))


def category_yearly_activity(edits: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """``year, category, edits, volume`` made within each year, per rule category, zero-filled.

    Compares how the parts of an organisation's network (main campus,
    residences, labs) contribute over time. Edits without a category (missing or
    empty) or a time, or outside ``start..end``, are left out; every category with any
    edit gets each year. One partial aggregate per (category, year) precedes
    the shuffle.
    """
    y = F.year(F.col("timestamp")).cast("bigint")
    base = edits.filter(F.col("category") != "")
    seen = (base.filter(y.between(start, end))
            .select("category", y.alias("year"), F.lit(1).cast("bigint").alias("edits"),
                    F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("volume")))
    years = F.sequence(F.lit(start).cast("bigint"), F.lit(end).cast("bigint"))
    zeros = (base.select("category").distinct()
             .select("category", F.explode(years).alias("year"),
                     F.lit(0).cast("bigint").alias("edits"), F.lit(0).cast("bigint").alias("volume")))
    return (seen.unionByName(zeros).groupBy("year", "category")
            .agg(F.sum("edits").cast("bigint").alias("edits"), F.sum("volume").cast("bigint").alias("volume")))
