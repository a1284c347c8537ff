"""Mix sources to target shares of words by Pareto order sampling.

A source's target is its weighted share of all words, at most ``MOST`` times its
own words. A document is expected ``target / words of its source`` times: the
whole part is certain, and the fraction is the chance of one more copy. Who gets
that copy is decided by order: every document draws random odds, divides them by
its odds of inclusion, and the smallest quotients are taken until the source's
words reach the target. Long documents are drawn first, so that short ones make
up the difference. The order is cut from a histogram of fixed size per
source, so no source is sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import broadcast_small, checkpoint_root

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MOST = 3             # copies of a document, and of a source's words
BINS = 4096          # of the histogram that cuts a source's order
LONG = 0.02          # a document over this part of the words wanted is drawn first


def count_words(text: Column) -> Column:
    """Runs of anything but blanks and ASCII line or tab controls; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(source, source_size, target) from one row per source; nulls are a source of their own, the last.

    Shares go by weight. A source at its limit keeps that, and the excess goes to
    the others by weight. With sources ordered by limit per weight, that level of
    words per weight is the first one at which a source stays below its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (everything - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    limited = most * F.col("source_size") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~limited, F.col("level"))).over(Window.partitionBy())
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
            .withColumn("level", level)
            .withColumn("target", F.when(limited, F.lit(float(most)) * F.col("source_size")).otherwise(shared * F.col("weight")))
            .select("source", "source_size", F.col("target").cast("double").alias("target")))


def _cut(bins: DataFrame) -> DataFrame:
    """(source, cut, taken): the last bin to take, so that the words taken come nearest to ``need``; -1 for none."""
    taken = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    nearest = (bins.withColumn("taken", taken).withColumn("miss", F.abs(F.col("taken") - F.col("need")))
               .groupBy("source").agg(F.min(F.struct("miss", "bin", "taken")).alias("best"), F.first("need").alias("need")))
    some = F.col("best.miss") < F.abs("need")
    return nearest.select("source", F.when(some, F.col("best.bin")).otherwise(-1).alias("cut"),
                          F.when(some, F.col("best.taken")).otherwise(0).alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (words) and ``copies`` (0 to ``most``) to every row.

    The draw depends on id, source, size and ``seed`` alone, so reruns agree, and
    rows equal in all three are taken together. A source's words miss its target by
    about one percent, or by half a document where it has few. Null and empty
    texts have no words and stay with the certain copies; an empty table stays
    empty. Existing columns with these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*[c for c in added if c not in (id_col, text_col, source_col)])
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns)}  # no column of the documents shares a name with those used here
    id_col, text_col, source_col = own[id_col], own[text_col], own[source_col]
    sized = docs.toDF(*own.values()).withColumn("size", count_words(F.col(text_col)))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(source_col), F.col("size"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    source = F.col(source_col)
    narrow = sized.select(source.alias("source"), "size", draw.alias("draw")).checkpoint()
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).withColumns(
        {"whole": F.floor("expected"), "chance": F.col("expected") - F.floor("expected")}).checkpoint()

    # Quotients q run from 0 to infinity; q / (1 + q) puts them into equal bins, with the cut near the middle.
    quotient = (F.col("draw") / (1 - F.col("draw"))) / (F.col("chance") / (1 - F.col("chance")))
    rank = F.when(F.col("chance") > 0, F.floor(BINS * quotient / (1 + quotient)).cast("int")).otherwise(BINS)
    same = lambda a, b: a.eqNullSafe(b)
    wanted = F.col("chance") * F.col("source_size")
    is_long = F.col("size") > LONG * wanted
    bins = (narrow.alias("d").join(targets.alias("t"), same(F.col("d.source"), F.col("t.source")))
            .where(F.col("chance") > 0).select("t.source", "size", rank.alias("bin"), "chance", wanted.alias("wanted"), is_long.alias("is_long"))
            .groupBy("source", "is_long", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"), F.first("chance").alias("chance"))
            .checkpoint())
    long_share = Window.partitionBy("source")
    long_cut = _cut(bins.where("is_long").withColumn("need", F.col("chance") * F.sum("words").over(long_share)))
    short = (bins.where("not is_long").alias("b").join(long_cut.alias("l"), same(F.col("b.source"), F.col("l.source")), "left")
             .select("b.source", "bin", "words", (F.col("wanted") - F.coalesce("taken", F.lit(0))).alias("need")))
    plan = targets
    for name, cut in (("long_cut", long_cut), ("short_cut", _cut(short))):
        cut = cut.select(F.col("source").alias("_s"), F.col("cut").alias(name))
        plan = plan.join(cut, same(F.col("source"), F.col("_s")), "left").drop("_s")
    plan = broadcast_small(plan.withColumnRenamed("source", "_source"))
    taken = sized.withColumn("draw", draw).join(plan, same(source, F.col("_source")))
    copies = (F.col("whole") + F.when(rank <= F.when(is_long, F.col("long_cut")).otherwise(F.col("short_cut")), 1).otherwise(0)).cast("int")
    return taken.select(*[F.col(name).alias(c) for c, name in own.items()], "size", "source_size", "target", copies.alias("copies"))
