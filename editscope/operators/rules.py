"""Address-prefix rules: expansion, attribution of edits, and rule audits.

A rule is ``(priority, category, prefix)``. An edit matches a rule when its
``user`` text starts with the prefix (letter case ignored by default, no
trimming, no address parsing, so ``10.1.`` does not match ``10.10.0.1``).
Among the matching rules the **lowest priority wins**, not the longest prefix.

Attribution never shuffles the edits. A ``startswith`` condition would plan
as a nested-loop join, so it is rewritten as one equi-join per distinct prefix
length on ``lower(substring(user, 1, n))``, each against the rule table
broadcast after its size has been checked. The winning rule is the least
``(priority, category)`` struct over those lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import school_of

# Rule tables up to this many rows are broadcast to every task; larger ones
# are joined with a shuffle instead.
BROADCAST_RULE_LIMIT = 1_000_000


def expand_rules(rule_specs: DataFrame) -> DataFrame:
    """Declared rules to one prioritised rule per prefix.

    A spec with ``lo`` and ``hi`` NULL is a literal prefix (its stem); one with
    both set gives ``stem || o || '.'`` for every octet o from lo to hi. Specs
    are taken in ``spec_no`` order and octets ascending; ``priority`` is the
    0-based position in that sequence. The rule table is a small declared
    list, so the numbering window runs in one task by design.
    """
    literal = F.col("lo").isNull() | F.col("hi").isNull()
    octets = (F.when(literal, F.array(F.lit(None).cast("int")))
              .when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))
              .otherwise(F.array().cast("array<int>")))
    exploded = rule_specs.select("spec_no", "category", "stem", F.explode(octets).alias("octet"))
    prefix = F.when(F.col("octet").isNull(), F.col("stem")).otherwise(
        F.concat(F.col("stem"), F.col("octet").cast("string"), F.lit(".")))
    order = Window.orderBy(F.col("spec_no").asc_nulls_last(), F.col("octet").asc_nulls_first())
    return exploded.select(
        (F.row_number().over(order) - 1).cast("int").alias("priority"),
        "category", prefix.alias("prefix"), "spec_no",
    )


def _fold(c: Column, ignore_case: bool) -> Column:
    return F.lower(c) if ignore_case else c


def _rule_lengths(rules: DataFrame) -> tuple[list[int], int]:
    """Distinct prefix lengths of a rule table and its row count (one small action)."""
    stats = rules.groupBy(F.length("prefix").alias("n")).count().collect()
    lengths = sorted(r["n"] for r in stats if r["n"] is not None and r["n"] >= 0)
    return lengths, sum(r["count"] for r in stats)


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_RULE_LIMIT else df


def _rule_lookup(rules: DataFrame, ignore_case: bool) -> tuple[DataFrame, list[int], int]:
    """One row per (prefix length, folded prefix) holding the best rule among equal
    prefixes, with the distinct lengths and the row count.

    The lookup is derived from the rule table once and checkpointed, so the
    one-join-per-length plan reads it from storage instead of re-deriving the
    rules for every length.
    """
    lookup = (rules.filter(F.col("prefix").isNotNull())
              .groupBy(F.length("prefix").alias("_len"), _fold(F.col("prefix"), ignore_case).alias("_key"))
              .agg(F.min(F.struct("priority", "category")).alias("_win"))
              .checkpoint(eager=True))
    stats = lookup.groupBy("_len").count().collect()
    lengths = sorted(r["_len"] for r in stats if r["_len"] is not None and r["_len"] >= 0)
    return lookup, lengths, sum(r["count"] for r in stats)


def attach_rules(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Every edit with the winning rule's ``rule_priority``, ``rule_category`` and
    ``rule_school``; all three NULL when no rule matches (or ``user`` is NULL)."""
    lookup, lengths, n_rules = _rule_lookup(rules, ignore_case)
    cur = edits
    wins = []
    for n in lengths:
        side = lookup.filter(F.col("_len") == n).select(F.col("_key").alias(f"_k{n}"), F.col("_win").alias(f"_w{n}"))
        cur = cur.join(_maybe_broadcast(side, n_rules),
                       _fold(F.substring(F.col("user"), 1, n), ignore_case) == F.col(f"_k{n}"), "left")
        wins.append(F.col(f"_w{n}"))
    if not wins:
        win = F.lit(None).cast("struct<priority:int,category:string>")
    elif len(wins) == 1:
        win = wins[0]
    else:
        win = F.least(*wins)
    out = cur.withColumn("_win", win)
    return out.select(
        *[out[c] for c in edits.columns],
        F.col("_win.priority").alias("rule_priority"),
        F.col("_win.category").alias("rule_category"),
        school_of(F.col("_win.category")).alias("rule_school"),
    )


def attribute_edits(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Edits with a matching rule: ``revid, user, priority, category, school`` of the winner."""
    att = attach_rules(edits.select("revid", "user"), rules, ignore_case)
    return att.filter(F.col("rule_priority").isNotNull()).select(
        "revid", "user", F.col("rule_priority").alias("priority"),
        F.col("rule_category").alias("category"), F.col("rule_school").alias("school"))


def attributed_by_rules(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """The edits that match a rule, with ``category`` and ``school`` replaced by the rule's."""
    att = attach_rules(edits, rules, ignore_case).filter(F.col("rule_priority").isNotNull())
    return att.withColumn("category", F.col("rule_category")).withColumn("school", F.col("rule_school")) \
        .drop("rule_priority", "rule_category", "rule_school")


def unmatched_addresses(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Distinct non-NULL users that no rule matches, with their number of edits."""
    att = attach_rules(edits.select("user"), rules, ignore_case)
    return (att.filter(F.col("user").isNotNull() & F.col("rule_priority").isNull())
            .groupBy("user").agg(F.count(F.lit(1)).alias("edits")))


def attribution_mismatches(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Edits whose stored category differs from the rules' category (NULL compared as a value)."""
    att = attach_rules(edits.select("revid", "user", "category"), rules, ignore_case)
    return att.filter(~F.col("category").eqNullSafe(F.col("rule_category"))).select(
        "revid", "user", F.col("category").alias("stored_category"),
        F.col("rule_category").alias("derived_category"))


def rule_coverage(edits: DataFrame, rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Per rule: ``matched`` edits whose user starts with its prefix, and ``won`` edits it wins.

    Matches are counted from the edits' candidate prefixes (one per distinct
    rule length), semi-joined to the rule keys and pre-aggregated, so a hot
    address costs one partial count per task. The rule table is checkpointed
    first, as the lengths, the keys and the attribution all read it.
    """
    rules = rules.checkpoint(eager=True)
    lengths, n_rules = _rule_lengths(rules)
    keyed = rules.select("priority", "category", "prefix",
                         F.length("prefix").alias("_len"), _fold(F.col("prefix"), ignore_case).alias("_key"))
    users = edits.select("user").filter(F.col("user").isNotNull())
    if lengths:
        cands = users.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("_len"), _fold(F.substring("user", 1, n), ignore_case).alias("_key"))
            for n in lengths])).alias("c")).select("c._len", "c._key")
        keys = _maybe_broadcast(keyed.select("_len", "_key").distinct(), n_rules)
        matched = (cands.join(keys, ["_len", "_key"], "left_semi")
                   .groupBy("_len", "_key").agg(F.count(F.lit(1)).alias("matched")))
    else:
        matched = keyed.select("_len", "_key", F.lit(0).cast("bigint").alias("matched")).limit(0)
    won = (attach_rules(edits.select("user"), rules, ignore_case)
           .filter(F.col("rule_priority").isNotNull())
           .groupBy(F.col("rule_priority").alias("priority")).agg(F.count(F.lit(1)).alias("won")))
    out = keyed.join(matched, ["_len", "_key"], "left").join(won, "priority", "left")
    return out.select("priority", "category", "prefix",
                      F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                      F.coalesce("won", F.lit(0)).cast("bigint").alias("won"))


def shadowed_rules(rules: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Rules that can never win: an earlier rule's prefix starts theirs.

    Each rule's own leading substrings are exploded and equi-joined to the
    rule prefixes, so only real prefix relations are produced (no all-pairs
    comparison). ``shadowed_by`` is the lowest such priority.
    """
    heads = rules.select(
        "priority", "prefix", "category",
        F.explode(F.transform(F.sequence(F.lit(0), F.length("prefix")),
                              lambda i: _fold(F.col("prefix").substr(F.lit(1), i), ignore_case))).alias("_head"))
    earlier = rules.select(F.col("priority").alias("_sp"), F.col("category").alias("_sc"),
                           _fold(F.col("prefix"), ignore_case).alias("_head"))
    pairs = heads.join(earlier, "_head").filter(F.col("_sp") < F.col("priority"))
    best = pairs.groupBy("priority", "prefix", "category").agg(F.min(F.struct("_sp", "_sc")).alias("_s"))
    return best.select("priority", "prefix", "category",
                       F.col("_s._sp").alias("shadowed_by"), F.col("_s._sc").alias("shadowing_category"))


def category_schools(edits: DataFrame, rule_specs: DataFrame) -> DataFrame:
    """Every category label in use, with its organisation code and whether a rule declares it."""
    used = edits.select("category", F.lit(False).alias("in_rules"))
    declared = rule_specs.select("category", F.lit(True).alias("in_rules"))
    both = used.unionByName(declared).filter(F.col("category").isNotNull())
    return (both.groupBy("category").agg(F.max("in_rules").alias("in_rules"))
            .select("category", school_of("category").alias("school"), "in_rules"))
