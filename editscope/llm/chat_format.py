"""Render logged conversations for training, keeping only the longest snapshots.

Chat logs often store a conversation again after every turn. Each conversation's
turns are numbered, and every turn gets a rolling hash of the turns up to it. A
conversation whose full hash appears inside a longer one is its prefix and goes;
of equal conversations, the smallest id stays. The rest are rendered.

Turns are sorted across the cluster and carried over partition borders by a small
table, so a conversation of any length is spread over tasks, and it is rendered
in parts of ``PART_TURNS`` turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import checkpoint_root

PART_TURNS = 512
TURN = ("<|", "|>\n", "\n")  # before the role, between role and text, after the text


def _rolled(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns (``n``, from 1) and hash every prefix (``prefix``)."""
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    piece = (turns.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumns({"piece": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint())
    inner = Window.partitionBy("piece", "conv_id").orderBy("row")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, value, before) -> DataFrame:
        """Each piece's total over the pieces before it; one row per conversation and piece."""
        pieces = rows.groupBy("piece", "conv_id").agg(value.alias("own"))
        return pieces.select("piece", "conv_id", F.coalesce(before("own").over(earlier), F.lit(0)).alias("before"))

    numbered = (piece.join(carried(piece, F.count(F.lit(1)), F.sum), ["piece", "conv_id"])
                .withColumn("n", F.col("before") + F.row_number().over(inner)).drop("before")
                .withColumn("mark", F.xxhash64("n", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))))
    return (numbered.join(carried(numbered, F.bit_xor("mark"), F.bit_xor), ["piece", "conv_id"])
            .withColumn("prefix", F.col("before").bitwiseXOR(F.bit_xor("mark").over(inner.rowsBetween(Window.unboundedPreceding, 0))))
            .select("conv_id", "n", "role", "text", "prefix"))


def render_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, part, n_turns, text) of every maximal conversation in ``turns`` (conv_id, turn, role, text).

    Turns run by number, those without one last, ties by role and text; repeated
    rows are one turn. A null role is rendered as ``unknown`` and a null text as
    empty. Rows without ``conv_id`` belong to no conversation and are left out. Parts
    count from 0 and hold ``part_turns`` turns each. Other columns are ignored.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    rolled = _rolled(rows).checkpoint()
    whole = rolled.groupBy("conv_id").agg(F.max(F.struct("n", "prefix")).alias("last")).select("conv_id", "last.*")
    inner = (rolled.join(whole.select("conv_id", F.col("n").alias("length")), "conv_id")
             .where("n < length").select("n", "prefix").distinct())
    longest = whole.groupBy("n", "prefix").agg(F.min("conv_id").alias("conv_id")).join(inner, ["n", "prefix"], "left_anti")
    before, between, after = map(F.lit, TURN)
    said = F.concat(before, F.coalesce("role", F.lit("unknown")), between, F.coalesce("text", F.lit("")), after)
    return (rolled.join(longest.select("conv_id"), "conv_id", "left_semi")
            .withColumn("part", F.floor((F.col("n") - 1) / part_turns).cast("int"))
            .groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("n", said.alias("said")))).alias("turns"))
            .select("conv_id", "part", F.size("turns").cast("bigint").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: t["said"]), "").alias("text")))
