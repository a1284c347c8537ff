"""Tab-separated coordinate files, one row per physical line.

The input has ``file_name``, a 0-based ``line_no`` and the line ``text``. A
file reads as its whole text with surrounding white space removed, split into
lines; the first line is a header and every other line is one point, with
three numbers and a title separated by tabs and no quoting.

The whole-text trim only ever touches the first and last non-blank lines, so
it is computed from one small per-file aggregate (first and last non-blank
line number) joined back to the lines: no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions import leading_float
from editscope.functions.columns import LEADING_NUMBER_PATTERN, _LEADING_BLANKS
from editscope.session import broadcast_small

# White space removed around the whole text, line breaks included.
_BLANK_LINE = "^" + _LEADING_BLANKS + "$"
_TRAILING_BLANKS = _LEADING_BLANKS + "$"
# A number field with nothing but white space after its number.
_CLEAN_NUMBER = LEADING_NUMBER_PATTERN + _LEADING_BLANKS + "$"


def point_lines(coord_lines: DataFrame) -> DataFrame:
    """The point lines of every file: ``file_name, idx, line`` (header and padding removed).

    ``idx`` is the point's 0-based position after the header. The last point
    line loses its trailing white space, as the whole-text trim does.
    """
    lines = coord_lines.select("file_name", "line_no", "text")
    bounds = (lines.filter(~F.col("text").rlike(_BLANK_LINE))
              .groupBy("file_name")
              .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last")))
    joined = lines.join(broadcast_small(bounds), "file_name")
    body = joined.filter((F.col("line_no") > F.col("_first")) & (F.col("line_no") <= F.col("_last")))
    line = F.when(F.col("line_no") == F.col("_last"),
                  F.regexp_replace("text", _TRAILING_BLANKS, "")).otherwise(F.col("text"))
    return body.select("file_name", (F.col("line_no") - F.col("_first") - 1).alias("idx"), line.alias("line"))


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def load_points(coord_lines: DataFrame) -> DataFrame:
    """Parse coordinate files into ``file_name, idx, u1, u2, u3, title``.

    Each of u1..u3 is the leading number of its field (NULL when absent,
    unparsable or not finite); ``title`` is field 4 exactly as written,
    NULL when the line has fewer fields. Extra fields are ignored.
    """
    lines = point_lines(coord_lines).withColumn("_f", _fields(F.col("line")))
    return lines.select(
        "file_name", "idx",
        leading_float(F.get("_f", 0)).alias("u1"),
        leading_float(F.get("_f", 1)).alias("u2"),
        leading_float(F.get("_f", 2)).alias("u3"),
        F.get("_f", 3).alias("title"),
    )


def rejected_lines(coord_lines: DataFrame) -> DataFrame:
    """Point lines that do not parse cleanly: ``file_name, idx, problem, line``.

    Problems: 'short_line' (fewer than four fields), 'extra_fields' (more
    than four), 'bad_number' (a present number field that yields nothing or
    has other text after its number), 'empty_title' (field 4 is empty).
    """
    lines = point_lines(coord_lines).withColumn("_f", _fields(F.col("line")))
    n = F.size("_f")
    bad_number = F.lit(False)
    for i in range(3):
        field = F.get("_f", i)
        bad = field.isNotNull() & (leading_float(field).isNull() | ~field.rlike(_CLEAN_NUMBER))
        bad_number = bad_number | bad
    problems = F.array_compact(F.array(
        F.when(n < 4, F.lit("short_line")),
        F.when(n > 4, F.lit("extra_fields")),
        F.when(bad_number, F.lit("bad_number")),
        F.when(F.get("_f", 3) == "", F.lit("empty_title")),
    ))
    return lines.select("file_name", "idx", F.explode(problems).alias("problem"), "line")


def write_points(points: DataFrame, path: str) -> None:
    """Write ``u1, u2, u3, title`` as tab-separated text without quoting, one header per file."""
    (points.select("u1", "u2", "u3", "title").write.option("sep", "\t").option("header", True).option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path))
