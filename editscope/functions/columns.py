"""Scalar column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.schemas import ARTICLE_LIST_SCHEMA

# The source's timestamp form: YYYY-MM-DDTHH:MM:SSZ, always UTC.
UTC_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)Z\z"
# (1-based start, length) of year, month, day, hour, minute and second in that form.
_UTC_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]

# White space skipped before a number: ASCII blanks plus the Unicode space
# separators, no-break space and byte-order mark.
_LEADING_BLANKS = r"[\s\u00A0\uFEFF\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]*"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
LEADING_NUMBER_PATTERN = "^" + _LEADING_BLANKS + "(" + _DECIMAL + ")"


REPEATED_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
PARSED_BYTES = 16 << 20  # JSON texts up to this size can always be parsed


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """Source timestamp text to TIMESTAMP_NTZ holding UTC.

    Anything not exactly ``YYYY-MM-DDTHH:MM:SSZ`` of a real instant (empty
    text, ``0000-00-00T00:00:00Z``, 30 February, second 60, trailing blanks or line breaks) is NULL.
    The result does not depend on the session time zone.
    """
    t = _col(text)
    # Once the pattern has matched, every field sits at a fixed position.
    part = [F.substring(t, pos, n).cast("int") for pos, n in _UTC_FIELDS]
    return F.when(t.rlike(UTC_TEXT_PATTERN), F.try_make_timestamp_ntz(*part))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def year_start(year) -> Column:
    """1 January 00:00:00 of a year."""
    return F.make_timestamp_ntz(_col(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def year_end(year) -> Column:
    """31 December 23:59:59 of a year."""
    return F.make_timestamp_ntz(_col(year), F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59))


def flag(c) -> Column:
    """A JSON boolean as the stored 0/1 flag: true is 1, false or absent 0."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def tags_json(c) -> Column:
    """A tag array as compact JSON text (``[]`` when empty); NULL stays NULL."""
    return F.to_json(_col(c))


def school_of(category) -> Column:
    """The organisation code: category text before the first underscore, or all of it."""
    return F.substring_index(_col(category), "_", 1)


def or_zero(c) -> Column:
    """A missing total becomes 0."""
    return F.coalesce(_col(c), F.lit(0))


def leading_float(c) -> Column:
    """The leading decimal number of a text field, as a double.

    Leading blanks are skipped and the longest numeric prefix is read, so
    ``'1.5abc'`` is 1.5. No number, NULL input, or a non-finite value gives NULL.
    """
    t = _col(c)
    num = F.regexp_extract(t, LEADING_NUMBER_PATTERN, 1)
    value = F.when(num != "", num.try_cast("double"))
    return F.when(~value.isin(float("inf"), float("-inf")), value)


def is_json(c) -> Column:
    """True when the text is exactly one valid JSON value, false otherwise (NULL is not JSON).

    The text is judged as the first of two array members, so anything after the
    first value makes it invalid. Objects may repeat a key, which needs
    ``REPEATED_KEYS_SETTING`` in the session (see ``allow_repeated_keys``). A
    well-formed value beyond the engine's size limit raises an error rather than
    passing for invalid.
    """
    pair = F.concat(F.lit("["), _col(c), F.lit(",0]"))
    single = F.coalesce(F.json_array_length(pair) == 2, F.lit(False))
    too_long = F.octet_length(_col(c)) > PARSED_BYTES
    return (F.when(~single, F.lit(False)).when(F.try_parse_json(pair).isNotNull(), F.lit(True))
            .when(too_long, F.raise_error(F.lit("JSON text is too long to be parsed")).cast("boolean")).otherwise(F.lit(False)))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` accept JSON objects that repeat a key; returns ``df``."""
    df.sparkSession.conf.set(REPEATED_KEYS_SETTING, "true")
    return df


def is_json_array(c) -> Column:
    """True when the text is valid JSON whose outermost value is an array."""
    t = _col(c)
    return is_json(t) & F.coalesce(F.json_array_length(t).isNotNull(), F.lit(False))


def diff_url(revid, pageid, base: str) -> Column:
    """``<base>?id=<pageid>&diff=<revid>``; NULL when either id is NULL."""
    return F.concat(F.lit(base), F.lit("?id="), _col(pageid).cast("string"),
                    F.lit("&diff="), _col(revid).cast("string"))


def articles_to_json(c) -> Column:
    """An array of ``{title, total_volume, unique_editors}`` structs as JSON text.

    NULL members are written as JSON null, so every object has all three keys.
    """
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def articles_from_json(c) -> Column:
    """Article-list JSON text back to an array of structs; NULL text reads as an empty list."""
    return F.from_json(F.coalesce(_col(c), F.lit("[]")), ARTICLE_LIST_SCHEMA)
