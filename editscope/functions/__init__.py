"""Column functions shared by the operators. Each returns a Spark ``Column``
built from built-in expressions, so it stays inside whole-stage code generation."""

from editscope.functions.columns import (
    articles_from_json,
    articles_to_json,
    diff_url,
    flag,
    is_json,
    is_json_array,
    leading_float,
    ntz,
    or_zero,
    parse_utc,
    school_of,
    tags_json,
    year_end,
    year_start,
)

__all__ = [
    "articles_from_json", "articles_to_json", "diff_url", "flag", "is_json", "is_json_array", "leading_float", "ntz", "or_zero",
    "parse_utc", "school_of", "tags_json", "year_end", "year_start",
]
