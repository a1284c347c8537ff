"""Fixed schemas of the edit table, the prefix rules and the landed response pages."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored edit table: one row per revision, keyed by revid.
EDIT_COLUMNS = [
    "revid", "parentid", "pageid", "ns", "title", "user", "userid", "timestamp",
    "comment", "parsedcomment", "size", "sizediff", "minor", "bot", "new", "top",
    "tags", "category", "school",
]

EDIT_SCHEMA = T.StructType([
    T.StructField("revid", T.LongType()),
    T.StructField("parentid", T.LongType()),
    T.StructField("pageid", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("comment", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sizediff", T.LongType()),
    T.StructField("minor", T.IntegerType()),
    T.StructField("bot", T.IntegerType()),
    T.StructField("new", T.IntegerType()),
    T.StructField("top", T.IntegerType()),
    T.StructField("tags", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("school", T.StringType()),
])

# One element of query.usercontribs in a response page. Flags are JSON
# booleans and tags a JSON array; a value of another JSON type reads as NULL.
CONTRIB_SCHEMA = T.StructType([
    T.StructField("revid", T.LongType()),
    T.StructField("parentid", T.LongType()),
    T.StructField("pageid", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sizediff", T.LongType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("new", T.BooleanType()),
    T.StructField("top", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("commenthidden", T.BooleanType()),
])

# The body of a response page. `continue` is read as the JSON text of the
# cursor object, which is what a restart needs to resend.
BODY_SCHEMA = T.StructType([
    T.StructField("continue", T.StringType()),
    T.StructField("error", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("info", T.StringType()),
    ])),
    T.StructField("query", T.StructType([
        T.StructField("usercontribs", T.ArrayType(CONTRIB_SCHEMA)),
    ])),
])

RESPONSE_PAGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

COORD_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

# An exported top-articles list: one object per ranked title.
ARTICLE_LIST_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("unique_editors", T.LongType()),
]))
