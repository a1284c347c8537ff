"""Readers for the stored tables.

Every reader takes a path; nothing here names a particular data folder. The
edit readers return the canonical edit form of ``EDIT_SCHEMA``: 19 columns
with ``timestamp`` parsed to TIMESTAMP_NTZ (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editscope.functions import parse_utc, school_of
from editscope.schemas import EDIT_COLUMNS, EDIT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def canonical_edits(raw: DataFrame) -> DataFrame:
    """Bring an edit table in either stored form to the canonical 19 columns.

    A text ``timestamp`` is parsed (unparsable text becomes NULL); the legacy
    17-column form gets a NULL ``sizediff`` and ``school`` derived from
    ``category``. Columns are checked by name first, because a missing
    ``user`` column would otherwise resolve to the ``user`` SQL function.
    """
    cols = set(raw.columns)
    required = set(EDIT_COLUMNS) - {"sizediff", "school"}
    missing = required - cols
    if missing:
        raise ValueError(f"edit table lacks columns: {sorted(missing)}")
    ts = raw.schema["timestamp"].dataType
    time_col = parse_utc("timestamp") if isinstance(ts, T.StringType) else F.col("timestamp").cast("timestamp_ntz")
    exprs = []
    for field in EDIT_SCHEMA.fields:
        name = field.name
        if name == "timestamp":
            exprs.append(time_col.alias(name))
        elif name == "sizediff" and name not in cols:
            exprs.append(F.lit(None).cast(field.dataType).alias(name))
        elif name == "school" and name not in cols:
            exprs.append(school_of("category").alias(name))
        else:
            exprs.append(F.col(name).cast(field.dataType).alias(name))
    return raw.select(*exprs)


def read_edits(spark: SparkSession, path: str, until: str | None = None) -> DataFrame:
    """The stored edit table in canonical form, from either stored layout.

    ``until`` ('YYYY-MM-DD HH:MM:SS', UTC) lets the scan skip later edits of a table with
    times in the source's text form, which sort as the times they name. Unreadable
    times may pass, and tables with parsed times are read whole.
    """
    raw = spark.read.parquet(path)
    if until is not None and isinstance(raw.schema["timestamp"].dataType, T.StringType):
        raw = raw.where(F.col("timestamp") <= until[:19].replace(" ", "T") + "Z")
    return canonical_edits(raw)


def read_legacy_edits(spark: SparkSession, path: str) -> DataFrame:
    """The older 17-column edit table in the current 19-column form."""
    return canonical_edits(spark.read.parquet(path))
