"""CSV export of post tables: a folder of part files with a header, read back losslessly.

Nulls are written as ``NA``; fields with commas, quotes, line breaks or
white space at their edges are kept: every field is quoted. The folder is
written by all tasks in parallel (no single-file coalesce) and read back with
multi-line records, all columns as strings.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import METRIC_FIELDS

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file with line breaks inside fields is read by one task, so files are kept small.
MAX_FILE_ROWS = 100_000

_MICROS_PER_DAY = 86_400_000_000


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds and a 'Z', whatever the session zone.

    Built from epoch microseconds, so local clock gaps (daylight-saving
    changes) of the session zone cannot shift it.
    """
    m = F.unix_micros(ts)
    tod = F.pmod(m, F.lit(_MICROS_PER_DAY))
    days = ((m - tod) / F.lit(_MICROS_PER_DAY)).cast("int")
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        (tod / F.lit(3_600_000_000)).cast("int"), F.pmod((tod / F.lit(60_000_000)).cast("int"), F.lit(60)),
        F.pmod((tod / F.lit(1_000_000)).cast("int"), F.lit(60)), F.pmod(tod, F.lit(1_000_000)))
    return F.when(m.isNotNull(), F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), clock, F.lit("Z")))


def export_columns(df: DataFrame) -> DataFrame:
    """Flatten engagement counts and render timestamps as ISO-8601 UTC with microseconds."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if name == "public_metrics" and isinstance(field.dataType, T.StructType):
            out += [F.col(f"public_metrics.{f}").alias(f"public_metrics_{f}") for f in METRIC_FIELDS]
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(iso_utc(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files (replacing the folder)."""
    export_columns(df).write.mode("overwrite").options(maxRecordsPerFile=MAX_FILE_ROWS, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back, every column a string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(multiLine="true", **CSV_OPTIONS).csv(path)


def exported_names(df: DataFrame) -> list[str]:
    """Column names as ``write_csv`` writes them."""
    return export_columns(df).columns


def dated_folder(parent: str, prefix: str, run_date: date | None = None) -> str:
    """``<parent>/<prefix>_YYYY-MM-DD`` for the run date (UTC today by default)."""
    d = run_date or datetime.now(timezone.utc).date()
    return f"{parent.rstrip('/')}/{prefix}_{d.isoformat()}"
