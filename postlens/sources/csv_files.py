"""Uploaded CSV files: parse each stored file into post records.

Each ``csv_uploads`` row holds one whole file. Two patterns cut it up: one finds
the records of a file, one the fields of a record. Both match possessively, so
they never go back over what they have read, and fields may have any length.
Only the known post columns are unquoted, as strings, so 19-digit ids keep every
digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ("id", "text", "author_id", "created_at", "lang")

# A field is an optional quoted part, which may hold commas, line breaks and doubled
# quotes, then plain text. A quote that is never closed runs to the end of the file.
FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+[^,\r\n]*+'
# Blank lines are not records.
RECORD = rf"(?=[^\r\n]){FIELD}(?:,{FIELD})*+"
QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)\z'
# The characters of Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _fields(record: Column) -> Column:
    """The fields of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))


def _value(field: Column) -> Column:
    """A field without its quotes and the white space around it."""
    quoted = F.concat(F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(field, QUOTED_FIELD, 2))
    return F.btrim(F.when(field.startswith('"'), quoted).otherwise(field), F.lit(WHITE_SPACE))


def _body(content: Column | str) -> Column:
    """A file's text without its byte-order mark."""
    return F.regexp_replace(content, "\\A\ufeff", "")


def header(content: Column | str) -> Column:
    """Column names of a CSV file, from its first record."""
    return F.transform(_fields(F.regexp_extract(_body(content), RECORD, 0)), _value)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Every data record of every uploaded file, with its shape check.

    Columns: upload_id, record_no (1-based among the file's data records),
    well_formed (field count equals the header's), field_count,
    header_fields, has_text (the header names a text column) and the known
    post columns (null when the file lacks them or the record is malformed,
    and for empty fields and NA).
    """
    files = uploads.select("upload_id", header("content").alias("header"),
                           F.regexp_extract_all(_body("content"), F.lit(RECORD), F.lit(0)).alias("records"))
    # Record 0 is the header.
    records = files.select("upload_id", "header", F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
    split = records.select("upload_id", F.col("record_no").cast("long").alias("record_no"), "header",
                           _fields(F.col("record")).alias("fields"))
    well_formed = F.size("fields") == F.size("header")

    def post_column(name: str) -> Column:
        value = _value(F.get("fields", F.array_position("header", name).cast("int") - 1))
        return F.when(well_formed & ~value.isin("", "NA"), value).alias(name)

    return split.select("upload_id", "record_no", well_formed.alias("well_formed"), F.size("fields").alias("field_count"),
                        F.size("header").alias("header_fields"), F.array_contains("header", "text").alias("has_text"),
                        *map(post_column, POST_COLUMNS))


def csv_scan(uploads: DataFrame) -> DataFrame:
    """Well-formed records as post rows: upload_id, record_no and the known post columns."""
    return parse_uploads(uploads).where(F.col("well_formed")).select("upload_id", "record_no", *POST_COLUMNS)
