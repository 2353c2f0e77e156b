"""Joining long rows by id with a short list of ids, without shuffling all rows.

A bitmap of hashed ids, of fixed size, goes to every task and passes the rows that may
be listed; only those are joined. However many ids there are, the bitmap stays 8 MB:
beyond that it passes more rows, and the join still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
# Columns that are there only while rows are looked up.
BUCKET, BITMAP, MARK = "__id_bucket", "__id_bitmap", "__id_maybe_listed"


def _place(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(BITS)) + 1


def _with_mark(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` and MARK: false only for ids that aren't in ``ids``."""
    place = _place(id_col)
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias(BUCKET)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias(BITMAP))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(BITMAP, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.withColumn(BUCKET, F.bitmap_bucket_number(place)).join(F.broadcast(maps), BUCKET, "left").withColumn(
        MARK, F.coalesce(found, F.lit(False))).drop(BUCKET, BITMAP)


def join_listed(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Inner join of ``rows`` with ``ids``, which may have more columns."""
    return _with_mark(rows, ids, id_col).where(MARK).drop(MARK).join(ids, id_col)


def drop_listed(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` whose id isn't in ``ids``; rows without an id stay."""
    marked = _with_mark(rows, ids, id_col)
    listed = marked.where(MARK).join(ids.select(id_col), id_col, "left_anti").select(*rows.columns)
    return marked.where(~F.col(MARK)).select(*rows.columns).unionAll(listed)
