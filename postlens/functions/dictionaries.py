"""Bounded collection of small dictionary tables.

Dictionaries (emoji names, opinion words, valence shifters) become literal
expressions or broadcast sides. Their size is checked before anything is
brought to the driver, so an unexpectedly large table fails loudly (or makes
the caller take its join-based path) instead of exhausting driver memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class DictionaryTooLarge(ValueError):
    """A dictionary table exceeded the bound for literal or broadcast use."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect at most ``max_rows`` rows, raising DictionaryTooLarge beyond that."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DictionaryTooLarge(f"{what} has more than {max_rows} rows")
    return rows


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when the table has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
