"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """A column name becomes a Column; a Column is used as is."""
    return F.col(value) if isinstance(value, str) else value
