"""Text normalization for matching titles and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))
