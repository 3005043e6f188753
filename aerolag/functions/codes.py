"""Normalisation of carrier and airport codes sent with stray blanks or lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(code: str | Column) -> Column:
    """Trim surrounding blanks and upper-case a code; null stays null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c))
