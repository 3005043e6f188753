"""Vector columns: which rows take part in a search, and batches as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(vector.isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0))


def as_matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.array([np.asarray(v, dtype=np.float64) for v in column])
