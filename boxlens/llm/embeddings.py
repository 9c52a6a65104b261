"""Vectors from an array column as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of every row; the vector is null where the row can't be compared.

    It can if it has a vec_id, every component is a finite number and some component is
    not zero. Arrays of floats stay such, as they take half the room; others become doubles.
    """
    held = embeddings.schema["embedding"].dataType.simpleString()
    vector = F.col("embedding").cast(held if held == "array<float>" else "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows of :func:`checked_vectors` that can be compared."""
    return checked_vectors(embeddings).where("vector is not null")


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows of a matrix; shorter ones end in zeros."""
    longest = max((len(x) for x in column), default=0)
    if all(len(x) == longest for x in column):
        return np.array(column.tolist(), float).reshape(len(column), longest)
    return np.array([np.pad(np.asarray(x, float), (0, longest - len(x))) for x in column])
