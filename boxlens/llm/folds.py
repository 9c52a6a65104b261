"""Folds of labelled rows, fixed by their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(name: str, folds: int, fold: int) -> Column:
    """Whether the row is kept from training: the CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % folds == fold, F.lit(False))
