"""Intermediate tables in the shared work folder, and groups read from sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.session import run_folder


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and joins see a plain scan whose large
    keys adaptive execution can split. ``options`` are those of Spark's Parquet writer.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_texts(documents: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``function`` over frames of ``doc_id`` and ``text``; it returns ``doc_id`` and ``schema``.

    The ids travel as text, since pandas would round large ones in a batch that also
    holds a null id.
    """
    texts = documents.select(*(F.col(name).cast("string").alias(name) for name in ("doc_id", "text")))
    return texts.mapInPandas(function, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast("long"))


def groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield the rows of each key from batches that are sorted by ``key``."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        cuts = [0, *(i + 1 for i in (values[1:] != values[:-1]).nonzero()[0].tolist()), len(values)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and held[-1][key].iloc[0] != values[begin]:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(frame.iloc[begin:end])
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
