"""Token sequences in a reproducible random order, as fixed-stride binary shards.

A keyed Feistel network permutes the sequence numbers; numbers that leave the range are
permuted again until they fall into it. So every sequence has one global slot, known
from its number and the key alone. A shard holds the sequences of a run of slots, each
padded to the same length, so training reads it front to back and resumes at any slot
with one multiplication.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens.llm.files import Ranges, write_whole
from boxlens.llm.packing import WINDOW, assign_windows, token_pieces
from boxlens.llm.shingles import mix
from boxlens.llm.tables import groups, stored
from boxlens.session import run_folder

SHARD_SEQUENCES = 8192
ROUNDS = 6
#: The ids take most of the disk: once as stored pieces, once in the shuffle, once as shards.
LEVEL = 9
DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": str(LEVEL)}
#: Tasks that write shards, each a range of neighbouring ones; every shard has its own up to this number.
MAX_TASKS = 20_000
#: Ids are stored in two bytes; vocabularies of up to 65,536 tokens fit.
ID_TYPE = "<u2"


def _shuffle_once(numbers: np.ndarray, bits: int, key: int) -> np.ndarray:
    half, mask = np.uint64(bits // 2), np.uint64((1 << bits // 2) - 1)
    left, right = numbers >> half, numbers & mask
    for turn in range(ROUNDS):
        left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + turn], np.uint64))) & mask)
    return left << half | right


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``: a permutation of ``range(total)`` chosen by ``key``."""
    bits = max(2, (total - 1).bit_length())
    bits += bits % 2
    out = _shuffle_once(numbers.astype(np.uint64), bits, key)
    while (outside := out >= np.uint64(total)).any():
        out[outside] = _shuffle_once(out[outside], bits, key)
    return out.astype(np.int64)


def write_training_order(documents: DataFrame, ranks: str, folder: str, key: int = 1, window: int = WINDOW) -> DataFrame:
    """Pack documents into sequences and write them in keyed random order as shards in ``folder``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Shard ``n`` is the file
    ``shard-n.bin`` with slots from ``n * 8192``; a sequence takes ``2 * window`` bytes
    and is padded with id 0. Returns a row for each slot: ``slot``, ``shard``,
    ``sequence_id``, ``n_tokens`` and ``doc_ids`` (in order of their pieces). An empty
    table gives no shards and no rows. A retried task writes the same bytes again.
    """
    pieces = token_pieces(documents, ranks, window, keep_ids=True, id_type=ID_TYPE)
    pieces = pieces.drop("start", "ids_crc32", "doc_tokens")
    placed, total = assign_windows(stored(pieces, "order-pieces", **DENSE), window)
    shards = -(-total // SHARD_SEQUENCES)
    tasks = max(1, min(shards, MAX_TASKS))

    @F.pandas_udf("long")
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups(frames, "shard"):
            shard, slots = rows["shard"].iloc[0], rows["slot"].to_numpy() % SHARD_SEQUENCES
            ids, expand = np.zeros((slots.max() + 1, window), ID_TYPE), zstandard.ZstdDecompressor().decompress
            for slot, offset, length, piece in zip(slots, rows["offset"], rows["length"], rows["ids"]):
                ids[slot, offset : offset + length] = np.frombuffer(expand(piece), ID_TYPE)
            write_whole(folder, f"shard-{shard:06d}.bin", ids)
            yield (
                rows.groupby("slot", sort=True)
                .agg(sequence_id=("sequence_id", "first"), n_tokens=("length", "sum"), doc_ids=("doc_id", list))
                .reset_index()
                .assign(shard=shard)
            )

    @F.pandas_udf("binary")
    def compressed(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdCompressor(level=LEVEL, write_checksum=False).compress)

    rows = placed.select(
        F.col("doc_id").cast("string").alias("doc_id"), compressed("ids").alias("ids"), "length", "offset", "sequence_id"
    )
    rows = rows.withColumn("slot", slot_of("sequence_id"))
    rows = rows.withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES))
    ordered = rows.repartitionById(
        tasks, F.floor(F.col("shard") * tasks / max(1, shards)).cast("int")
    ).sortWithinPartitions("shard", "slot", "offset")
    written = ordered.mapInPandas(
        write, "slot long, shard long, sequence_id long, n_tokens long, doc_ids array<string>"
    )
    return stored(written.withColumn("doc_ids", F.col("doc_ids").cast("array<long>")), "order-slots")


def read_slots(slots: DataFrame, folder: str, first_slot: int = 0, window: int = WINDOW) -> DataFrame:
    """Read sequences from the shards, from ``first_slot`` on: the slot table with ``ids_crc32``.

    The checksum covers the sequence's ids, without padding, in two bytes each.
    """
    stride = 2 * window

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = Ranges(folder)
        for frame in frames:
            frame["ids_crc32"] = [
                zlib.crc32(shards.read(f"shard-{shard:06d}.bin", slot % SHARD_SEQUENCES * stride, 2 * n))
                for slot, shard, n in zip(frame["slot"], frame["shard"], frame["n_tokens"])
            ]
            yield frame
        shards.close()

    wanted = slots.where(F.col("slot") >= first_slot)
    return wanted.mapInPandas(read, f"{', '.join(' '.join(x) for x in wanted.dtypes)}, ids_crc32 long")


def training_order(spark: SparkSession, documents: DataFrame, ranks: str) -> DataFrame:
    """Write the shards into a new shared folder and read every sequence back."""
    folder = run_folder(spark, "training-order")
    return read_slots(write_training_order(documents, ranks, folder), folder)
