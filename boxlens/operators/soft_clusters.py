"""Accelerated fitting of soft clusterings that share each pass over the counts.

The model and its update are those of :mod:`boxlens.operators.fitting`. Here a device is one
row with its observed values and its weights in every clustering, so a pass updates devices
where they lie and shuffles only sums per value. Value weights are held by the driver and
sent to the tasks. A larger vocabulary (:data:`MOST_WEIGHTS`) is fitted by joins instead.

Plain updates creep towards the optimum. After every two of them the fit therefore leaps
ahead along the path they took (squared extrapolation, SQUAREM; each device and value by its
own length) and takes the next update from there; if the likelihood fell, it goes back to
where it leapt from. Each pass writes the
devices, the sums and the driver's state as one table in the shared work folder. The next
pass reads it, and so does a fit that resumes after a stop. Device weights of a finished
clustering stay in the table of its last update and are not carried through later passes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlens.operators.fitting import FitResult, fit, latest_round, round_folder, value_likelihoods, value_totals
from boxlens.session import run_folder

#: Value weights, over all clusterings and clusters, that the driver and every task can hold.
MOST_WEIGHTS = 5_000_000
#: Observed counts that are worth a task of their own.
TASK_COUNTS = 100_000
#: What a pass does with one clustering. FIRST and SECOND are plain updates, LEAP updates from
#: an extrapolated point, BACK from the point before a leap that failed; DONE changes nothing.
FIRST, SECOND, LEAP, BACK, DONE = range(5)
#: The longest leap grows by this factor until one fails, so early leaps stay near the plain path.
LONGER = 4.0
#: A leap leaves a weight at least this share of its value, so none gets stuck at zero.
LEAST_SHARE = 0.01


def _start(past: np.ndarray, phase: int, leap: float) -> np.ndarray:
    """Where an update begins, from the last three points ``past`` (clusters on the last axis)."""
    if phase == BACK:
        return past[0]
    if phase != LEAP:
        return past[2]
    moved, bent = past[1] - past[0], past[2] - 2 * past[1] + past[0]
    length, bend = (np.sqrt((x**2).sum(axis=-1, keepdims=True)) for x in (moved, bent))
    own = np.clip(length / np.maximum(bend, 1e-300), 1, leap)
    ahead = np.maximum(past[0] + 2 * own * moved + own**2 * bent, LEAST_SHARE * past[2])
    total = ahead.sum(axis=-1, keepdims=True)
    return np.divide(ahead, total, out=past[2].copy(), where=total > 0)


def _kept(past: np.ndarray, phase: int, start: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The three points to remember after an update from ``start`` to ``new``."""
    if phase == SECOND:
        return np.stack([past[0], past[1], new])
    return np.stack([past[2], start, new] if phase == LEAP else [start, new, new])


@dataclass
class Clustering:
    """The driver's part of one clustering: value weights and how its fit goes on."""

    past: np.ndarray  # (3, values, clusters)
    phase: int = FIRST
    leap: float = 1.0
    longest: float = 1.0
    likelihood: float = -math.inf  # at the start of the last update that counted
    iterations: int = 0
    change: float = math.inf
    carried: bool = True  # whether the device rows that the next pass reads hold its weights
    folder: str = ""  # name of the pass that made its last update
    begin: int = 0  # place of its weights among those of a point in that pass

    @property
    def k(self) -> int:
        return self.past.shape[2]

    def shares(self, n: np.ndarray, attributes: np.ndarray) -> np.ndarray:
        """For the update's start: each value's weight over its cluster's total in the attribute."""
        start = _start(self.past, self.phase, self.leap)
        mass = np.zeros((attributes.max(initial=0) + 1, self.k))
        np.add.at(mass, attributes, start * n[:, None])
        own = mass[attributes]
        return np.divide(start, own, out=np.zeros_like(start), where=own > 0)

    def advance(self, sums: np.ndarray, stats: np.ndarray, tolerance: float, accelerate: bool) -> None:
        """Take in a pass: ``sums`` of spread counts per value, and the devices' likelihood and change."""
        start, total = _start(self.past, self.phase, self.leap), sums.sum(axis=1, keepdims=True)
        new = np.divide(sums, total, out=start.copy(), where=total > 0)
        self.past = _kept(self.past, self.phase, start, new)
        likelihood, self.change = stats
        self.change = max(self.change, float(np.abs(new - start).max(initial=0)))
        self.iterations += 1
        failed = self.phase == LEAP and likelihood < self.likelihood
        if not failed:
            self.likelihood = likelihood
        if self.change <= tolerance and not failed:
            self.phase = DONE
        elif not accelerate:
            self.phase = FIRST
        elif self.phase == SECOND:
            self.phase, self.leap = LEAP, self.longest
            self.longest *= LONGER
        elif self.phase == LEAP:
            self.phase = BACK if failed else FIRST
            if failed:
                self.longest = max(1.0, self.leap / LONGER)
        else:
            self.phase = SECOND


@dataclass
class State:
    """All that a pass needs besides the devices."""

    values: pd.DataFrame  # attribute, value, n
    clusterings: list[Clustering]
    attributes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.attributes = pd.factorize(self.values["attribute"])[0]

    @property
    def width(self) -> int:
        return sum(c.k for c in self.clusterings)

    def wrote(self, folder: str) -> None:
        """Note what the device rows in ``folder`` hold: the clusterings that its pass updated."""
        at = 0
        for c in self.clusterings:
            c.carried = c.phase != DONE
            if c.carried:
                c.folder, c.begin = folder.rsplit("/", 1)[-1], at
                at += c.k


SCHEMA = "{entity} string, seen array<int>, n array<double>, past array<double>, value int, sums array<double>, state binary"


def _pass(devices: DataFrame, state: State, entity: str) -> DataFrame:
    """One update of every clustering: device rows, rows of sums per value, and one row with ``state``.

    A row of value -1 holds each clustering's likelihood and largest change.
    """
    held = devices.sparkSession.sparkContext.broadcast(pickle.dumps(state))
    columns = [entity, "seen", "n", "past"]
    kinds = [pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.float64())] * 2, pa.int32(), pa.list_(pa.float64()), pa.binary()]
    schema = pa.schema(list(zip([*columns, "value", "sums", "state"], kinds)))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: State = pickle.loads(held.value)
        n_values, parts = len(given.values), given.clusterings
        shares = [c.shares(given.values["n"].to_numpy(float), given.attributes) for c in parts]
        sums, stats = np.zeros((n_values, given.width)), np.zeros((len(parts), 2))
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            sizes = batch["seen"].value_lengths().to_numpy()
            seen, n, past = (batch[name].flatten().to_numpy() for name in ("seen", "n", "past"))
            first = np.cumsum(sizes) - sizes
            total = np.add.reduceat(n, first)
            past = past.reshape(rows, 3, -1).transpose(1, 0, 2)
            at, place, out = 0, 0, []
            for c, share, told in zip(parts, shares, stats):
                own, places = slice(at, at + c.k), range(place, place + c.k)
                at, place = at + c.k * c.carried, place + c.k
                if c.phase == DONE:
                    continue
                start = _start(past[..., own], c.phase, c.leap)
                spread = np.repeat(start, sizes, axis=0)
                spread *= share.take(seen, axis=0)
                whole = spread.sum(axis=1)
                known = whole > 0
                spread /= np.where(known, whole, 1)[:, None]
                if not known.all():
                    spread[~known] = np.repeat(start, sizes, axis=0)[~known]
                spread *= n[:, None]
                new = np.add.reduceat(spread, first) / total[:, None]
                out.append(_kept(past[..., own], c.phase, start, new))
                for cluster, its_place in enumerate(places):
                    sums[:, its_place] += np.bincount(seen, spread[:, cluster], minlength=n_values)
                told[0] += n[known] @ np.log(whole[known])
                told[1] = max(told[1], np.abs(new - start).max())
            points = np.concatenate(out, axis=2).transpose(1, 0, 2).reshape(rows, -1)
            ends = np.arange(rows + 1, dtype=np.int32) * points.shape[1]
            weights = pa.ListArray.from_arrays(ends, points.ravel())
            empty = [pa.nulls(rows, kind) for kind in kinds[len(columns) :]]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in columns[:3]), weights, *empty], schema=schema)
        some = np.flatnonzero(sums.any(axis=1))
        told_rows = [{"value": value, "sums": sums[value]} for value in some.tolist()] + [{"value": -1, "sums": stats.ravel()}]
        if TaskContext.get().partitionId() == 0:
            told_rows.append({"value": -2, "state": held.value})
        yield pa.RecordBatch.from_pylist(told_rows, schema=schema)

    return devices.select(*columns).mapInArrow(update, SCHEMA.format(entity=entity))


def _advance(rows: DataFrame, state: State, tolerance: float, accelerate: bool) -> None:
    """Add up the sums among the ``rows`` of a pass and let every clustering go on."""
    width = max(state.width, 2 * len(state.clusterings))
    columns = [f(F.get("sums", F.lit(i))) for f in (F.sum, F.max) for i in range(width)]
    found = rows.where("value >= -1").groupBy("value").agg(*(column.alias(f"s{i}") for i, column in enumerate(columns))).toPandas()
    table = found.drop(columns="value").to_numpy(float)
    value = found["value"].to_numpy(int)
    sums = np.zeros((len(state.values), state.width))
    sums[value[value >= 0]] = table[value >= 0, : state.width]
    told = table[value == -1].reshape(-1, 2, width)
    added, largest = (told[0] if len(told) else np.zeros((2, width)))[:, : 2 * len(state.clusterings)].reshape(2, -1, 2)
    at = 0
    for c, one, most in zip(state.clusterings, added, largest):
        if c.phase != DONE:
            c.advance(sums[:, at : at + c.k], np.array([one[0], most[1]]), tolerance, accelerate)
        at += c.k


def _first_state(values: pd.DataFrame, value_weights: Sequence[DataFrame], ks: Sequence[int]) -> State:
    """Number the values (attribute, value, n) and gather their starting weights."""
    values = values.sort_values(["attribute", "value"], ignore_index=True)
    place = {key: at for at, key in enumerate(zip(values["attribute"], values["value"]))}
    clusterings = []
    for k, weights in zip(ks, value_weights):
        start = np.full((len(values), k), 1 / k)
        for attribute, value, ja in weights.select("attribute", "value", "ja").collect():
            if (attribute, value) in place:
                start[place[attribute, value]] = ja
        clusterings.append(Clustering(np.stack([start] * 3)))
    return State(values, clusterings)


def _first_devices(counts: DataFrame, state: State, device_weights: Sequence[DataFrame], entity: str) -> DataFrame:
    """One row for each device with its values by number and its starting weights, three times."""
    spark = counts.sparkSession
    keys = state.values[["attribute", "value"]].reset_index(names="id")
    numbers = spark.createDataFrame(keys.astype({"id": int}).to_records(index=False).tolist(), "id int, _a string, _v string")
    known = counts.join(numbers, (F.col("attribute") == F.col("_a")) & F.col("value").eqNullSafe(F.col("_v")))
    seen = F.sort_array(F.collect_list(F.struct("id", F.col("n").cast("double").alias("n"))))
    devices = known.groupBy(entity).agg(seen.alias("seen"))
    for at, weights in enumerate(device_weights):
        devices = devices.join(weights.select(entity, F.col("qa").alias(f"q{at}")), entity)
    start = F.concat(*(f"q{at}" for at in range(len(device_weights))))
    return devices.select(
        entity, F.col("seen.id").alias("seen"), F.col("seen.n").alias("n"), F.concat(start, start, start).alias("past")
    ).coalesce(counts.count() // TASK_COUNTS + 1)


def fit_together(
    counts: DataFrame,
    device_weights: Sequence[DataFrame],
    value_weights: Sequence[DataFrame],
    ks: Sequence[int],
    entity: str = "mac",
    max_iterations: int = 500,
    tolerance: float = 1e-4,
    accelerate: bool = True,
    rounds_dir: str | None = None,
) -> list[FitResult]:
    """Fit one clustering for each number of clusters in ``ks`` over the same ``counts``.

    ``device_weights`` (entity, qa) and ``value_weights`` (attribute, value, ja) hold the
    starting weights as arrays; devices without them are left out. A clustering is done once
    an update moves none of its weights by more than ``tolerance``, and takes part in no later
    pass. Without ``accelerate`` all updates are plain. Every pass writes
    ``rounds_dir/round=<i>``, with the newest weights last in ``past``; if that folder already holds passes of a stopped fit, the fit goes
    on from the newest, and the starting weights are not used. Returns results in the order of ``ks``.
    """
    spark = counts.sparkSession
    rounds_dir = rounds_dir or run_folder(spark, "soft-clusters")
    done, folder = latest_round(spark, rounds_dir)
    stored = spark.read.schema(SCHEMA.format(entity=entity))
    if folder:
        rows = stored.parquet(folder)
        state = pickle.loads(bytes(rows.where("value = -2").select("state").first()[0]))
        state.wrote(folder)
        _advance(rows, state, tolerance, accelerate)
        devices = rows.where("value is null")
    else:
        most = MOST_WEIGHTS // sum(ks)
        values = value_totals(counts).limit(most + 1).toPandas()
        if len(values) > most:
            how = {"entity": entity, "max_iterations": max_iterations, "tolerance": tolerance}
            starts = zip(device_weights, value_weights, ks)
            return [fit(counts, q, j, k, rounds_dir=f"{rounds_dir}/clusters={k}", **how) for q, j, k in starts]
        state = _first_state(values, value_weights, ks)
        devices = _first_devices(counts, state, device_weights, entity)
    while done < max_iterations and any(c.phase != DONE for c in state.clusterings):
        done += 1
        folder = round_folder(rounds_dir, done)
        _pass(devices, state, entity).write.mode("errorifexists").parquet(folder)
        rows = stored.parquet(folder)
        state.wrote(folder)
        _advance(rows, state, tolerance, accelerate)
        devices = rows.where("value is null")
    results = []
    for c in state.clusterings:
        # A leap that failed last is not the result: the point before it is.
        point = 0 if c.phase == BACK else 2
        own = stored.parquet(f"{rounds_dir.rstrip('/')}/{c.folder}").where("value is null") if c.folder else devices
        begin = F.lit(point) * (F.size("past") / 3).cast("int") + c.begin + 1
        rows = [(*key, ja) for key, ja in zip(zip(state.values["attribute"], state.values["value"]), c.past[point].tolist())]
        results.append(
            FitResult(
                q=own.select(entity, F.slice("past", begin, c.k).alias("qa")),
                j=spark.createDataFrame(rows, "attribute string, value string, ja array<double>"),
                iterations=c.iterations,
                converged=c.phase == DONE,
                last_change=c.change,
            )
        )
    return results


#: Share of a value's overall frequency in its predicted probability, so that none is zero.
BACKGROUND = 0.1


def predictive_scores(fits: dict[int, FitResult], counts: DataFrame, rows: int, later: DataFrame, entity: str = "mac") -> DataFrame:
    """How well fits with different numbers of clusters predict ``later`` counts.

    ``counts`` are the fitted counts, made from ``rows`` reports. Later values that those lack,
    and values of devices that they lack, are not tested. Returns a row for each fit: clusters,
    tested (later values, each as often as it came), score (their mean log-probability, NULL
    without any) and best (true for the highest score; ties to fewer clusters).
    """
    spark, totals = counts.sparkSession, value_totals(counts)
    devices = values = None
    for k, result in fits.items():
        number = F.lit(k).alias("clusters")
        q = result.q.select(number, entity, "qa")
        j = value_likelihoods(result.j, totals, k).select(number, F.col("attribute").alias("_a"), F.col("value").alias("_v"), "la")
        devices, values = (q, j) if devices is None else (devices.union(q), values.union(j))
    known = totals.select(F.col("attribute").alias("_a"), F.col("value").alias("_v"), F.col("n").alias("overall"))
    same = (F.col("attribute") == F.col("_a")) & F.col("value").eqNullSafe(F.col("_v"))
    told = later.join(known, same).drop("_a", "_v").join(devices, entity)
    told = told.join(values, same & (told["clusters"] == values["clusters"])).drop(values["clusters"])
    match = F.aggregate(F.zip_with("qa", "la", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    chance = F.col("overall") * ((1 - BACKGROUND) * match + F.lit(BACKGROUND / max(1, rows)))
    scores = told.groupBy("clusters").agg(F.sum("n").alias("tested"), (F.sum(F.col("n") * F.log(chance)) / F.sum("n")).alias("score"))
    every = spark.createDataFrame([(k,) for k in fits], "clusters int").join(scores, "clusters", "left")
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("score"), "clusters"))
    best = (place == 1) & F.col("score").isNotNull()
    return every.select("clusters", F.coalesce("tested", F.lit(0)).alias("tested"), "score", best.alias("best"))
