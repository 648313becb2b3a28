"""Whitening of embeddings from exact integer statistics.

Vectors are rounded down to a grid of 1/64 and become integers. Their cross-products
are summed exactly: a block of rows is turned into bit planes, each plane's bits packed
across rows into 64-bit words, and the popcounts of two planes' common bits, weighted
by the planes' powers of two, add up to the product of two dimensions. The covariance is
centred as integers before its eigenvectors are taken, so no digits cancel.

Each distinct vector counts once in the fit, so copies of one page don't bend the axes.
Only sums per pair of dimensions reach the driver.

Odd input: rows with a null vector, or one that holds null, NaN or infinity, are dropped.
Vectors must have one length; where they don't, those of the commonest length among
distinct vectors (the longer on a tie) are used and the rest dropped. Directions without
any spread have no component, so equal vectors alone give no rows. Grid values stop at
2^44 either way, so that sums stay exact. Repeated rows and
null ids each keep their rows. An empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.sources.scratch import stored

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16
BLOCK = 1 << 15
LIMIT = 1 << 44

GRID_SCHEMA = "vec_id bigint, grid binary"
SUMS_SCHEMA = "length int, i int, j int, total decimal(38,0)"
SPREAD_SCHEMA = "i int, j int, total double"
RESULT_SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                 "explained double, identity_error double")


def _on_grid(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as 64-bit integers, packed into one value per row."""
    for batch in batches:
        vectors = batch["embedding"].cast(pa.list_(pa.float64()))
        offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py() if len(vectors) else np.zeros(1, np.int64)
        entries = vectors.flatten() if not vectors.null_count else vectors.fill_null([]).flatten()
        if vectors.null_count:
            offsets = np.append(0, np.cumsum(np.array(vectors.fill_null([]).value_lengths())))
        values = entries.to_numpy(zero_copy_only=False)
        bad = np.append(0, np.cumsum(~np.isfinite(values)))
        kept = np.flatnonzero((np.diff(offsets) > 0) & (bad[offsets[1:]] == bad[offsets[:-1]]))
        steps = np.floor(STEPS * np.where(np.isfinite(values), values, 0))
        raw = memoryview((np.clip(steps, -LIMIT, LIMIT).astype("<i8") + SHIFT).tobytes())
        grid = [bytes(raw[8 * a:8 * b]) for a, b in zip(offsets[kept].tolist(), offsets[kept + 1].tolist(), strict=True)]
        yield pa.record_batch([batch["vec_id"].take(pa.array(kept)), pa.array(grid, pa.binary())], names=["vec_id", "grid"])


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, grid): every usable vector on the integer grid, as little-endian 64-bit numbers."""
    return embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").mapInArrow(_on_grid, GRID_SCHEMA)


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of non-negative integers: (packed words per plane, dimension, bit)."""
    words, dimension, bits = [], [], []
    high = rows.max(axis=0)
    padded = np.zeros((-len(rows) % 64 + len(rows), rows.shape[1]), np.uint64)
    padded[:len(rows)] = rows
    for bit in range(int(high.max()).bit_length()):
        used = np.flatnonzero(high >> np.uint64(bit))
        plane = np.packbits((padded[:, used] >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0)
        words.append(np.ascontiguousarray(plane.T).view(np.uint64))
        dimension.append(used)
        bits.append(np.full(len(used), bit))
    if not words:
        return np.empty((0, len(padded) // 64), np.uint64), np.empty(0, int), np.empty(0, int)
    return np.concatenate(words), np.concatenate(dimension), np.concatenate(bits)


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of a block of integer vectors and of their products, as Python integers."""
    low = rows.min(axis=0)
    planes, dimension, bits = bit_planes((rows - low).astype(np.uint64))
    size = rows.shape[1]
    shifted = np.zeros((size, size), object)
    sums = np.zeros(size, object)
    for p in range(len(planes)):
        common = np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)
        weighted = np.array([c << b for c, b in zip(common.tolist(), (bits[p:] + bits[p]).tolist(), strict=True)], object)
        sums[dimension[p]] += int(common[0]) << int(bits[p])
        np.add.at(shifted, (dimension[p], dimension[p:]), weighted)
        np.add.at(shifted, (dimension[p + 1:], dimension[p]), weighted[1:])
    low = low.astype(object)
    products = shifted + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)
    return sums + len(rows) * low, products


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """A task's vectors in blocks of rows with one length."""
    waiting: dict[int, list[bytes]] = {}
    for batch in batches:
        for grid in batch["grid"].to_pylist():
            rows = waiting.setdefault(len(grid), [])
            rows.append(grid)
            if len(rows) == BLOCK:
                yield np.frombuffer(b"".join(waiting.pop(len(grid))), "<i8").reshape(BLOCK, -1)
    for rows in waiting.values():
        yield np.frombuffer(b"".join(rows), "<i8").reshape(len(rows), -1)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (i = j = -1), sums (j = -1) and products of a task's vectors."""
    totals: dict[int, np.ndarray] = {}
    for rows in _blocks(batches):
        sums, products = cross_products(rows)
        size = len(sums)
        table = np.zeros((size + 1, size + 1), object)
        table[0, 0], table[1:, 0], table[1:, 1:] = len(rows), sums, products
        totals[size] = totals.get(size, 0) + table
    for size, table in totals.items():
        i, j = np.tril_indices(size + 1)
        yield pa.record_batch([pa.array(np.full(len(i), size, np.int32)), pa.array((i - 1).astype(np.int32)),
                               pa.array((j - 1).astype(np.int32)),
                               pa.array([Decimal(t) for t in table[i, j]], pa.decimal128(38, 0))],
                              names=["length", "i", "j", "total"])


@dataclass(frozen=True)
class Whitener:
    """Axes fitted to distinct vectors."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Centred vectors along each axis, in units of its standard deviation."""
        return (self.n * rows - self.sums) / self.n @ self.axes / np.sqrt(self.values)


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit up to ``components`` axes to a table of distinct grid vectors; None without spread."""
    found = vectors.mapInArrow(_sums, SUMS_SCHEMA).groupBy("length", "i", "j").agg(F.sum("total").alias("total"))
    totals: dict[int, dict[tuple[int, int], int]] = {}
    for row in found.collect():
        totals.setdefault(row.length, {})[row.i, row.j] = int(row.total)
    if not totals:
        return None
    size = max(totals, key=lambda length: (totals[length][-1, -1], length))
    total = totals[size]
    n, sums = total[-1, -1], [total[i, -1] for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i + 1):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / n**2
    values, axes = np.linalg.eigh(covariance)
    spread = values > values[-1] * size * np.finfo(float).eps
    order = np.flatnonzero(spread & (values > 0))[::-1][:components]
    if not len(order):
        return None
    return Whitener(n, np.array(sums, np.int64), axes[:, order], values[order], values[order] / np.trace(covariance))


def _spread(model: Whitener) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums (j = -1) and products of whitened vectors."""

    def run(batches):
        total = np.zeros((len(model.values), len(model.values) + 1))
        for rows in _blocks(batches):
            if rows.shape[1] == len(model.sums):
                flat = model.whitened(rows)
                total += np.column_stack([flat.sum(axis=0), flat.T @ flat])
        i, j = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.record_batch([i, j - 1, total.ravel()], names=["i", "j", "total"])
    return run


def identity_error(vectors: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, at most."""
    size = len(model.values)
    table = np.zeros((size, size + 1))
    for row in vectors.mapInArrow(_spread(model), SPREAD_SCHEMA).groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        table[row.i, row.j + 1] = row.total / model.n
    mean, products = table[:, 0], table[:, 1:]
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def _projected(model: Whitener, error: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        size, components = 8 * len(model.sums), len(model.values)
        for batch in batches:
            kept = np.flatnonzero(np.array(pc.binary_length(batch["grid"])) == size)
            if not len(kept):
                continue
            rows = np.frombuffer(b"".join(batch["grid"].take(pa.array(kept)).to_pylist()), "<i8").reshape(len(kept), -1)
            away = model.n * rows - model.sums
            number = np.tile(np.arange(components), len(kept))
            each = np.repeat(np.arange(len(kept)), components)
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(kept[each])), (number + 1).astype(np.int32),
                np.full(len(each), model.n), (away * away).sum(axis=1)[each], model.whitened(rows).ravel(),
                model.explained[number], np.full(len(each), error)], schema=RESULT)
    return run


RESULT = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                    ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])


def whitened_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector along the main axes of the distinct vectors, with unit variance.

    One row per vector and component: vec_id, component (1 has the largest variance),
    n (distinct vectors), deviation (sum over dimensions of (n x - sum)^2, exact),
    whitened, explained (share of the variance) and identity_error (how far the whitened
    fit vectors' covariance is from the identity).
    """
    distinct = stored(grid_vectors(embeddings).select("grid").distinct())
    model = fitted(distinct, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return grid_vectors(embeddings).mapInArrow(_projected(model, identity_error(distinct, model)), RESULT_SCHEMA)


def corpus_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the corpus's embeddings, for similarity that no single direction dominates."""
    return whitened_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
