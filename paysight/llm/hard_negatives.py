"""Hard negatives: texts of another label that score almost as high as a text of the same one.

A score is the inner product of two vectors of whole numbers. The products are
made by Kronecker packing: components are shifted to be positive, and those of
several candidates are written into separate fields of one wide integer, far
enough apart that no sum reaches the next field. Multiplying by an anchor's
components and adding up then gives all of their scores at once, which are cut
out of the fields and shifted back, exact to the last digit. Integers of up to 53
bits are held in doubles, whose matrix products are exact at that size and fast;
wider ones are Python's.

Anchors meet all rows block by block: every task gets one block of each, and
keeps only the best of it. So no task or driver holds all anchors or all rows,
and labels or vectors that are very common put no more rows into one task.

Rows with a null id or label, or with a null, empty or non-finite vector or
component take no part. Shorter vectors count as filled up with zeros. Of rows
with one id, the one with the smallest label and vector counts. Scores beyond 64
bits are returned as the nearest ones that fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import stored

# Components are multiplied by this before they are rounded down.
SCALE = 256
# The most rows and anchors that meet in one task. Small tables are cut finer, to
# occupy all cores.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 16_384
# Anchors scored at a time within a task, to bound the scores held in memory.
_AT_ONCE = 64
# Whole numbers up to 2**53 are exact in a double.
_EXACT_BITS = 53
_LONG = np.iinfo(np.int64)


def _fields(block: np.ndarray, width: int, count: int) -> np.ndarray:
    """Each column holds ``count`` rows of ``block``, every component in a field of ``width`` bits."""
    packed = np.zeros((-(-len(block) // count), block.shape[1]), block.dtype)
    for i in range(count):
        part = block[i::count]
        packed[:len(part)] += part << width * i
    return packed.T


def scores(anchors: np.ndarray, block: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of some anchors at a time with all rows of the block, from arrays of whole numbers."""
    size = block.shape[1]
    low_a, low_b = anchors.min(initial=0), block.min(initial=0)
    a, b = anchors - low_a, block - low_b
    width = max(1, (size * int(a.max(initial=0)) * int(b.max(initial=0))).bit_length())
    count = max(1, _EXACT_BITS // width)
    held = np.float64 if width <= _EXACT_BITS else object
    if held is object:
        a, b, low_a, low_b = a.astype(object), b.astype(object), int(low_a), int(low_b)
    packed = _fields(b, width, count).astype(held)
    back = low_a * b.sum(axis=1) + size * low_a * low_b
    for first in range(0, len(a), _AT_ONCE):
        some = a[first:first + _AT_ONCE]
        sums = some.astype(held) @ packed
        if held is not object:
            sums = sums.astype(np.int64)
        out = np.empty((len(some), len(b)), sums.dtype)
        for i in range(count):
            wanted = out[:, i::count]
            wanted[:] = (sums >> width * i & (1 << width) - 1)[:, :wanted.shape[1]]
        yield out + back + low_b * some.sum(axis=1)[:, None]


def whole_numbers(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """The scaled components as rows of ``size`` whole numbers."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    flat = np.floor(SCALE * vectors.combine_chunks().flatten().to_numpy().astype(np.float64))
    if np.abs(flat).max(initial=0) < 2**31:
        flat = flat.astype(np.int64)
    else:
        flat = np.array([int(x) for x in flat], dtype=object)
    rows = np.zeros((len(lengths), size), flat.dtype)
    rows[np.arange(size) < lengths[:, None]] = flat
    return rows


def _highest(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest entries of each row; of equal ones, the first columns."""
    count = min(count, found.shape[1])
    if not count or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.partition(found, found.shape[1] - count, axis=1)[:, found.shape[1] - count]
    row, column = np.nonzero(found >= least[:, None])
    order = np.lexsort((column, -found[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.clip(values, _LONG.min, _LONG.max).astype(np.int64))


def _sides(cell: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Anchors and candidates of a cell, each by label and id, and their components."""
    cell = cell.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    size = int(cell["embedding"].combine_chunks().value_lengths().to_numpy().max())
    anchors, block = cell.filter(cell["is_anchor"]), cell.filter(pa.compute.invert(cell["is_anchor"]))
    return anchors, block, whole_numbers(anchors["embedding"], size), whole_numbers(block["embedding"], size)


def _nearest_alike(count: int) -> Callable[[pa.Table], pa.Table]:
    """For each anchor of a cell, the highest scores among other rows of its label."""
    def run(cell: pa.Table) -> pa.Table:
        anchors, block, a, b = _sides(cell)
        labels, ids = block["label"].to_numpy(), block["vec_id"].to_numpy()
        anchor_labels, anchor_ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
        out = [(np.zeros(0, np.int64),) * 3]
        for label in np.unique(anchor_labels):
            lo, hi = np.searchsorted(labels, [label, label + 1])
            first, end = np.searchsorted(anchor_labels, [label, label + 1])
            for found in scores(a[first:end], b[lo:hi]):
                row, column = _highest(found, count + 1)
                other = ids[lo + column] != anchor_ids[first + row]
                row, column = row[other], column[other]
                out.append((anchor_ids[first + row], ids[lo + column], found[row, column]))
                first += len(found)
        anchor, other, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"anchor_id": anchor, "other_id": other, "score": _long(score)})

    return run


def _within_bands(count: int, low: int, high: int) -> Callable[[pa.Table], pa.Table]:
    """For each anchor and positive of a cell, the highest scores of other labels within the positive's band."""
    def run(cell: pa.Table) -> pa.Table:
        anchors, block, a, b = _sides(cell)
        labels, ids = block["label"].to_numpy(), block["vec_id"].to_numpy()
        anchor_labels, anchor_ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        labels, ids, b = labels[by_id], ids[by_id], b[by_id]
        bands = [[(p["other_id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in row]
                 for row in anchors["positives"].to_pylist()]
        out, first = [], 0
        for found in scores(a, b):
            some = bands[first:first + len(found)]
            floor = np.array([min((p[2] for p in row), default=0) for row in some], dtype=found.dtype)
            top = np.array([max((p[3] for p in row), default=-1) for row in some], dtype=found.dtype)
            near = (found >= floor[:, None]) & (found <= top[:, None])
            near &= labels != anchor_labels[first:first + len(found), None]
            row, column = np.nonzero(near)
            score = found[row, column]
            order = np.lexsort((column, -score, row))
            row, column, score = row[order], column[order], score[order]
            ends = np.searchsorted(row, np.arange(len(found) + 1))
            for i, positives in enumerate(some):
                own = score[ends[i]:ends[i + 1]]
                for positive, reached, least, most in positives:
                    start = int(np.searchsorted(-own, -most))
                    for k in range(start, min(start + count, len(own))):
                        if own[k] >= least:
                            out.append((anchor_ids[first + i], positive, reached, ids[column[ends[i] + k]], own[k]))
            first += len(found)
        columns = [np.array(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table({name: _long(c) for name, c in zip(names, columns)})

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int) -> DataFrame:
    """One group of rows, with the key ``cell``, for every block of anchors and block of rows."""
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    across = max(-(-n_anchors // BLOCK_ANCHORS), 1)
    down = max(-(-n_rows // BLOCK_ROWS), min(2 * cores, -(-n_rows // _AT_ONCE)), 1)
    cells = across * down

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    row_cells = rows.withColumn("_across", every(across)).withColumn("cell", F.col("_across") * down + block(down))
    anchor_cells = anchors.withColumn("_down", every(down)).withColumn("cell", block(across) * down + F.col("_down"))
    met = anchor_cells.drop("_down").withColumn("is_anchor", F.lit(True)).unionByName(
        row_cells.drop("_across").withColumn("is_anchor", F.lit(False)), allowMissingColumns=True)
    return met.withColumn("cell", F.col("cell").cast("int")).repartitionById(cells, F.col("cell"))


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``embedding``. The
    score of a negative lies between ``low`` and ``high`` percent of the
    positive's. Higher scores come first, then smaller ids.
    """
    sound = F.size("embedding") > 0
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(
        vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & finite)
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*"),
        "vectors",
    )
    anchors, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    sizes = anchors.count(), rows.count()

    alike = _in_blocks(anchors, rows, *sizes).groupBy("cell").applyInArrow(
        _nearest_alike(positives), "anchor_id long, other_id long, score long")
    best = alike.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "other_id", "score"))).alias("found"))
    best = best.select(F.col("anchor_id").alias("vec_id"), F.transform(
        F.slice("found", 1, positives), lambda p: F.struct(p["other_id"].alias("other_id"), p["score"].alias("score"))
    ).alias("positives"))

    with_positives = stored(anchors.join(best, "vec_id"), "anchors")
    banded = _in_blocks(with_positives, rows, *sizes).groupBy("cell").applyInArrow(
        _within_bands(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = banded.groupBy("anchor_id", "positive_id", "positive_score").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("negative_score")).alias("order"), "negative_id", "negative_score"))), 1, negatives).alias("found"))
    return ranked.select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("at", "n")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "positive_score", "n.negative_score")
