"""Documents that hold passages of a benchmark, found by greedy string tiling.

Texts are lower-cased and read as words of letters and digits. Karp-Rabin hashes
of every ``MIN_TILE`` words in a row are the seeds: where a document and a test
item share seeds that follow each other, they share a longer match. The longest
match is marked as a tile, then the longest among the unmarked words, and so
on. A document is contaminated by an item when its tiles cover enough of the
item, in whatever order they stand.

Documents don't travel: they are compared with a bit map of the items' seeds,
whose size is fixed, and only the seeds found there are joined.

Items and texts of fewer than ``MIN_TILE`` words, null ones included, share
nothing. Documents without an id are judged like others and come out without one.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import broadcast, put_back, set_aside, stored
from paysight.llm.tokens import LETTERS_AND_DIGITS, shingles, slices, words

MIN_TILE = 5
_MAP_BITS = 23


def _seeds(texts: DataFrame, key: str, seen: Callable[[], np.ndarray] | None = None) -> DataFrame:
    """Every seed of every text with its position; with ``seen``, only those whose bit is set there."""
    kind = dict(texts.dtypes)[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen() if seen else None
        for batch in slices(batches):
            found = words(batch.column("text"), LETTERS_AND_DIGITS)
            count = np.bincount(found.row, minlength=batch.num_rows)
            seed, at = shingles(found, MIN_TILE)
            if bits is not None:
                place = seed >> np.uint64(64 - _MAP_BITS)
                known = (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                seed, at = seed[known], at[known]
            row = found.row[at]
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(row)), batch.column("text_hash").take(pa.array(row)),
                pa.array(seed.view(np.int64)), pa.array((at - (np.cumsum(count) - count)[row]).astype(np.int32)),
                pa.array(count[row].astype(np.int32)),
            ], [key, "text_hash", "seed", "pos", "n_words"])

    lowered = texts.select(key, F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    return lowered.mapInArrow(run, f"{key} {kind}, text_hash long, seed long, pos int, n_words int")


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """A map of ``2 ** _MAP_BITS`` bits with those of all seeds set: 1 MB, however many there are."""
    place = F.shiftrightunsigned("seed", 64 - _MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _MAP_BITS}) & 63 AS int))")
    out = np.zeros(1 << (_MAP_BITS - 6), np.uint64)
    for part, bits in seeds.groupBy(F.shiftright(place, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).collect():
        out[part] = np.uint64(bits & (2**64 - 1))
    return out


def tiles(shared: list[tuple[int, int]], size: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts that share the seeds at these pairs of positions.

    Returns the tiles as position in the first text, in the second, and words.
    Of equally long matches the first in the second text is taken.
    """
    waiting: list[tuple[int, int, int]] = []
    for a, b in sorted(set(shared), key=lambda p: (p[0] - p[1], p[0])):
        if waiting and waiting[-1][2] - waiting[-1][1] == a - b and waiting[-1][2] - waiting[-1][0] - size + 1 == a:
            length, i, j = waiting[-1]
            waiting[-1] = (length - 1, i, j)
        else:
            waiting.append((-size, b, a))
    heapq.heapify(waiting)
    marked: tuple[set[int], set[int]] = (set(), set())
    out = []
    while waiting:
        length, b, a = heapq.heappop(waiting)
        free = [a + i not in marked[0] and b + i not in marked[1] for i in range(-length)]
        if all(free):
            out.append((a, b, -length))
            marked[0].update(range(a, a - length))
            marked[1].update(range(b, b - length))
            continue
        start = None
        for i, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = i
            elif not is_free and start is not None:
                if i - start >= size:
                    heapq.heappush(waiting, (start - i, b + start, a + start))
                start = None
    return out


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            tiles([(p["pos"], p["item_pos"]) for p in shared]) for shared in batch.column("shared").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([
            *(batch.column(i) for i in range(4)),
            pa.array([sum(t[2] for t in f) for f in found], pa.int32()), pa.array([len(f) for f in found], pa.int32()),
        ], [*batch.schema.names[:4], "covered", "tiles"])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``doc_id, text_hash, item_id``, the ``coverage`` of the item and the number of ``tiles``."""
    items = stored(
        _seeds(benchmark, "item_id").select("item_id", "seed", F.col("pos").alias("item_pos"), "n_words"), "benchmark_seeds")
    bits = broadcast(docs.sparkSession, _bit_map(items))
    shared = _seeds(docs, "doc_id", bits).drop("n_words").join(items, "seed")
    pairs = shared.groupBy("doc_id", "text_hash", "item_id", "n_words").agg(
        F.collect_list(F.struct("pos", "item_pos")).alias("shared"))
    kinds = ", ".join(f"{n} {t}" for n, t in pairs.dtypes[:4])
    covered = pairs.mapInArrow(_cover, f"{kinds}, covered int, tiles int")
    return covered.withColumn("coverage", F.col("covered") / F.col("n_words")).filter(F.col("coverage") >= coverage).select(
        "doc_id", "text_hash", "item_id", "coverage", "tiles")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = contaminated(docs, benchmark, coverage).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    return put_back(set_aside(docs).join(found, same, "left_anti"), docs.columns)
