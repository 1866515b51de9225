"""Near duplicates by SimHash fingerprints, found with BK-trees.

A fingerprint bit is set when it is set in more than half of the hashes of a
text's shingles. Documents link when their fingerprints differ in few bits.

Fingerprints are dealt into buckets so that two that link share one: with at
most ``d`` differing bits, one of ``d + 1`` blocks of bits is the same, and of
the rest again one of ``d + 1``. In each bucket a BK-tree, whose children are
keyed by their distance to the parent, is searched along the edges within the
radius only. A bucket too large for one tree is cut into shards; every
fingerprint of the bucket then searches every shard.

Null and empty texts have fingerprint 0 and link like any other. Rows with the
same text share a fingerprint; repeated rows repeat their result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.components import components
from paysight.llm.tables import put_back, set_aside, stored
from paysight.llm.tokens import slices

SHARD = 4096
_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of one text; words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(r), _SEED) for r in rows])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` of every row."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary())
            found = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.int64())],
                ["doc_id", "text_hash", "fp"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, text_hash long, fp long")


class BKTree:
    """A BK-tree over 64-bit numbers, built and searched one level at a time."""

    def __init__(self, points: np.ndarray):
        self.points = points
        edges = []
        waiting, parent = np.arange(1, len(points)), np.zeros(max(len(points) - 1, 0), np.int64)
        while len(waiting):
            key = parent * 65 + np.bitwise_count(points[waiting] ^ points[parent])
            keys, first, where = np.unique(key, return_index=True, return_inverse=True)
            edges.append((keys, waiting[first]))
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, parent = waiting[rest], waiting[first][where][rest]
        keys = np.concatenate([k for k, _ in edges]) if edges else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.children = np.concatenate([c for _, c in edges])[order] if edges else keys

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's index and a point's index at most ``radius`` bits apart."""
        q, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(q):
            away = np.bitwise_count(queries[q] ^ self.points[node]).astype(np.int64)
            hit = away <= radius
            found.append((q[hit], node[hit]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(away - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(away + radius, 64), side="right")
            n = high - low
            q = np.repeat(q, n)
            node = self.children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _joined(points: np.ndarray, in_tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point that links into the shard's tree, and the smallest point it reaches there."""
    nodes = np.flatnonzero(in_tree)
    if not len(nodes):
        return points, points
    tree = BKTree(points[nodes])
    parent = np.arange(len(points))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for at in range(0, len(points), 256):
        q, t = tree.near(points[at:at + 256], radius)
        a, b = parent[q + at], parent[nodes[t]]
        apart = np.unique(np.stack([a[a != b], b[a != b]]), axis=1)
        for x, y in apart.T:
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return points, points[parent]


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket and shard; a bucket may go on in the next batch."""
        def link(rows: list[np.ndarray]) -> pa.RecordBatch:
            key, shard, fp, own = rows
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (shard[1:] != shard[:-1])]))
            size = np.diff(np.append(new, len(key)))
            pair = new[size == 2]
            near = pair[np.bitwise_count(fp[pair] ^ fp[pair + 1]) <= radius]
            u, v = [fp[near]], [fp[near + 1]]
            for at, n in zip(new[size > 2], size[size > 2]):
                a, b = _joined(fp[at:at + n], own[at:at + n].astype(bool), radius)
                u.append(a[a != b])
                v.append(b[a != b])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(u).view(np.int64)), pa.array(np.concatenate(v).view(np.int64))], ["u", "v"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            rows[2] = rows[2].view(np.uint64)
            if held is not None:
                rows = [np.concatenate([a, b]) for a, b in zip(held, rows)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield link([r[:cut] for r in rows])
        if held is not None:
            yield link(held)

    return run


def _bucket_masks(distance: int) -> list[int]:
    """For each bucket a mask of the bits that its members share."""
    def blocks(bits: list[int]) -> list[list[int]]:
        ends = [len(bits) * i // (distance + 1) for i in range(distance + 2)]
        return [bits[a:b] for a, b in zip(ends, ends[1:])]

    masks = []
    for first in blocks(list(range(64))):
        for second in blocks([b for b in range(64) if b not in first]):
            mask = sum(1 << b for b in [*first, *second])
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def near_links(fps: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``u, v`` between distinct fingerprints ``fp`` that join all within ``distance`` bits."""
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(_bucket_masks(distance))]
    keyed = fps.select("fp", F.explode(F.array(*keys)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > SHARD).select(
        "key", F.ceil(F.col("count") / SHARD).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64("fp"), F.col("shards")).cast("int")
    dealt = (
        keyed.join(large, "key", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
        .select("key", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "fp", own.alias("own"))
        .select("key", "shard", "fp", (F.col("own") == F.col("shard")).cast("int").alias("in_tree"))
    )
    return dealt.repartition("key", "shard").sortWithinPartitions("key", "shard", "fp").mapInArrow(
        _links(distance), "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex and ``component_id``, the smallest ``doc_id`` reachable.

    ``component`` names the group also where all its documents lack an id.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    roots = components(near_links(distinct.select("fp"), distance))
    labelled = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("component"))
    named = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = labelled.select("fp", "component").join(named, "component")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_hash")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest ``doc_id``.

    Groups without any id keep one document as well.
    """
    groups = near_duplicates(docs, shingle, distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("c")).select(
        F.col("c.doc_id").alias("_id"), F.col("c.text_hash").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    # Rows repeated with the same id and text are one document.
    kept = set_aside(docs).withColumn("_hash", F.xxhash64("text")).join(chosen, same, "left_semi")
    return put_back(kept.dropDuplicates(["doc_id", "_hash"]), docs.columns)
