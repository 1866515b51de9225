"""Language identification by cross-parsing.

A suffix automaton holds labelled text of one language. Reading a text through
it gives, from each phrase start, the longest match with the labelled text; the
text is cut into such phrases. The closer a text is to a language, the fewer
phrases it needs, so the language with the fewest phrases per character wins.

Texts are read whole, in blocks of ``BLOCK`` characters that all move through
the automaton together. Letters are lower-cased; everything else counts as a
space, and characters the labelled text never has end a phrase.

A text without letters, or a null text, is ``und`` with score 0. Without any
labelled text all texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import broadcast, first_by_hash
from paysight.llm.tokens import slices

BLOCK = 256
DENSE_SYMBOLS = 94
UNKNOWN = "und"


def automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the root."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    return moves


class CrossParser:
    """One automaton per language over the characters of all labelled texts.

    Transitions by the most frequent characters are in a dense table, those by
    all others in a sorted list, so memory follows the labelled text also for
    large alphabets. A missing transition is stored as the negative of the state
    that the next phrase reaches from the root, so a lookup both moves on and counts.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        seen: dict[str, int] = {}
        for text in samples.values():
            for c in text:
                seen[c] = seen.get(c, 0) + 1
        by_use = sorted(seen, key=lambda c: (-seen[c], c))
        number = {c: i + 1 for i, c in enumerate(by_use)}
        self.dense = by_use[:DENSE_SYMBOLS]
        self.symbols = "".join(sorted(seen))
        # The last number stands for unknown characters.
        self.numbers = np.array([*(number[c] for c in self.symbols), len(seen) + 1], np.int32)
        moves = [automaton(samples[lang]) for lang in self.languages]
        self.tables = [self._table(m) for m in moves]
        self.others = [self._others(m, number) for m in moves]

    def _others(self, moves: list[dict[str, int]], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Transitions by characters outside the dense table: sorted keys, their states, and what a missing one gives."""
        size, first = len(number) + 2, len(self.dense)
        found = sorted((s * size + number[c], to) for s, out in enumerate(moves) for c, to in out.items() if number[c] > first)
        missing = np.full(size, -1, np.int64)
        for c, to in moves[0].items():
            missing[number[c]] = -to - 1
        return np.array([k for k, _ in found], np.int64), np.array([to for _, to in found], np.int64), missing

    def _table(self, moves: list[dict[str, int]]) -> np.ndarray:
        # Column 0 stands for padding (stay, no phrase), the last for all other characters.
        root = np.array([0, *(moves[0].get(c, 0) for c in self.dense), 0], np.int32)
        table = np.tile(-root - 1, (len(moves), 1)).astype(np.int32)
        index = {c: i + 1 for i, c in enumerate(self.dense)}
        for state, out in enumerate(moves):
            for c, to in out.items():
                if c in index:
                    table[state, index[c]] = to
        table[:, 0] = np.arange(len(moves))
        return table

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of symbol numbers, the row of each block, and the letters of each text."""
        joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.frombuffer(self.symbols.encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(points, joined).clip(max=max(len(points) - 1, 0))
        codes = self.numbers[np.where(points[codes] == joined, codes, len(points))]
        lengths = np.array([len(t) for t in texts])
        blocks = -(-lengths // BLOCK)
        row = np.repeat(np.arange(len(texts)), blocks)
        within = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = np.repeat(np.cumsum(lengths) - lengths, blocks) + within * BLOCK
        size = np.minimum(BLOCK, np.repeat(np.cumsum(lengths), blocks) - start)
        at = start + np.arange(BLOCK)[:, None]
        grid = np.where(np.arange(BLOCK)[:, None] < size, codes[np.minimum(at, max(len(codes) - 1, 0))], 0)
        return grid, row, lengths

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and the length of each text."""
        grid, row, lengths = self.encode(texts)
        out = np.zeros((len(texts), len(self.tables)))
        last, size = len(self.dense) + 1, len(self.symbols) + 2
        # Where a block has a known character outside the dense tables.
        rare = [np.flatnonzero((codes >= last) & (codes < size - 1)) for codes in grid]
        grid_dense = np.minimum(grid, last)
        for k, (table, (keys, states, missing)) in enumerate(zip(self.tables, self.others)):
            flat, width = table.ravel(), table.shape[1]
            state = np.zeros(len(row), np.int64)
            count = np.ones(len(row), np.int64)
            for codes, dense, at in zip(grid, grid_dense, rare):
                to = flat[state * width + dense]
                if len(at):
                    key = state[at] * size + codes[at]
                    near = np.searchsorted(keys, key)
                    hit = np.append(keys, -1)[near] == key
                    to[at] = np.where(hit, np.append(states, 0)[near], missing[codes[at]])
                ended = to < 0
                count += ended
                state = np.where(ended, -to - 1, to)
            out[:, k] = np.bincount(row, count, len(texts))
        return out, lengths


def _letters(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def fit(labelled: DataFrame, chars_per_language: int = 40_000, docs_per_language: int = 400) -> CrossParser:
    """Automata from a bounded sample: up to ``docs_per_language`` texts for each ``lang``.

    Each gives a piece of its letters, from any place of the whole text, as long
    as its equal share of ``chars_per_language`` characters. The sample is chosen
    by a hash of ``doc_id``, so every run fits the same automata.
    """
    share = chars_per_language // docs_per_language
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", F.xxhash64("doc_id").alias("h"), "text")
    letters = first_by_hash(rows, "lang", docs_per_language).select("lang", "h", _letters(F.col("text")).alias("letters"))
    start = F.pmod(F.col("h"), F.greatest(F.length("letters") - share, F.lit(0)) + 1)
    sample = letters.select("lang", F.substr("letters", (start + 1).cast("int"), F.lit(share)).alias("part"))
    texts: dict[str, list[str]] = {}
    for lang, part in sorted(map(tuple, sample.collect())):
        texts.setdefault(lang, []).append(part)
    return CrossParser({lang: " ".join(parts).strip() for lang, parts in texts.items() if any(parts)})


def identify(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``docs`` without their text, with ``lang_pred`` and ``score``.

    The score is the share of the winner when languages are weighted by how few
    phrases they need: 1 over the number of languages for a tie, near 1 if clear.
    """
    sent = broadcast(docs.sparkSession, parser)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in kept]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = sent()
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if parser.languages and any(texts):
                phrases, lengths = parser.phrases(texts)
                some = lengths > 0
                # Bits per character grow with phrases; a softmax turns the gaps into a share.
                cost = phrases[some] / lengths[some, None]
                weight = np.exp(-20 * (cost - cost.min(axis=1, keepdims=True)))
                best[some] = np.array(parser.languages, object)[cost.argmin(axis=1)]
                score[some] = weight.max(axis=1) / weight.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(best, pa.string()), pa.array(score)],
                [*names, "lang_pred", "score"],
            )

    return docs.withColumn("text", _letters(F.col("text"))).mapInArrow(
        predict, f"{schema}, lang_pred string, score double"
    )
