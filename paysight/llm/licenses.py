"""Licence notices in texts, found with a suffix automaton of known notices.

The automaton holds every run of words of every notice. Streaming a text through
it gives, at each word, the longest run of notice words that ends there. Long
runs that follow each other in a notice and in the text are chained, and a
notice counts as present when the chain covers enough of its words, so changed
names, versions or line breaks don't hide it.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
without regard to ASCII case. Null texts count as empty: no words, no places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import broadcast
from paysight.llm.tokens import LETTERS_AND_DIGITS, slices, words

# Short phrases whose every place is counted, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Sentences by which licences are granted, from the licences' own notices.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
                   "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


class Matcher:
    """A generalised suffix automaton over the words of all notices and phrases."""

    def __init__(self, phrases=PHRASES, notices=NOTICES, min_run: int = 3, coverage: float = 0.8, max_gap: int = 8):
        self.phrases, self.notices = phrases, notices
        self.min_run, self.coverage, self.max_gap = min_run, coverage, max_gap
        lines = [t.split() for t, _ in phrases] + [t.split() for _, t in notices]
        names = sorted({w for line in lines for w in line})
        hashes = words(pa.array(names), LETTERS_AND_DIGITS).hash
        order = np.argsort(hashes)
        self.hashes, number = hashes[order], {names[i]: k for k, i in enumerate(order)}
        self.lines = [[number[w] for w in line] for line in lines]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where the runs of a state end: (line, position after the last word).
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.pairs = np.zeros((len(names), len(names)), bool)
        complete: list[tuple[int, int]] = []
        for k, line in enumerate(self.lines):
            last = 0
            for i, w in enumerate(line):
                last = self._add(last, w)
                self.ends[last].add((k, i + 1))
            self.pairs[line[:-1], line[1:]] = True
            if k < len(phrases):
                complete.append((last, k))
        # A run also ends wherever the longer runs that it closes end.
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        # The phrases that the runs of a state close with.
        self.closes: list[tuple[int, ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.closes[state] = self.closes[self.link[state]] + tuple(k for s, k in complete if s == state)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, p: int, w: int, q: int) -> int:
        """A state for the runs of ``q`` that come from ``p`` by ``w`` only."""
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _add(self, last: int, w: int) -> int:
        q = self.next[last].get(w)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, w, q)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, w, q)
        return new

    def runs(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: for each word the position after it, its longest run and state."""
        state = length = 0
        for i, w in enumerate(ids):
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            yield i + 1, length, state

    def scan(self, ids: list[int], at: int, places: list, matches: list) -> None:
        """Add the phrases and the longest runs in ``ids``, whose first word is word ``at``."""
        found = list(self.runs(ids))
        for k, (end, length, state) in enumerate(found):
            for phrase in self.closes[state]:
                if length >= len(self.lines[phrase]):
                    places.append((at + end - len(self.lines[phrase]), phrase))
            longest = k + 1 == len(found) or found[k + 1][1] <= length
            if longest and length >= self.min_run:
                matches += [(line, at + end - length, stop - length, length) for line, stop in self.ends[state]]

    def spans(self, matches: list) -> list[tuple[str, int, int, float]]:
        """Chain the runs of each notice: its label, first word, end and covered share."""
        out, chain = [], None

        def close() -> None:
            if chain and chain[4] / len(self.lines[chain[0]]) >= self.coverage:
                label = self.notices[chain[0] - len(self.phrases)][0]
                out.append((label, chain[1], chain[2], chain[4] / len(self.lines[chain[0]])))

        for line, start, place, length in sorted(m for m in matches if m[0] >= len(self.phrases)):
            follows = chain and chain[0] == line and 0 <= start - chain[2] <= self.max_gap and place >= chain[3]
            if follows:
                chain = [line, chain[1], start + length, place + length, chain[4] + length]
            else:
                close()
                chain = [line, start, start + length, place + length, length]
        close()
        return out


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``places`` of phrases and ``spans`` of notices."""
    sent = broadcast(docs.sparkSession, Matcher(**options))
    kind = dict(docs.dtypes)["doc_id"]
    schema = (
        f"doc_id {kind}, n_words long, places array<struct<word:long,label:string>>, "
        "spans array<struct<label:string,first:long,end:long,coverage:double>>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent()
        for batch in slices(batches):
            found = words(batch.column("text"), LETTERS_AND_DIGITS)
            count = np.bincount(found.row, minlength=batch.num_rows)
            first = np.cumsum(count) - count
            ids = np.searchsorted(known.hashes, found.hash).clip(max=len(known.hashes) - 1)
            ids = np.where(known.hashes[ids] == found.hash, ids, -1)
            # Only runs of pairs that some notice has can hold a match.
            pair = (ids[:-1] >= 0) & (ids[1:] >= 0) & (found.row[:-1] == found.row[1:])
            pair &= known.pairs[ids[:-1], ids[1:]]
            edge = np.diff(np.concatenate([[0], pair.astype(np.int8), [0]]))
            places: list[list] = [[] for _ in range(batch.num_rows)]
            matches: list[list] = [[] for _ in range(batch.num_rows)]
            for a, b in zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + 1).tolist()):
                row = int(found.row[a])
                known.scan(ids[a:b].tolist(), a - int(first[row]), places[row], matches[row])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(count, pa.int64()),
                pa.array([[{"word": w, "label": known.phrases[k][1]} for w, k in sorted(p)] for p in places],
                         pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                pa.array([[dict(zip(("label", "first", "end", "coverage"), s)) for s in known.spans(m)] for m in matches],
                         pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))),
            ], ["doc_id", "n_words", "places", "spans"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
