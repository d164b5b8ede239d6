"""Stretches of words that repeat with a period, and texts without the repetitions.

A run is a longest stretch in which each word equals the one ``period`` words later.
For every period, a grid of places that far apart meets each of its runs at least
twice, so comparing neighbours on all grids (a harmonic sum of pairs) finds every
run.  How far two places agree is looked up: of the suffixes of the word sequence only
those at places of a difference cover are sorted, and their common lengths answer range
minimum queries.  Any two places reach two such places after the same few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every difference modulo 7 is one between two places of the cover.
CYCLE, COVER = 7, (1, 2, 4)
# Steps from the first of two places, by its remainder and their distance, until both are covered.
TO_COVER = np.array([[min(s for s in range(CYCLE) if (r + s) % CYCLE in COVER and (r + s + d) % CYCLE in COVER)
                      for d in range(CYCLE)] for r in range(CYCLE)])
IN_COVER = np.array([COVER.index(r) if r in COVER else 0 for r in range(CYCLE)])
# Texts are searched together until they have this many words; pairs are looked up in such portions.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 1 << 15, 1 << 20


class CommonLengths:
    """How many words from two places on are equal.

    ``words`` are numbers.  Its last one must occur nowhere else, so that two
    different places always differ before the end.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths of places ``a`` < ``b``."""
        length, steps = np.zeros(len(a), np.int64), TO_COVER[a % CYCLE, (b - a) % CYCLE]
        left = np.arange(len(a))
        for k in range(CYCLE):
            left = left[(steps[left] > k)]
            equal = self.words[a[left] + k] == self.words[b[left] + k]
            length[left[equal]] += 1
            left = left[equal]
        far = np.flatnonzero(length == steps)
        if len(far):
            length[far] += self._from_cover(a[far] + steps[far], b[far] + steps[far])
        return length

    def _from_cover(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        place, table = self._sorted
        a, b = (place[x // CYCLE * len(COVER) + IN_COVER[x % CYCLE]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)  # the minimum of common lengths low + 1 .. high
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(table[level, low + 1], table[level, high - (1 << level) + 1])

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """The place of each covered suffix in sorted order, and minima of neighbours' common lengths.

        Row k of the minima covers 2^k neighbours from each place on.
        """
        words, n = self.words, len(self.words)
        at = (np.arange(n // CYCLE + 1)[:, None] * CYCLE + COVER).ravel()
        at = at[at < n]
        # Rank by CYCLE words, then by twice as many each time, until all differ.
        padded = np.concatenate([words + 1, np.zeros(CYCLE, np.int64)])
        bits = int(padded.max()).bit_length()
        together = 63 // bits
        keys = []
        for first in range(0, CYCLE, together):
            key = np.zeros(len(at), np.int64)
            for k in range(first, min(first + together, CYCLE)):
                key = key << bits | padded[at + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(at), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks, step = [], len(COVER)
        while True:
            rank = np.empty(len(at), np.int64)
            rank[order] = np.cumsum(new)
            if new[1:].all():
                break
            ranks.append(rank)
            later = np.zeros(len(at), np.int64)
            later[:-step] = rank[step:] + 1
            key = rank * (len(at) + 1) + later
            order = np.argsort(key, kind="stable")
            new[1:] = key[order[1:]] != key[order[:-1]]
            step *= 2
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(at), np.int64)
        for k, known in reversed([*enumerate(ranks)]):
            equal = known[a] == known[b]
            common[1:][equal] += CYCLE << k
            a[equal] += len(COVER) << k
            b[equal] += len(COVER) << k
        a, b, left = at[a], at[b], np.arange(1, len(at))
        for k in range(CYCLE):
            equal = words[a[left - 1] + k] == words[b[left - 1] + k]
            left = left[equal]
            common[left] += 1
        table = [common]
        while 2 << len(table) - 1 <= len(at):
            half = 1 << len(table) - 1
            row = table[-1].copy()
            row[:-half] = np.minimum(row[:-half], row[half:])
            table.append(row)
        return rank, np.stack(table)


def runs(words: np.ndarray, longest: int, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start, then period.

    A run has two periods or more and at least ``least_length`` words.  ``words``
    are numbers that begin and end with one that occurs nowhere else; such numbers
    also part texts, of which the longest has ``longest`` words.
    """
    n = len(words)
    after, before = CommonLengths(words), CommonLengths(np.ascontiguousarray(words[::-1]))
    found = [np.zeros((3, 0), np.int64)]
    places, periods, waiting = [], [], 0
    for period in range(1, longest // 2 + 1):
        grid = words[::period]
        equal = np.flatnonzero(grid[1:] == grid[:-1])
        if len(equal):
            places.append(equal * period)
            periods.append(np.full(len(equal), period))
            waiting += len(equal)
        if waiting > PAIRS_AT_ONCE or period == longest // 2 and waiting:
            a, p = np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
            end = a + p + after(a, a + p)
            start = a - before(n - a - p, n - a)
            long = end - start >= np.maximum(2 * p, least_length)
            found.append(np.stack([start, end - start, p])[:, long])
            # Larger periods of a run are multiples of its smallest, found before them.
            start, length, p = np.concatenate(found, axis=1)
            _, once = np.unique(start * (n + 1) + length, return_index=True)
            found = [np.stack([start, length, p])[:, once]]
    start, length, p = found[0]
    order = np.lexsort([p, start])
    return start[order], length[order], p[order]


def _searched(texts: list[list[bytes]], least_length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each list of words its runs, and its text without the repetitions."""
    number = {w: i for i, w in enumerate({w for words in texts for w in words})}
    parts, starts, at = [[len(number)]], [], 1
    for k, words in enumerate(texts):
        starts.append(at)
        parts += map(number.__getitem__, words), [len(number) + k + 1]
        at += len(words) + 1
    all_words = np.fromiter((w for part in parts for w in part), np.int64, at)
    start, length, period = runs(all_words, max(map(len, texts)), least_length)
    change = np.zeros(at + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    borders = np.searchsorted(start, [*starts, at])
    for words, first, low, high in zip(texts, starts, borders, borders[1:]):
        own = zip((start[low:high] - first).tolist(), length[low:high].tolist(), period[low:high].tolist())
        yield [*own], b" ".join(words if low == high else compress(words, kept[first:first + len(words)].tolist()))


def periodic_runs(docs: DataFrame, least_length: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` (array of start, length, period, in words) and the ``collapsed`` text of every row.

    Words are parted by ASCII white space.  Of each run the collapsed text keeps the
    first period, and its words are joined by single spaces.  Runs shorter than
    ``least_length`` words don't count.  Null and empty texts have no runs and
    collapse to nothing.  Repeated rows are treated alike; other columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        each, collapsed = zip(*_searched(texts, least_length))
        named = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in each]
        return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "runs": pa.array(named, run_type),
                                "collapsed": pa.array([c.decode(errors="replace") for c in collapsed], pa.string())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append((text.as_py() or b"").split())
                n += len(texts[-1])
                if n >= WORDS_AT_ONCE:
                    yield found(ids, texts)
                    ids, texts, n = [], [], 0
            if ids:
                yield found(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(search, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of its collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    Documents without runs have nulls.
    """
    by_length = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    best = found.withColumn("best", by_length)
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.shorter")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.shorter")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
