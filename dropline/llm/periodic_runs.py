"""Finds stretches of words that repeat with a fixed period, and drops their repeats."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.llm.common import text_slices
from dropline.session import ship_package

SHORTEST_RUN = 12
# Shorter periods are found by comparing all words with those one period later. A power of two, at least 4.
LEAST_SCALE = 32


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _window_minima(grams: np.ndarray, size: int) -> np.ndarray:
    """Positions that are the least of some ``size`` consecutive ``grams``; the first of equal ones."""
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(grams) - size + 1], least[size - width:])
    found = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found[np.diff(found, prepend=-1) != 0]


def _equal_pairs(at: np.ndarray, value: np.ndarray, scale: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions ``scale`` to ``2 * scale - 1`` apart with equal values: the first position, and the distance.

    Where a value comes back every few words, within its own ``gram`` words, a pair of two such repeats lies in the same
    stretch as the pair before it. Only pairs with the first of such a row are returned, so their number stays in
    proportion to the text even if one word fills it.
    """
    order = np.argsort(value, kind="stable")
    at, value = at[order], value[order]
    new = np.diff(value, prepend=value[:1]) != 0
    new[:1] = True
    again = ~new | np.append(~new[1:], False)
    at, new = at[again], new[again]
    if not len(at):
        return at, at
    group = np.cumsum(new) - 1
    gap = np.where(new, gram + 1, np.diff(at, prepend=0))
    usual = np.minimum.reduceat(gap, np.flatnonzero(new))[group]
    first = np.flatnonzero((gap > gram) | (gap != usual))
    key = (group << 33) | at
    found = []
    for least, most in ((scale, 2 * scale), (1 - 2 * scale, 1 - scale)):
        low, high = np.searchsorted(key, key[first] + least), np.searchsorted(key, key[first] + most)
        n = high - low
        other = at[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        mine = np.repeat(at[first], n)
        found.append((np.minimum(mine, other), np.abs(mine - other)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _extend(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which every word equals the one ``lag`` later."""
    end, step = at, 64
    while True:
        later = words[end + lag:end + lag + step]
        differ = words[end:end + len(later)] != later
        if differ.any() or len(later) < step:
            end += int(differ.argmax()) if differ.any() else len(later)
            break
        end, step = end + step, min(2 * step, 1 << 16)
    start, step = at, 64
    while start:
        step = min(step, start)
        differ = words[start - step:start] != words[start - step + lag:start + lag]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = start - step, min(2 * step, 1 << 16)
    return start, end


def _inside(runs: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Which pairs lie in a run that reaches furthest and whose period divides their ``lag``: they show the same run again."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    ends = runs[:, 0] + runs[:, 1]
    further = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
    furthest = np.maximum.accumulate(np.where(further, np.arange(len(runs)), 0))
    before = np.searchsorted(runs[:, 0], at, side="right") - 1
    run = np.append(furthest, 0)[before]
    return (before >= 0) & (np.append(ends, 0)[run] >= at + lag) & (lag % np.append(runs[:, 2], 1)[run] == 0)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in the texts that ``words`` (numbers) holds one after the other, each followed by a number of its own.

    ``lengths`` has each text's words, its end mark included. A run is a stretch with a smallest period q and at least
    ``max(SHORTEST_RUN, 2 * q)`` words that neither neighbour extends. Returns rows of start, length and period.

    Periods from w to 2 w - 1 are looked for at scale w. In a run, the w words at its start come back one period later,
    so the least of their word groups does too: two equal minima, one period apart, whose surroundings are then
    compared word by word. A longer period of a run that has a shorter one gives the same stretch, which keeps the shorter.
    """
    runs = [np.empty((0, 3), dtype=np.int64)]
    for period in range(1, LEAST_SCALE):
        starts, ends = _stretches(words[:-period] == words[period:], max(SHORTEST_RUN - period, period))
        runs.append(np.stack([starts, ends - starts + period, np.full(len(starts), period)], axis=1))
    odd = np.uint64(0x9E3779B97F4A7C15)
    grams = (words.astype(np.uint64) + np.uint64(1)) * odd
    grams ^= grams >> np.uint64(29)
    place, gram, scale = np.arange(len(words)), 1, LEAST_SCALE
    while (lengths > 2 * scale).any():
        keep = np.repeat(lengths > 2 * scale, lengths)
        place, grams, lengths = place[keep], grams[keep], lengths[lengths > 2 * scale]
        while gram < scale // 4:
            grams = (grams ^ (np.append(grams[gram:], grams[:gram]) >> np.uint64(7)) * odd) * odd
            grams ^= grams >> np.uint64(31)
            gram *= 2
        minima = _window_minima(grams, scale - gram + 1)
        at, lag = _equal_pairs(place[minima], grams[minima], scale, gram)
        new = ~_inside(np.concatenate(runs), at, lag)
        at, lag = at[new], lag[new]
        order = np.lexsort((at, lag))
        past, found = (0, 0), []
        for a, d in zip(at[order].tolist(), lag[order].tolist()):
            if (d, a) >= past:
                start, end = _extend(words, a, d)
                past = (d, end)
                if end - start >= d:
                    found.append((start, end - start + d, d))
        if found:
            runs.append(np.array(found))
        scale *= 2
    runs = np.concatenate(runs)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(text: Column | str) -> Column:
    """A text's runs, and the text without their repeats.

    Gives a struct of ``runs``, an array of ``start``, ``length`` and ``period`` in words, by start and period, and
    ``collapsed``, the words joined by blanks, where of each run only its first period stays. Words are split at ASCII
    blanks and line ends. Null and empty texts have no runs and collapse to empty text. Texts are read whole; memory
    follows the longest one, about 150 bytes a word.
    """
    def find(texts: pa.Array) -> pa.Array:
        offsets, columns, collapsed = [0], [], []
        for part in text_slices(texts, 500_000):
            number = defaultdict(count().__next__)
            split = [t.split() for t in part]
            lengths = np.array([len(w) + 1 for w in split])
            words = np.fromiter((number[w] for own in split for w in (*own, None)), np.int64, lengths.sum())
            ends = np.cumsum(lengths)
            words[ends - 1] = -1 - np.arange(len(ends))
            runs = find_runs(words, lengths)
            repeated = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeated) == 0
            until = np.searchsorted(runs[:, 0], ends)
            starts = ends - lengths
            for own, start, any_runs in zip(split, starts.tolist(), np.diff(until, prepend=0).tolist()):
                if any_runs:
                    own = [w for w, stays in zip(own, kept[start:start + len(own)].tolist()) if stays]
                collapsed.append(b" ".join(own))
            runs[:, 0] -= np.repeat(starts, np.diff(until, prepend=0))
            offsets += (until + offsets[-1]).tolist()
            columns.append(runs)
        columns = np.concatenate(columns) if columns else np.empty((0, 3), dtype=np.int64)
        runs = pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                                           pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(find, kind)(text.cast("binary"))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's runs in short: their number, the longest one, and digests of all runs and of the collapsed text.

    ``docs`` needs ``doc_id`` and ``text``. Of equally long runs the first one is shown, then that of the shorter period.
    Every row gives one row, also with a null or repeated ``doc_id``; documents without runs have nulls for the longest.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
