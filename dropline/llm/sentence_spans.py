"""Substring deduplication: repeated runs of sentences, or of words in long sentences, are kept only where they occur first."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dropline.llm.common import save
from dropline.session import ship_package
from dropline.sources.tables import read_table

_STOPS = "".join(regex.findall(r"\p{Sentence_Terminal}", "".join(map(chr, range(0x20000)))))  # of all scripts
_HAS_OTHER_STOP = re.compile(f"[{_STOPS.translate(dict.fromkeys(map(ord, '.!?')))}]").search
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*|[.!?]+")  # the same for texts without other stops, and much faster
_ANY_SENTENCE = re.compile(rf"[^{re.escape(_STOPS)}\n]+[{re.escape(_STOPS)}]*|[{re.escape(_STOPS)}]+")
# The same with single line breaks taken as blanks; an empty line still ends a sentence.
_WRAPPED_SENTENCE = re.compile(r"[^.!?\n]+(?:\n(?!\s*\n)[^.!?\n]*)*[.!?]*|[.!?]+")
_ANY_WRAPPED_SENTENCE = re.compile(
    rf"[^{re.escape(_STOPS)}\n]+(?:\n(?!\s*\n)[^{re.escape(_STOPS)}\n]*)*[{re.escape(_STOPS)}]*|[{re.escape(_STOPS)}]+")
_LINE_ENDS = tuple(_STOPS)
_CLAUSE = re.compile(r"[^,]+,?|,")
LONG_SENTENCE = 16  # words; longer sentences are cut after their commas

# Scripts written without blanks (Thai to Burmese, Khmer, kana, Han): each character counts as a word.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\u312f\u31a0-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]").search
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_KINDS = np.zeros(0x40000, dtype=np.uint8)  # of characters: 1 for blanks, 2 for those that count as words
for _kind, _class in ((1, r"\s"), (2, f"[{_UNSPACED}]")):
    _KINDS[[m.start() for m in re.finditer(_class, "".join(map(chr, range(len(_KINDS)))))]] = _kind

# A passage of over 50 words has 49 whose neighbours belong to it too, whatever signs adjoin its ends.
PASSAGE = 49
LONG_RUN = 30  # words of a run that doesn't follow sentences


def sentences(text: str, wrapped: bool = False) -> list[tuple[int, int, int, int, int]]:
    """Start, end and number of words of each sentence, blank ones left out; long sentences come as clauses.

    The last two numbers are the start and end of the whole sentence. Each line break ends a sentence, or only empty lines
    do if the text is ``wrapped``.
    """
    plain, other = (_WRAPPED_SENTENCE, _ANY_WRAPPED_SENTENCE) if wrapped else (_SENTENCE, _ANY_SENTENCE)
    split = _WORD.findall if not text.isascii() and _HAS_UNSPACED(text) else str.split
    out = []
    for m in (other if not text.isascii() and _HAS_OTHER_STOP(text) else plain).finditer(text):
        n, (start, end) = len(split(m[0])), m.span()
        if n > LONG_SENTENCE and "," in m[0]:
            out += [(start + c.start(), start + c.end(), n, start, end) for c in _CLAUSE.finditer(m[0]) if (n := len(split(c[0])))]
        elif n:
            out.append((start, end, n, start, end))
    return out


def runs(found: list[tuple[int, int, int, int, int]], least: int, words: int) -> list[int]:
    """For each sentence, where the run ends that starts there: after ``least`` sentences and ``words`` words; 0 if none."""
    ends, end, held = [], 0, 0
    for start in range(len(found)):
        while end < len(found) and (end - start < least or held < words):
            held += found[end][2]
            end += 1
        if end - start < least or held < words:
            break
        ends.append(end)
        held -= found[start][2]
    return ends


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each match of ``_WORD``, and a checksum of its characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kind = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    change = np.ones(len(codes) + 1, dtype=bool)
    change[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    starts, ends = np.flatnonzero(change[:-1] & (kind != 1)), np.flatnonzero(change[1:] & (kind != 1)) + 1
    if not len(starts):
        return starts, ends, starts
    sums = np.add.reduceat(np.where(kind == 1, np.uint32(0), codes * codes * np.uint32(0x9E3779B1)), starts, dtype=np.uint32)
    return starts, ends, ((sums ^ sums >> np.uint32(15)) * np.uint32(0x85EBCA6B)).astype(np.int64)


def word_runs(text: str, found: list[tuple[int, int, int, int, int]], ends: list[int]) -> list[tuple[int, int]]:
    """Character ranges of ``LONG_RUN`` words, so that each ``PASSAGE`` words without a run of sentences hold one.

    The ranges in such a passage follow from its own words: they begin or end with a sentence, or else begin at the word
    with the least checksum. Copies of the passage thus have the same ranges, whatever stands around them.
    """
    starts, stops, sums = _words(text)
    passages = len(starts) - PASSAGE + 1
    if passages < 1:
        return []
    whole = np.array([f[3:] for f in found], dtype=np.int64)
    first = np.searchsorted(stops, whole[:, 0], "right")
    last = np.searchsorted(starts, whole[:, 1], "left")
    at = np.arange(passages)
    run_ends = np.append(last[np.array(ends, dtype=np.int64) - 1], len(starts) + PASSAGE)
    without = run_ends[np.searchsorted(first[:len(ends)], at)] > at + PASSAGE
    if not without.any():
        return []
    places = PASSAGE - LONG_RUN + 1
    open_to = np.zeros(passages + places, dtype=np.int64)
    open_to[:passages] += without
    open_to[places:] -= without
    usable = np.cumsum(open_to)[:-1] > 0
    order = (sums[:len(usable)] + 1 << 30) + np.arange(len(usable))
    bounds = np.concatenate([first, last - LONG_RUN])
    bounds = np.unique(bounds[(bounds >= 0) & (bounds < len(usable))])
    order[bounds] = bounds
    least = order[:passages].copy()
    for i in range(1, places):
        np.minimum(least, order[i:i + passages], out=least)
    chosen = np.union1d(least[without] & ((1 << 30) - 1), bounds[usable[bounds]])
    return list(zip(starts[chosen].tolist(), stops[chosen + LONG_RUN - 1].tolist(), strict=True))


def spans(text: str, least: int, words: int) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """The sentences of a text, and the character ranges of its runs in the order of their starts.

    Where lines end inside sentences, runs are taken twice: of lines, and of sentences that go on over line breaks. So a
    repeated list of lines is found, and also a passage that each text wraps at another width.
    """
    found = sentences(text)
    ends = runs(found, least, words)
    ranges = [(found[i][0], found[end - 1][1]) for i, end in enumerate(ends)]
    lines = text.split("\n")
    if all(end.endswith(_LINE_ENDS) for line in lines[:-1] if (end := line.rstrip())):
        return found, sorted(ranges + word_runs(text, found, ends))

    def trimmed(start: int, end: int) -> tuple[int, int]:
        part = text[start:end]
        return end - len(part.lstrip()), start + len(part.rstrip())

    whole = sentences(text, wrapped=True)
    ends = runs(whole, least, words)
    known = {trimmed(*r) for r in ranges}
    across = [r for i, end in enumerate(ends) if (r := trimmed(whole[i][0], whole[end - 1][1])) not in known]
    return found, sorted(ranges + across + word_runs(text, whole, ends))


def remove_repeats(documents: DataFrame, least: int = 3, words: int = 12) -> DataFrame:
    """Drop every repeated run of sentences or words, except where the run occurs first.

    A run starts at each sentence and takes at least ``least`` sentences and ``words`` words. Where sentences are too long
    for that, runs of 30 words are taken, so that every passage of over 50 words holds a run. In scripts without blanks,
    characters count as words. Runs are compared by a 64-bit hash to which all blanks and line breaks are alike. The first
    occurrence is the earliest in the document with the least ``doc_id``. Returns ``doc_id, text, n_sentences,
    n_removed``: the text without the repeated runs, line breaks kept, and how many sentences lost text.

    A null text stays null and an empty one empty; texts shorter than a run are unchanged. Rows with the same ``doc_id``
    count as one document, so repeated rows keep their text. An empty table gives no rows. Other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def run_hashes(texts: pa.Array) -> pa.Array:
        values, bounds = [], [0]
        for value in texts:
            text = value.as_py() or ""
            values += [xxh64_intdigest(" ".join(text[a:b].split()).encode()) for a, b in spans(text, least, words)[1]]
            bounds.append(len(values))
        hashes = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes)

    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for value, marked in zip(texts, marks, strict=True):
            text, marked = value.as_py(), marked.as_py()
            found, ranges = spans(text, least, words) if marked else (sentences(text or ""), [])
            removed = 0
            if marked:
                gone = _joined(_later(marked, ranges))
                removed = _touched(found, gone)
                kept, at = [], 0
                for start, end in gone:
                    kept += [text[at:start], "\n" * text.count("\n", start, end)]
                    at = end
                text = "".join([*kept, text[at:]])
            out.append({"text": text, "n_sentences": len(found), "n_removed": removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_sentences", pa.int32()), ("n_removed", pa.int32())]))

    hashed = save(documents.select("doc_id", F.arrow_udf(run_hashes, "array<long>")("text").alias("hashes")), "spans")
    each = hashed.select("doc_id", F.posexplode("hashes").alias("at", "hash"))
    repeated = save(each.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                    .where("n > 1").select("hash", "first"), "repeated-spans")
    mark: Column = F.struct("at", F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.col("hash")).alias("first_hash"))
    marks = save(each.join(repeated, "hash").groupBy("doc_id").agg(F.collect_set(mark).alias("marks")), "marked-spans")
    result = F.arrow_udf(cut, "text string, n_sentences int, n_removed int")("text", "marks")
    return (documents.select("doc_id", "text").join(marks, "doc_id", "left")
            .select("doc_id", result.alias("r")).select("doc_id", "r.*"))


def _later(marks: list[dict], ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges of marked runs that aren't the first of their kind; in the first document, each hash is kept once."""
    kept: dict[int, int] = {}
    out = []
    for m in sorted(marks, key=lambda m: m["at"]):
        start, end = ranges[m["at"]]
        if m["first_hash"] is None:
            out.append((start, end))
        elif m["first_hash"] in kept:
            out.append((max(start, kept[m["first_hash"]]), end))  # a run may overlap its own first occurrence
        else:
            kept[m["first_hash"]] = end
    return out


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif start < end:
            out.append((start, end))
    return out


def _touched(found: list[tuple[int, int, int, int, int]], gone: list[tuple[int, int]]) -> int:
    """The number of sentences that overlap one of the ranges; both are in order."""
    n = i = 0
    for start, end, *_ in found:
        while i < len(gone) and gone[i][1] <= start:
            i += 1
        n += i < len(gone) and gone[i][0] < end
    return n


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
