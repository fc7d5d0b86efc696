"""Licence scans: passages are compared with licence texts by the Dice coefficient of their word pairs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm.licence_templates import LICENCE_TEXTS
from dropline.session import ship_package
from dropline.sources.tables import read_table

_WORD = re.compile(r"\w+")
FOUND = "array<struct<licence:string,score:double,start:int,end:int>>"


def word_pairs(text: str) -> Counter:
    """Each pair of neighbouring words with its count, in lower case and without punctuation."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:], strict=False))


class Templates:
    """Licence texts as word pairs, and the pairs that tell whether a text needs a closer look."""

    def __init__(self, texts: Sequence[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.pairs = [(name, p, p.total()) for name, text in texts if (p := word_pairs(text))]
        self.all_pairs: dict[tuple[str, str], list[int]] = {}  # the texts that hold each pair
        for i, (_, pairs, _) in enumerate(self.pairs):
            for pair in pairs:
                self.all_pairs.setdefault(pair, []).append(i)
        self.marks = {pair for _, pairs, n in self.pairs for pair in self._needed(pairs, n)}

    def _needed(self, pairs: Counter, size: int) -> Iterator[tuple[str, str]]:
        """Pairs of which every passage that reaches the threshold t holds at least one.

        Such a passage shares t / (2 - t) of the licence's pairs or more, so it can't lack more than the rest. Long words
        are rare in other texts, so they come first.
        """
        spare = size - math.ceil(size * self.threshold / (2 - self.threshold) - 1e-9)
        for pair in sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p)):
            yield pair
            spare -= pairs[pair]
            if spare < 0:
                return

    def may_hold(self, text: str) -> bool:
        """Whether any licence can reach the threshold in the text; false for most texts, at little cost."""
        words = _WORD.findall(text.lower())
        return not self.marks.isdisjoint(zip(words, words[1:], strict=False))

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar licence at or above the threshold.

        Two texts of a and b pairs share min(a, b) at most, so only templates between t / (2 - t) and (2 - t) / t times
        the passage's size can reach the threshold t.
        """
        own = word_pairs(passage)
        size, bound = own.total(), self.threshold / (2 - self.threshold)
        scores = [(2 * (own & pairs).total() / (size + n), name) for name, pairs, n in self.pairs
                  if size * bound <= n <= size / bound] if size else []
        score, name = max(scores, default=(0.0, ""), key=lambda s: (s[0], s[1]))
        return (name, score) if score >= self.threshold else None

    def passages(self, text: str) -> Iterator[tuple[int, int]]:
        """Lines of which at least half of the word pairs occur in licence texts, and runs of them, blank lines between."""
        run: tuple[int, int] | None = None
        lines = 0
        for m in re.finditer(r"[^\n]+", text):
            pairs = word_pairs(m[0])
            if not pairs and not m[0].strip():
                continue
            if pairs and 2 * sum(n for p, n in pairs.items() if p in self.all_pairs) >= pairs.total():
                yield m.span()
                run, lines = (run[0] if run else m.start(), m.end()), lines + 1
            else:
                if run and lines > 1:
                    yield run
                run, lines = None, 0
        if run and lines > 1:
            yield run

    def windows(self, text: str) -> Iterator[dict]:
        """For each licence text, the part of the text with as many word pairs that is most like it, if like enough."""
        words = list(_WORD.finditer(text))
        plain = [w[0].lower() for w in words]
        found = list(zip(plain, plain[1:], strict=False))
        shared = [0] * len(self.pairs)
        for pair, n in Counter(p for p in found if p in self.all_pairs).items():
            for i in self.all_pairs[pair]:
                shared[i] += min(n, self.pairs[i][1][pair])
        for (name, pairs, size), most in zip(self.pairs, shared, strict=True):
            if most < self.threshold * size or len(found) < size:
                continue
            left, held, best, at = dict(pairs), 0, 0, 0  # how often the window lacks each pair, and how many it has
            for i, pair in enumerate(found):
                if pair in left:
                    held += left[pair] > 0
                    left[pair] -= 1
                if i >= size and (old := found[i - size]) in left:
                    left[old] += 1
                    held -= left[old] > 0
                if held > best and i + 1 >= size:
                    best, at = held, i + 1 - size
            if best >= self.threshold * size:
                yield {"licence": name, "score": best / size, "start": words[at].start(), "end": words[at + size].end()}

    def scan(self, text: str | None) -> list[dict]:
        """The best passage of each licence in the text, in order.

        Of passages that share more than half of the shorter one, the one with more words in common with its licence stays.
        """
        if not text or not self.may_hold(text):
            return []
        hits = list(self.windows(text))
        near = {h["licence"] for h in hits}
        for start, end in self.passages(text):
            hit = self.best(text[start:end])
            if hit and hit[0] not in near:
                hits.append({"licence": hit[0], "score": hit[1], "start": start, "end": end})
        kept: list[dict] = []
        for h in sorted(hits, key=lambda h: (h["start"] - h["end"]) * (2 * h["score"] - 1)):
            if all(2 * (min(h["end"], k["end"]) - max(h["start"], k["start"])) <= min(h["end"] - h["start"], k["end"] - k["start"])
                   for k in kept):
                kept.append(h)
        best: dict[str, dict] = {}
        for h in sorted(kept, key=lambda h: h["start"]):
            if h["score"] > best.get(h["licence"], {"score": 0})["score"]:
                best[h["licence"]] = h
        return sorted(best.values(), key=lambda h: (h["start"], h["licence"]))


def licences_in(text: Column | str, texts: Sequence[tuple[str, str]] = LICENCE_TEXTS, threshold: float = 0.8) -> Column:
    """The licences found in a text column: name, similarity and character range of the best passage of each.

    A null or empty text has none. A tie goes to the earlier passage, then to the later name.
    """
    templates = Templates(texts, threshold)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
    return F.arrow_udf(lambda values: pa.array([templates.scan(t.as_py()) for t in values], type=kind), FOUND)(text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document with the licences it names or carries, and the similarity of the closest."""
    ship_package(spark)
    found = read_table(spark, data_dir, "documents").select("doc_id", licences_in("text").alias("found"))
    return found.select("doc_id", F.concat_ws(",", "found.licence").alias("licences"),
                        F.array_max("found.score").alias("score"), "found")
