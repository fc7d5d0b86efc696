"""Language identification: known words first, then ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm.common import held, save
from dropline.session import ship_package
from dropline.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_GRAM = 5
PRIOR = 2_000  # words or n-grams that the languages' common frequencies weigh
_WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word with marked ends; single characters have no marks."""
    text = f"<{word}>" if size > 1 else word
    return [text[i:i + size] for i in range(len(text) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: a row of ``scores`` for each known word and n-gram, and a last row of zeros."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """Rows whose mean speaks for a word: its own if it is known, else those of its longest known n-grams, else none."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        for size in range(LONGEST_GRAM, 0, -1):
            known = [r for g in grams(word, size) if (r := self.grams.get(g)) is not None]
            if known:
                return known
        return []


class Scorer:
    """Scores texts by a model and remembers the blank-separated chunks it has seen, up to ``slots`` at a time."""

    def __init__(self, model: LanguageModel, slots: int = 300_000):
        slots = max(1_000, min(slots, 120_000_000 // (len(model.languages) + 1)))
        self.model, self.slots = model, slots
        self.table = np.zeros((slots, len(model.languages) + 1), dtype=np.float32)  # last column: words in the chunk
        self.seen: dict[str, int] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Give each new chunk a slot with the summed evidence of its words."""
        rows, weights, bounds, counts = [], [], [], []
        for chunk in chunks:
            bounds.append(len(rows))
            rows.append(-1)
            weights.append(1.0)
            words = [w for w in _WORD.findall(chunk.lower()) if not w.isnumeric()]  # number signs such as a half aren't letters
            counts.append(len(words))
            for word in words:
                known = self.model.evidence(word)
                rows += known
                weights += [1 / len(known)] * len(known) if known else []
        start = len(self.seen)
        sums = np.add.reduceat(self.model.scores[rows] * np.array(weights, dtype=np.float32)[:, None], bounds)
        self.table[start:start + len(chunks), :-1] = sums
        self.table[start:start + len(chunks), -1] = counts
        self.seen.update(zip(chunks, range(start, start + len(chunks)), strict=True))

    def text(self, text: str | None) -> tuple[str, float]:
        chunks, half = (text or "").replace("\n", " ").split(" "), self.slots // 2
        total = np.zeros(len(self.model.languages) + 1)
        for i in range(0, len(chunks), half):
            part = chunks[i:i + half]
            if len(self.seen) > half:
                self.seen.clear()
            if new := set(part).difference(self.seen):
                self._learn(list(new))
            total += self.table[list(map(self.seen.__getitem__, part))].sum(axis=0, dtype=np.float64)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        mean = total[:-1] / total[-1]
        odds = np.exp(mean - mean.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def fit_languages(labelled: DataFrame, rows_per_language: int = 1_000, max_entries: int = 300_000) -> LanguageModel:
    """Learn word and n-gram frequencies from the columns ``text`` and ``lang``.

    Learning takes a random sample of about ``rows_per_language`` rows of each label and keeps the most
    frequent words and n-grams of each, ``max_entries`` in all, so the model has the same size for any corpus.
    Rows with a null text or label teach nothing; without any row the model knows no language.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((1, 0), dtype=np.float32))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = Counter(w for t in texts for w in _WORD.findall(t.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(seen), "n": list(seen.values())})

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                seen: Counter = Counter()
                for word, n in zip(part["word"], part["n"], strict=True):
                    seen[0, word] += n
                    for size in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, size):
                            seen[size, gram] += n
                yield pd.DataFrame({"lang": lang, "size": [k[0] for k in seen], "gram": [k[1] for k in seen],
                                    "n": list(seen.values())})

    sample = labelled.sampleBy("lang", {lang: min(1.0, rows_per_language / n) for lang, n in sizes.items()}, seed=7)
    words = (sample.mapInPandas(count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counts = save(words.mapInPandas(count_grams, "lang string, size int, gram string, n long")
                  .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")), "language-counts")
    totals = counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).toPandas()
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "size", "gram")))
    kept = ranked.where(F.col("rank") <= max(1, min(max_entries, 60_000_000 // len(sizes)) // len(sizes))).select("size", "gram").distinct()
    kept = counts.join(kept, ["size", "gram"]).orderBy("size", "gram", "lang").toPandas()
    languages = sorted(totals["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    total = np.ones((LONGEST_GRAM + 1, len(languages)))
    total[totals["size"], totals["lang"].map(column)] += totals["n"]
    rows: dict[tuple[int, str], int] = {}
    at = [rows.setdefault(key, len(rows)) for key in zip(kept["size"].tolist(), kept["gram"], strict=True)]
    found = np.zeros((len(rows) + 1, len(languages)))
    found[at, kept["lang"].map(column)] = kept["n"]
    of_size = total[[size for size, _ in rows] + [0]]
    # Each language leans to the mean of all languages' frequencies, the more the less text it has.
    common = (found / of_size).mean(axis=1, keepdims=True)
    scores = np.log((found + PRIOR * common + 1e-9) / (of_size + PRIOR))
    scores[-1] = 0
    return LanguageModel(languages, {g: r for (size, g), r in rows.items() if not size},
                         {g: r for (size, g), r in rows.items() if size}, scores.astype(np.float32))


def language_of(model: LanguageModel, spark: SparkSession) -> Callable[[Column | str], Column]:
    """A column function that gives a text's ``lang`` and ``score`` (0 to 1) from its words alone.

    The score is the best language's share when the mean evidence of a word is turned into odds. Texts that are null or
    have no letter, and all texts under an empty model, get ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the limits of fit_languages

    def predict(texts: pa.Array) -> pa.Array:
        scorer = held((id(shared.value), "scorer"), lambda: Scorer(shared.value))
        langs, scores = zip(*(scorer.text(t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by a checksum of the id, that no model learns from; so are those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; the model learns from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             language_of(model, spark)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
