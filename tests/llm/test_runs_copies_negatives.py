"""Periodic runs, exact copies and hard negatives against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dropline.llm import exact_copies, hard_negatives, periodic_runs


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def runs_by_every_period(words: list) -> list[tuple]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(12, 2 * q):
                found.setdefault((start, end - start + q), q)
            start = max(end, start + 1)
    return sorted((s, q, n) for (s, n), q in found.items())


def made_up_words(rng: random.Random) -> list[str]:
    """Words with periodic stretches, some within others and some cut short."""
    kinds = rng.choice([1, 2, 3, 5, 50, 500])
    words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(500))]
    for _ in range(rng.randrange(4) if len(words) > 4 else 0):
        start = rng.randrange(len(words))
        period = rng.randrange(1, max(2, (len(words) - start) // 2 + 1))
        end = rng.randrange(start, len(words) + 1)
        words[start:end] = [words[start + i % period] for i in range(end - start)]
    return words[:60] * rng.randrange(1, 5) + words[:rng.randrange(60)] if rng.random() < 0.2 else words


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", "\n", " \t"]).join(made_up_words(rng)) for _ in range(150)]
    texts += [None, "", " \r\n ", "a " * 11, "a " * 12, "é b c " * 4, "x", "la " * 20_000, (("b " * 40) + "c ") * 50, texts[5], texts[5]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    got = {r.id: r.found for r in frame.select("id", periodic_runs.periodic_runs("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = runs_by_every_period(words) if len(words) < 5000 else [(0, 1, len(words))]
        assert [(r.start, r.period, r.length) for r in got[i].runs] == expected, i
        dropped = {j for start, period, length in expected for j in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped), i


def test_run_report_shows_the_longest_run(spark):
    rows = [(1, "a b c " * 5 + "z " + "q r s " * 5), (None, "x " * 13), (3, None), (3, "one two")]
    docs = spark.createDataFrame([(*r, "y") for r in rows], "doc_id long, text string, length string")
    got = {r[:6]: r[6:] for r in rows_of(periodic_runs.run_report(docs))}
    assert set(got) == {(1, 2, 0, 15, 3, 5000), (None, 1, 0, 13, 1, 13000), (3, 0, None, None, None, None)}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1, 2, 0, 15, 3, 5000] == (sha("0,15,3\n16,15,3\n"), sha("a b c z q r s"))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("page_rows", [3, 1000])
def test_copies_equal_a_grouping_of_whole_texts(spark, monkeypatch, page_rows):
    """With tiny pages, most splits and all further pages of common texts are used."""
    monkeypatch.setattr(exact_copies, "PAGE_ROWS", page_rows)
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b  c", "b\n c", "é", "", None, " ", f"text {rng.randrange(60)}", "long " * 5000])) for i in range(400)]
    rows += [(7, "a"), (None, "a"), (None, "alone"), (None, "only nulls"), (None, "only nulls"), (5000, "same id"), (5000, "same id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(5)
    groups: dict[str, list] = {}
    for i, text in rows:
        plain = " ".join((text or "").replace("\n", " ").split(" ")) if text and "  " not in text and "\n" not in text else (text or "").replace("\n", " ").replace("  ", " ")
        groups.setdefault(plain, []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        expected += [(i, keep, len(ids), j == first, hashlib.sha256(text.encode()).hexdigest()) for j, i in enumerate(ids)]
    got = exact_copies.equal_texts(docs, exact_copies.even_blanks("text"))
    assert rows_of(got) == sorted(expected, key=repr)
    assert exact_copies.equal_texts(docs.limit(0)).count() == 0


def negatives_by_full_scores(rows: list[tuple], anchors: set) -> list[tuple]:
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in rows)
    vectors = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    found = []
    for a, (i, label, _) in enumerate(rows):
        if i in anchors:
            scores = (vectors @ vectors[a]).tolist()
            order = sorted((j for j in range(len(rows)) if j != a), key=lambda j: (-scores[j], rows[j][0]))
            for p in [j for j in order if rows[j][1] == label][:5]:
                within = [j for j in order if rows[j][1] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
                found += [(i, rows[p][0], rank + 1, rows[j][0], scores[p], scores[j]) for rank, j in enumerate(within)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [50, 1 << 14])
def test_hard_negatives_equal_a_search_of_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    rows = [(i, rng.choice("abc"), [float(rng.randrange(-9, 10)) * rng.choice([1, 1, 6]) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, "ab"[i % 2], [9.0, 1.0, 0.0, 2.0]) for i in range(100)] + [(2000, "a", [0.0] * 4), (2001, "b", [4.0]), (2003, "d", [1.0, 1.0])]
    odd = [(3000, None, [1.0] * 4), (3001, "a", None), (3002, "a", [1.0, None, 2.0, 3.0]), (3003, "b", [float("nan")] * 4), (None, "a", [50.0] * 4)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label string, vector array<double>, row string").repartition(4)
    wanted = {i for i, _, _ in rows if i % 20 == 0}
    found = hard_negatives.hard_negatives(frame, frame["id"] % 20 == 0)
    assert rows_of(found) == sorted(negatives_by_full_scores(rows, wanted), key=repr)
    assert hard_negatives.hard_negatives(frame.limit(0), frame["id"] % 20 == 0).count() == 0


def test_candidates_lose_no_near_row_and_leave_far_ones_out():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6)) * 10
    bucket = hard_negatives.LengthBucket(centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 6)))
    anchor = centres[0]
    scores = bucket.vectors @ anchor
    for least in (scores.max() * 0.9, scores.max() * 0.5, -1.0, scores.max() * 2):
        assert set(np.flatnonzero(scores >= least)) <= set(bucket.candidates(anchor, least))
    assert len(bucket.candidates(anchor, scores.max() * 0.9)) < 1000
