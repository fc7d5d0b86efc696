"""Secret scans: fixed patterns, and a linear-chain conditional random field that finds secrets they miss."""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm.common import held, save
from dropline.session import ship_package
from dropline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "field")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORD = re.compile(r"password|passwd|secret|token|api_?key|credential|auth|bearer|private", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # whole runs of 16 or more

# A line may hold a secret if it has a digit, a capital after a small letter, 20 characters in one piece or a keyword.
_UNUSUAL = re.compile(r"[0-9]|[a-z][A-Z]|[A-Za-z0-9+/_=-]{20}")
_HINTS = ("passw", "secret", "token", "api", "credential", "auth", "bearer", "private")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+|[^\sA-Za-z0-9+/_=-]")
_PLAIN = re.compile(r"[^\W\d_]+")
KEY_SIGNS = string.digits + string.ascii_letters + "+/_-"
VARIANTS = 12  # of each secret to learn from
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 12


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as (kind, start, end), by start and then in the order of the kinds."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


@lru_cache(100_000)
def _is_keyword(token: str) -> bool:
    return _KEYWORD.search(token) is not None


@lru_cache(100_000)
def _shape(token: str) -> str:
    """Runs of capitals, small letters, digits and others as one mark each, four marks at most."""
    marks = re.sub(r"[^Aa0]+", "-", re.sub(r"[0-9]+", "0", re.sub(r"[b-z]|a", "a", re.sub(r"[A-Z]", "A", token))))
    return re.sub(r"(.)\1+", r"\1", marks)[:4]


def _features(tokens: list[str], at: int, file: list[str], joined: list[bool]) -> list[int]:
    """Feature numbers of a token: its shape, length and variety, its neighbours, and traits of the whole text.

    ``joined`` tells for each token, and for the end of the line, whether no blank stands before it.
    """
    token = tokens[at]
    variety = len(set(token)) / len(token)
    near = tokens[max(0, at - 4):at]
    own = [f"shape {_shape(token)}", f"length {min(9, int(math.log2(len(token)) * 1.5))}", f"variety {int(variety * 5)}",
           f"digits {int(5 * sum(c.isdigit() for c in token) / len(token))}",
           f"before {_shape(near[-1]) if near else '^'}", f"after {_shape(tokens[at + 1]) if at + 1 < len(tokens) else '$'}",
           f"keyword {any(map(_is_keyword, near))}", f"sign {near[-1] in '=:' if near else False}",
           f"joined {joined[at]} {joined[at + 1]}", f"one {token if len(token) == 1 else ''} {joined[at]} {joined[at + 1]}"]
    keyword = own[6]
    return [hash_feature(f) for f in [*own, *file, f"{own[0]} {own[1]}", f"{keyword} {own[7]} {own[1]}", f"{own[1]} {own[8]}"]]


def _forget_tokens() -> None:
    for cached in (_is_keyword, _shape, hash_feature):
        cached.cache_clear()


@lru_cache(100_000)
def hash_feature(name: str) -> int:
    """A feature's number below ``FEATURES``, alike in every process."""
    value = 0
    for c in name:
        value = (value * 131 + ord(c)) % 1_000_003
    return value % FEATURES


def _lines(text: str) -> Iterator[tuple[int, str]]:
    """The lines that may hold a secret, each with its place in the text."""
    lower = text.lower()
    hinted = any(h in lower for h in _HINTS)
    if not hinted and not _UNUSUAL.search(text):
        return
    start = 0
    for line in text.split("\n"):
        if _UNUSUAL.search(line) or hinted and _KEYWORD.search(line):
            yield start, line
        start += len(line) + 1


def _traits(text: str) -> list[str]:
    return [f"code {text.count('=') * 50 > text.count(' ')}", f"long {len(text) > 2000}"]


def _chain(line: str, file: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Character ranges and features of all tokens of a line."""
    spans = [m.span() for m in _TOKEN.finditer(line)]
    tokens = [line[a:b] for a, b in spans]
    joined = [i > 0 and spans[i - 1][1] == a for i, (a, _) in enumerate(spans)] + [False]
    return spans, [_features(tokens, i, file, joined) for i in range(len(tokens))]


def chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """All tokens of each line that may hold a secret: their character ranges and features."""
    file = _traits(text)
    for start, line in _lines(text):
        spans, features = _chain(line, file)
        if spans:
            yield [(start + a, start + b) for a, b in spans], features


@dataclass
class SecretField:
    """A linear-chain conditional random field: a weight per feature and label, and per pair of neighbouring labels."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best labels (Viterbi). A chain starts after an outside token, and nothing is inside without a beginning."""
        own = self.weights[np.array(features)].sum(axis=1)
        score, back = self.steps[OUTSIDE] + own[0], []
        for row in own[1:]:
            reach = score[:, None] + self.steps
            back.append(reach.argmax(axis=0))
            score = reach.max(axis=0) + row
        labels = [int(score.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Character ranges from each beginning to the last token inside it."""
        out: list[tuple[int, int]] = []
        for spans, features in chains(text):
            for (start, end), label in zip(spans, self.decode(features), strict=True):
                if label == BEGIN:
                    out.append((start, end))
                elif label == INSIDE:
                    out[-1] = (out[-1][0], end)
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


def fit_field(examples: list[tuple[list[list[int]], list[int]]], rounds: int = 8, rate: float = 0.3) -> SecretField:
    """Maximise the likelihood of the labelled chains by stochastic gradient steps (AdaGrad) over 32 chains each."""
    weights, steps = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -1e4
    weight_sum, step_sum = np.full_like(weights, 1e-2), np.full_like(steps, 1e-2)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        mixed = order.permutation(len(examples))
        for i in range(0, len(mixed), 32):
            chosen = [examples[j] for j in mixed[i:i + 32]]
            features = np.concatenate([np.array(f) for f, _ in chosen])
            wrong, slope = _errors(weights[features].sum(axis=1), steps, [y for _, y in chosen])
            step_sum += slope ** 2
            steps += rate * slope / np.sqrt(step_sum)
            steps[OUTSIDE, INSIDE] = -1e4
            for label in range(3):
                change = np.bincount(features.ravel(), np.repeat(wrong[:, label], features.shape[1]), FEATURES)
                weight_sum[:, label] += change ** 2
                weights[:, label] += rate * change / np.sqrt(weight_sum[:, label])
    return SecretField(weights, steps)


def _errors(own: np.ndarray, steps: np.ndarray, labels: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """True minus expected labels of each token, and true minus expected pairs of labels, over several chains."""
    sizes = np.array([len(y) for y in labels])
    real = np.arange(sizes.max()) < sizes[:, None]
    scores, truth = np.zeros((*real.shape, 3)), np.zeros((*real.shape, 3))
    scores[real], truth[real] = own, np.eye(3)[np.concatenate(labels)]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = steps[OUTSIDE] + scores[:, 0]
    for t in range(1, real.shape[1]):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
    for t in range(real.shape[1] - 2, -1, -1):
        more = _log_sum(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(real[:, t + 1, None], more, 0)
    total = _log_sum(ahead[np.arange(len(sizes)), sizes - 1], 1)[:, None, None]
    wrong = truth - np.exp(np.where(real[..., None], ahead + behind - total, -np.inf))
    pairs = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[..., None]
    expected = np.exp(np.where(real[:, 1:, None, None], pairs, -np.inf)).sum(axis=(0, 1))
    slope = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - expected
    slope[OUTSIDE] += wrong[:, 0].sum(axis=0)
    return wrong[real], slope


def _variants(line: str, secrets: list[tuple[int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The line as it is and, for each secret, variants with other characters, of several parts, or introduced otherwise.

    Few texts hold secrets of several parts, without digits or outside assignments, and the field has to know them too.
    One more variant has an ordinary word in place of the secret.
    """
    yield line, secrets
    for start, end in secrets:
        draw = random.Random(zlib.crc32(line[start:end].encode()))
        before, after = line[max(0, start - 60):start], line[end:end + 60]
        bare = before.rstrip(" :='\"")
        for _ in range(VARIANTS):
            letters = draw.choice((KEY_SIGNS, KEY_SIGNS[:62], KEY_SIGNS[10:62], KEY_SIGNS[10:36]))
            parts = ["".join(draw.choices(letters, k=draw.randint(12, 48)))]
            if draw.random() < 0.5:
                parts += ["".join(draw.choices(letters, k=draw.randint(2, 40))) for _ in range(draw.randint(1, 3))]
            value = draw.choice("....:$!~@").join(parts)
            lead = draw.choice((before, bare + draw.choice((' -> "', " is ", " ", ": ", ' = "'))))
            yield f"{lead}{value}{after}", [(len(lead), len(lead) + len(value))]
        yield f"{bare} {draw.choice(_PLAIN.findall(after) or ['missing'])}{after}", []


def labelled_chains(text: str) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Chains with the labels that the fixed patterns imply: secrets are assigned values and access keys.

    Chains end at the first token outside after 30, which leaves the labels of the next one independent.
    """
    file = _traits(text)
    for _, whole in _lines(text):
        found = [m.span(2) for m in _ASSIGN.finditer(whole) if len(m[2]) >= 12]
        found += [m.span() for m in _ACCESS.finditer(whole) if len(m[0]) >= 18 and all(e <= m.start() or m.end() <= s for s, e in found)]
        for line, secret in _variants(whole, sorted(found)):
            spans, features = _chain(line, file)
            labels, inside, first = [], None, 0
            for i, (start, end) in enumerate(spans):
                owner = next((s for s in secret if s[0] < end and start < s[1]), None)
                labels.append(OUTSIDE if owner is None else INSIDE if owner == inside else BEGIN)
                inside = owner
                if i + 1 == len(spans) or i - first >= 30 and owner is None:
                    yield features[first:i + 1], labels[first:]
                    first = i + 1


def train_field(documents: DataFrame, examples: int = 3_000) -> SecretField:
    """Train on chains whose labels come from the fixed patterns, so that their context carries over to other secrets.

    Learning takes at most ``examples`` distinct chains with a secret of several tokens, as many with other secrets and as
    many without, chosen by a hash. Without any example the field finds nothing.
    """
    ship_package(documents.sparkSession)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held("secrets", release=_forget_tokens)
        for batch in batches:
            for start in range(0, len(batch), 500):  # chains take far more memory than their texts
                rows = {(str(f), str(y), max(y)) for t in batch["text"].iloc[start:start + 500] for f, y in labelled_chains(t)}
                yield pd.DataFrame(list(rows), columns=["features", "labels", "secret"])

    found = (documents.select("text").where("text is not null")
             .mapInPandas(collect, "features string, labels string, secret int"))
    found = found.groupBy("features").agg(F.max("labels").alias("labels"), F.max("secret").alias("secret"))
    hashed = save(found.withColumn("h", F.xxhash64("features")), "labelled-chains")
    chosen = [r for secret in (INSIDE, BEGIN, OUTSIDE)
              for r in hashed.where(F.col("secret") == secret).orderBy("h", "features").limit(examples).collect()]
    numbers = [([[int(n) for n in re.findall(r"\d+", row)] for row in re.findall(r"\[([^\[\]]+)\]", r.features)],
                [int(n) for n in re.findall(r"\d", r.labels)]) for r in chosen]
    return fit_field(numbers)


def find_secrets(field: SecretField, spark: SparkSession) -> Callable[[Column | str], Column]:
    """A column function that lists a text's secrets as ``kind``, ``start`` and ``end`` (characters, end exclusive).

    Matches of the fixed patterns always stay. The field adds spans of kind ``field`` that reach beyond them. A null or
    empty text has none.
    """
    shared = spark.sparkContext.broadcast(field)  # FEATURES x 3 weights
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        held("secrets", release=_forget_tokens)
        return pa.array([all_spans(shared.value, t.as_py() or "") for t in texts], type=kind)

    return F.arrow_udf(find, SPANS)


def all_spans(field: SecretField, text: str) -> list[dict]:
    """A text's secrets in order: matches of the fixed patterns, and what the field adds."""
    found = pattern_spans(text)
    more = [("field", a, b) for a, b in field.spans(text) if not any(s <= a and b <= e for _, s, e in found)]
    return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(found + more, key=_order)]


def redact_secrets(field: SecretField, spark: SparkSession) -> Callable[[Column | str], Column]:
    """A column function that replaces each secret of a text by ``[secret]``; spans that overlap become one.

    Finding and replacing are one step, so a task needs one Python worker only. Null stays null.
    """
    shared = spark.sparkContext.broadcast(field)  # FEATURES x 3 weights

    def cut(texts: pa.Array) -> pa.Array:
        held("secrets", release=_forget_tokens)
        out = []
        for value in texts:
            whole, kept, at = value.as_py(), [], 0
            for m in all_spans(shared.value, whole or ""):
                if m["start"] >= at:
                    kept += [whole[at:m["start"]], "[secret]"]
                at = max(at, m["end"])
            out.append("".join([*kept, whole[at:]]) if kept else whole)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the fixed patterns' matches, and the list of all spans."""
    documents = read_table(spark, data_dir, "documents")
    spans = find_secrets(train_field(documents), spark)("text")
    found = documents.select("doc_id", spans.alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "field")
    kept = {kind: F.aggregate("found.kind", F.lit(0).cast("long"), _counter(kind)).alias(f"n_{kind}") for kind in KINDS}
    return found.select("doc_id", kept["assign"], kept["access"], kept["hex"],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def _counter(kind: str) -> Callable[[Column, Column], Column]:
    return lambda n, found: n + (found == kind).cast("long")
