"""Sum-of-squares online packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dropline.llm.common import held
from dropline.session import ship_package
from dropline.sources.tables import read_table

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordIds(dict):
    """Token ids (as little-endian 32-bit bytes) of each blank-separated chunk, computed at first use.

    It serves tokenizers that drop blanks and split by one pattern before their model: a text's ids are then its chunks'
    ids in order. Most chunks and most of their pieces repeat, so few reach the model. ``spec`` is the tokenizer's file.
    """

    def __init__(self, spec: str, max_chunks: int = 400_000, max_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.full = full = Tokenizer.from_str(spec)
        added = [regex.escape(t["content"]) for t in json.loads(spec).get("added_tokens") or []]
        self.has_added = regex.compile("|".join(added), regex.IGNORECASE).search if added else lambda text: None
        self.normalize = full.normalizer.normalize_str
        self.split = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.model = Tokenizer(full.model)
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.max_chunks, self.max_pieces = max_chunks, max_pieces
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        out = []
        for piece in self.split(chunk.lower() if chunk.isascii() else self.normalize(chunk)):
            ids = self.pieces.get(piece)
            if ids is None:
                found = self.model.encode(piece, add_special_tokens=False).ids
                ids = self.pieces[piece] = struct.pack(f"<{len(found)}I", *found)
            out.append(ids)
        self[chunk] = ids = b"".join(out)
        return ids

    def of_text(self, text: str) -> bytes:
        """The text's ids. Texts with one of the tokenizer's added tokens, such as an end mark, go through it whole."""
        if self.has_added(text):
            ids = self.full.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if len(self) > self.max_chunks:
            self.clear()
        if len(self.pieces) > self.max_pieces:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Packer:
    """Windows of ``capacity`` tokens, filled online by the sum-of-squares rule.

    ``levels[f]`` counts the open windows filled to ``f`` tokens. A piece goes where
    the sum of the squared counts grows least, which keeps a window at hand for
    every size of gap. Full windows are closed at once. ``close`` joins what is
    left by cutting its pieces at window ends; the last tokens form sequences
    whose lengths are powers of two, which need no padding.
    """

    def __init__(self, capacity: int, max_open: int = 4_000):
        self.capacity, self.max_open = capacity, max_open
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.sequences = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = self.sequences, 0
        self.sequences += 1
        for doc, start, length in pieces:
            yield doc, start, length, sequence, offset
            offset += length

    def add(self, doc: int, start: int, length: int) -> Iterator[tuple]:
        """Place one piece of at most ``capacity`` tokens; yields the pieces of a window that it fills."""
        room = self.capacity - length
        if length == self.capacity:
            yield from self._emit([(doc, start, length)])
            return
        # Growth of the sum when a window moves from each level to level + length.
        growth = 2 * (self.levels[length:] - self.levels[: room + 1]) + 2
        growth[0] = 2 * self.levels[length] + 1  # a new window leaves no level
        growth[room] = 1 - 2 * self.levels[room]  # a full window isn't counted any more
        growth[1:][self.levels[1: room + 1] == 0] = np.iinfo(np.int64).max
        level = int(growth.argmin())
        window = self.open[level].pop() if level else []
        if level:
            self.levels[level] -= 1
        window.append((doc, start, length))
        if level + length == self.capacity:
            yield from self._emit(window)
            return
        self.levels[level + length] += 1
        self.open[level + length].append(window)
        if self.levels.sum() > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Fill up the open windows from one another, fullest first, and close them all."""
        left = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.open.clear()
        self.levels[:] = 0
        total, target, filled, pieces = sum(p[2] for p in left), 0, 0, []
        for doc, start, length in left:
            while length:
                if not filled:
                    target = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
                part = min(length, target - filled)
                pieces.append((doc, start, part))
                start, length, filled, total = start + part, length - part, filled + part, total - part
                if filled == target:
                    yield from self._emit(pieces)
                    filled, pieces = 0, []


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: its first token (``start``) and
    ``length``, the CRC-32 of its ids, the document's token count with the closing
    ``end_id``, and its place (``sequence_id``, ``offset``). Documents longer than a
    sequence are cut into full sequences and a rest; the rest is packed. Each
    input partition packs its own rows, so nothing is shuffled; a sequence id holds
    the partition number and a counter.

    A null or empty text is one ``end_id``. Repeated rows are packed each for
    itself. A null ``doc_id`` stays null. An empty table gives no rows. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # a tokenizer's file: a few MB, whatever the data
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = held(hash(spec.value), lambda: WordIds(spec.value)), Packer(capacity)
        first = TaskContext.get().partitionId() << 40
        crc: dict[int, tuple] = {}  # ids of the pieces in open windows
        row = 0

        def rows(placed: Iterator[tuple]) -> list[tuple]:
            out = []
            for key, start, length, sequence, offset in placed:
                doc, ids, at, total, left = crc[key]
                part = ids[4 * (start - at): 4 * (start - at + length)]
                if left == length:
                    del crc[key]
                else:
                    crc[key] = (doc, ids, at, total, left - length)
                out.append((doc, start, length, zlib.crc32(part), total, first + sequence, offset))
            return out

        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = words.of_text(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start: 4 * (start + capacity)]
                    crc[row] = (doc.as_py(), part, start, total, len(part) // 4)
                    out += rows(packer.add(row, start, len(part) // 4))
                    row += 1
            yield _batch(out)
        yield _batch(rows(packer.close()))

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=names)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
