"""WARC archives: writing pages with revisit records, and reading by chains of verified record boundaries."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm.common import save
from dropline.session import new_work_dir, ship_package
from dropline.sources.tables import read_table

MAGIC, LINE = "WARC/1.0\r\n", "\r\n"
SMALLEST_REVISIT = 100  # bytes; shorter payloads are always stored
SHARES = 32  # tasks that may share the revisits of one record
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)
PLACE = ["file", "block", "at"]


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record per row of ``page_id, url, html`` to archive files in ``folder``, one for each input partition.

    Of pages with equal payloads of at least 100 bytes, that with the least ``page_id`` is stored as a response and the
    others as revisits of it. Pages aren't shuffled for that: only digests are, and the short list of revisits joins
    back by whatever way suits its size. A null html is an empty payload, a null url is left out. Rows that repeat the
    first page's id are stored again.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    sized = digests.where(F.col("size") >= SMALLEST_REVISIT)
    first = sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = save(sized.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct(), "revisits")

    again = F.col("first").isNotNull()
    body = F.when(again, "").otherwise(payload)
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    head = F.concat_ws(LINE, *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    # The writer ends each row with one more line break: two close a record.
    record = F.concat(F.lit(MAGIC), head, F.lit(LINE * 2), body, F.lit(LINE))
    pages.withColumn("digest", F.sha2(payload, 256)).join(revisits, ["page_id", "digest"], "left").select(record.alias("value")).write.text(folder, lineSep=LINE)


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every ``WARC/1.0`` line, with the file, the input block and the text after the cut."""
    return (spark.read.text(folder, lineSep=MAGIC)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").cast("binary").alias("value")))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """Each part with its distance from the first part of its block; a block's parts come in order."""
    here, at = None, 0
    for batch in batches:
        for file, block, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if here != (file, block):
                here, at = (file, block), 0
            yield file, block, at, value
            at += len(value) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its length and, for each part, its place and where the next record would begin."""
    rows: dict[tuple[str, int], dict] = {}
    for file, block, at, value in _placed(batches):
        row = rows.setdefault((file, block), {"file": file, "block": block, "length": 0, "at": [], "next": []})
        head = value.find(b"\r\n\r\n")
        size = _LENGTH.search(value, 0, head + 1) if head >= 0 else None
        row["length"] = at + len(value) + len(MAGIC)
        row["at"].append(at)
        row["next"].append(at + head + 4 + int(size[1]) + 4 + len(MAGIC) if size else None)
    kind = pa.schema([("file", pa.string()), ("block", pa.int64()), ("length", pa.int64()),
                      ("at", pa.list_(pa.int64())), ("next", pa.list_(pa.int64()))])
    yield from pa.Table.from_pylist(list(rows.values()), schema=kind).to_batches()


def _exits(places: pa.Array, nexts: pa.Array, lengths: pa.Array) -> pa.Array:
    """For each candidate, where its chain leaves the block; null if it breaks inside."""
    out = []
    for at, following, length in zip(places.to_pylist(), nexts.to_pylist(), lengths.to_pylist(), strict=True):
        exits: dict[int, int | None] = {}
        for a, n in zip(reversed(at), reversed(following), strict=True):
            exits[a] = n if n is None or n >= length else exits.get(n)
        out.append([exits[a] for a in at])
    return pa.array(out, pa.list_(pa.int64()))


def _chain(places: pa.Array, nexts: pa.Array, entries: pa.Array) -> pa.Array:
    """Each part of a block with the record that it belongs to: null before the first record that begins here."""
    out = []
    for at, following, entry in zip(places.to_pylist(), nexts.to_pylist(), entries.to_pylist(), strict=True):
        record, due, parts = None, entry, []
        for a, n in zip(at, following, strict=True):
            if a == due:
                record, due = a, n
            parts.append({"at": a, "record": record})
        out.append(parts)
    return pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("record", pa.int64())])))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of the WARC files in ``folder``: columns ``header`` and ``payload`` (binary).

    Files are cut at every line ``WARC/1.0``, in parallel. Such a line may also stand inside a payload, so each cut is
    only a candidate: its length field says where the next record would begin. Records are those that the chain from the
    start of their file reaches. Within a block, a task follows the chains; pointer jumping joins the blocks, in as many
    rounds as the logarithm of a file's blocks. Parts of a payload that holds the line are put together again. A chain
    that breaks, as in a damaged file, ends the file's records. An empty folder gives no rows.
    """
    ship_package(spark)
    blocks = save(_parts(spark, folder).mapInArrow(
        _candidates, "file string, block long, length long, at array<long>, next array<long>"), "archive-blocks")
    ahead = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = save(blocks.select("file", "block", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("start")),
                  "block-starts")
    exits = F.arrow_udf(_exits, "array<long>")("at", "next", "length")
    links = save(blocks.join(starts, ["file", "block"])
                 .select("file", "start", F.explode(F.arrays_zip("at", exits.alias("exit"))).alias("c"))
                 .select("file", (F.col("start") + F.col("c.at")).alias("at"), (F.col("start") + F.col("c.exit")).alias("exit")),
                 "links")
    # A file's first part is the empty text before its first record, which begins after one MAGIC.
    reached = save(links.groupBy("file").agg(F.min("at").alias("at")).withColumn("at", F.col("at") + len(MAGIC)), "reached")
    known = reached.count()
    while known:
        step = reached.join(links, ["file", "at"]).where("exit is not null").select("file", F.col("exit").alias("at"))
        reached = save(reached.unionAll(step).distinct(), "reached")
        before, known = known, reached.count()
        if known == before:
            break
        further = links.select("file", F.col("at").alias("exit"), F.col("exit").alias("further"))
        links = save(links.join(further, ["file", "exit"], "left").select("file", "at", F.coalesce("further", "exit").alias("exit")), "links")

    joined = blocks.join(starts, ["file", "block"])
    inside = ((reached["at"] >= joined["start"]) & (reached["at"] < joined["start"] + joined["length"]))
    entries = (joined.join(reached.withColumnRenamed("file", "f"), (F.col("f") == joined["file"]) & inside)
               .groupBy("file", "block").agg(F.min(reached["at"] - joined["start"]).alias("entry")))
    parts = save(blocks.join(entries, ["file", "block"], "left")
                 .select("file", "block", F.arrow_udf(_chain, "array<struct<at:bigint,record:bigint>>")("at", "next", "entry")
                         .alias("parts")), "parts")
    last = F.when(F.element_at("parts", -1)["record"].isNotNull(),
                  F.struct(F.col("block"), F.element_at("parts", -1)["record"].alias("at")))
    owned = (parts.withColumn("before", F.last(last, ignorenulls=True).over(ahead))
             .select("file", "block", "before", F.inline("parts"))
             .select("file", "block", "at", F.when(F.col("record").isNotNull(), F.struct("block", F.col("record").alias("at")))
                     .otherwise(F.col("before")).alias("owner")))
    # Parts that don't begin a record, and the records that they continue.
    torn = save(owned.where("owner is null or owner.block != block or owner.at != at"), "torn-parts")
    heads = torn.where("owner is not null").select("file", "owner.block", "owner.at", "owner").distinct()
    torn = save(torn.unionAll(heads), "torn-parts")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in _placed(batches):
            held.append(row)
            size += len(row[3])
            if size > 4_000_000:
                yield _rows(held)
                held, size = [], 0
        yield _rows(held)

    texts = _parts(spark, folder).mapInArrow(placed, "file string, block long, at long, value binary")
    whole = texts.join(torn, PLACE, "left_anti").select("value")
    piece = F.struct("block", "at", "value")
    mended = (texts.join(torn.where("owner is not null"), PLACE).groupBy("file", "owner")
              .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
              .select(F.arrow_udf(_mend, "binary")("pieces.value").alias("value")))
    return _records(whole.unionAll(mended))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("value", pa.binary())]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds, strict=True)],
                                      names=[n for n, _ in kinds])


def _mend(pieces: pa.Array) -> pa.Array:
    return pa.array([MAGIC.encode().join(p) for p in pieces.to_pylist()], pa.binary())


def _records(values: DataFrame) -> DataFrame:
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            head = value.find(b"\r\n\r\n")
            size = int(_LENGTH.search(value, 0, head + 1)[1])
            out.append({"header": value[:head].decode("utf-8", "replace"), "payload": value[head + 4:head + 4 + size]})
        return pa.array(out, pa.struct([("header", pa.string()), ("payload", pa.binary())]))

    return values.select(F.arrow_udf(cut, "header string, payload binary")("value").alias("r")).select("r.*")


def header_field(name: str) -> Column:
    """A field of a record's ``header``; null if it is absent."""
    found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def restore_pages(records: DataFrame) -> DataFrame:
    """What the archives say of each page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are taken from the stored payload; a revisit takes them from the record that it refers to. Very many
    pages may revisit one record, so each such record is dealt in ``SHARES`` copies and its revisits are split over them.
    """
    page = [F.regexp_extract(header_field(f), r"<urn:page:(-?\d+)>", 1).try_cast("long") for f in ("WARC-Record-ID", "WARC-Refers-To")]
    found = save(records.select(page[0].alias("page_id"), page[1].alias("refers_to"), header_field("WARC-Type").alias("record_type"),
                                F.octet_length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"),
                                F.regexp_extract(header_field("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("payload_digest")), "records")
    again = F.col("record_type").eqNullSafe("revisit")
    revisits = found.where(again).drop("own_bytes", "own_digest")
    stored = (found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("own_digest").alias("payload_digest"))
              .agg(F.max("own_bytes").alias("payload_bytes"))
              .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    share = F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).cast("int")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (found.where(~again).drop("payload_digest").withColumnsRenamed({"own_bytes": "payload_bytes", "own_digest": "payload_digest"}).select(columns)
            .unionAll(revisits.withColumn("share", share).join(stored, ["refers_to", "share", "payload_digest"], "left").select(columns)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``pages`` table to WARC files in the work folder and read every record back."""
    folder = f"{new_work_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return restore_pages(read_archives(spark, folder))
