"""Fixed-width files: numbered lines, header/trailer removal and field slicing.

Lines are sliced by 1-based offset and size after decoding in the file's
single-byte encoding, so byte and character offsets agree. A field is trimmed of
blanks; an empty result, or a field starting past the end of the line, is null;
a field cut short by the line end keeps what is there. Values that do not
convert to the field's type are null, and text such as ``NA`` stays text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldSpec:
    """One field of a layout: name, 1-based offset, size and type.

    ``dtype`` is a Spark SQL type name, or ``date:<pattern>`` for dates in a pattern.
    """

    name: str
    offset: int
    size: int
    dtype: str = "string"


# Layout of the inbound card key files (body records), as offsets and sizes.
CARD_BODY_LAYOUT = [
    FieldSpec("rec_type", 1, 3),
    FieldSpec("card_no", 4, 16),
    FieldSpec("holder_name", 20, 40),
    FieldSpec("amount", 60, 15, "decimal(15,2)"),
    FieldSpec("txn_date", 75, 8, "date:yyyyMMdd"),
    FieldSpec("enc_key", 83, 32),
]

# Header record of the card key files: the share key sits at offset 66.
CARD_HEADER_KEY = FieldSpec("share_key", 66, 32)
CARD_BODY_KEY = FieldSpec("enc_key", 83, 32)


def enable_single_byte_charsets(spark: SparkSession) -> None:
    """``decode`` accepts Java charsets such as windows-1252 only with this session setting."""
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


_STANDARD_CHARSETS = {"utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def decode_line(line: Column, encoding: str = "windows-1252") -> Column:
    """Decode raw line bytes (or text holding the raw bytes) in a single-byte encoding."""
    if encoding.lower() not in _STANDARD_CHARSETS:
        active = SparkSession.getActiveSession()
        if active is not None:
            enable_single_byte_charsets(active)
    return F.decode(line.cast("binary"), encoding)


def slice_field(text: Column, spec: FieldSpec) -> Column:
    raw = F.substring(text, spec.offset, spec.size)
    v = F.when((F.length(text) >= F.lit(spec.offset)) & (F.trim(raw) != ""), F.trim(raw))
    if spec.dtype == "string":
        return v.alias(spec.name)
    if spec.dtype.startswith("date:"):
        return F.to_date(F.try_to_timestamp(v, F.lit(spec.dtype.split(":", 1)[1]))).alias(spec.name)
    return v.try_cast(spec.dtype).alias(spec.name)


def slice_fields(text: Column, layout: list[FieldSpec]) -> list[Column]:
    return [slice_field(text, f) for f in layout]


def line_ranks(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Add ``_pos`` (1-based position by line number) and ``_n`` (lines in the file).

    Files numbered 1..n without gaps (the usual case) get both from a per-file
    aggregate, which is partial and so safe for very large files; only files
    with gaps are ranked with a window.
    """
    stats = lines.groupBy(file_col).agg(F.min(line_no_col).alias("_min"), F.max(line_no_col).alias("_max"),
                                        F.count(F.lit(1)).alias("_n"))
    joined = lines.join(stats, file_col)
    contiguous = F.col("_n") == F.col("_max") - F.col("_min") + 1
    fast = joined.where(contiguous).withColumn("_pos", F.col(line_no_col) - F.col("_min") + 1)
    w = Window.partitionBy(file_col).orderBy(line_no_col)
    slow = joined.where(~contiguous).withColumn("_pos", F.row_number().over(w))
    return fast.unionByName(slow).drop("_min", "_max")


def strip_header_trailer(lines: DataFrame, header_rows: int | None, footer_rows: int | None,
                         file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Drop the first ``header_rows`` and last ``footer_rows`` lines of every file.

    Adds ``body_line_no``, the 1-based position among the kept lines. 0 or None
    drops nothing; a file with no more lines than both together keeps nothing.
    """
    h, t = int(header_rows or 0), int(footer_rows or 0)
    ranked = line_ranks(lines, file_col, line_no_col)
    kept = ranked.where((F.col("_pos") > h) & (F.col("_pos") <= F.col("_n") - t))
    return kept.withColumn("body_line_no", (F.col("_pos") - h).cast("int")).drop("_pos", "_n")


def read_numbered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read text files as (file_name, file_path, line_no, line BINARY) with exact 1-based line numbers.

    The text source splits large files; within a split lines arrive in order, so
    a line's number is its position in its split plus the line counts of the
    file's earlier splits. The per-split table has one row per split; AQE
    broadcasts it when it is small.
    Lines keep their raw bytes (the text source does not re-encode them).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    scan = (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"),
                    F.monotonically_increasing_id().alias("_id")))
    blocks = scan.groupBy("file_path", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (scan.join(blocks, ["file_path", "block"])
            .select("file_name", "file_path",
                    (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"), "line"))
