"""Delimited export: exactly sized, numbered parts in a byte-exact dialect.

Lines are built with native expressions (quote, escape and delimiter rules of
``Dialect``) and written with the text writer, so values keep their blanks, tabs
and line breaks exactly. Each part holds exactly ``batch_size`` data rows except
the last; every part starts with the header. Rows are numbered by the
distributed ordinal in ``dropline.operators.parts``; the lines are then
dealt to tasks by part number, so each part is written by one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dropline.functions.render import Dialect, header_line, render_line
from dropline.operators.parts import all_columns_order, ordinal_with_total, parts_with_total
from dropline.session import fs, new_work_dir
from dropline.sinks.naming import DatedNaming
from dropline.sinks.publish import publish


class EmptyResultError(RuntimeError):
    """Raised when a date has no rows and the job does not allow a zero-record result."""


@dataclass
class ExportResult:
    record_count: int
    files: list[str] = field(default_factory=list)
    control_file: str | None = None
    part_count: int = 0
    batch_size: int | None = None


def control_file_bytes(record_count: int, clock: _dt.datetime, pos_date: str, dialect: Dialect,
                       names: tuple[str, str, str] = ("record_count", "timestamp", "pos_date")) -> bytes:
    """The query control record as a delimited file: header, then one row."""
    values = [str(record_count), clock.strftime("%Y-%m-%d %H:%M:%S"), pos_date]
    return (header_line(list(names), dialect) + dialect.line_end
            + header_line(values, dialect) + dialect.line_end).encode("utf-8")


# Rows written per staging task when parts are small; several small parts then share a task.
ROWS_PER_TASK = 5_000_000


def staging_partitions(part_count: int, total_rows: int, batch_size: int, parallelism: int = 1) -> int:
    """Tasks for writing parts: one per part, but when parts are many and small, about one per
    ``ROWS_PER_TASK`` rows, never fewer than ``parallelism`` (the cluster's task slots)."""
    by_rows = -(-max(total_rows, 1) // max(min(batch_size, 2 ** 40), ROWS_PER_TASK))
    return max(1, min(part_count, max(by_rows, parallelism)))


def stage_lines(lines: DataFrame, part_count: int, header: str | None, staging: str,
                line_end: str, footer: str | None = None, partitions: int | None = None) -> tuple[dict[int, str], int]:
    """Write ``(part_number, row_ordinal, line)`` rows as one text file per part.

    ``header`` and ``footer`` lines are added to every part 0..part_count-1.
    Returns part number -> staged file path, and the number of rows written. Rows are
    counted in the writing tasks: tasks before a shuffle may run again after a lost
    executor and would count twice.
    """
    spark = lines.sparkSession
    for text, pos in ((header, -1), (footer, 2 ** 62)):
        if text is None or part_count <= 0:
            continue
        extra = (spark.range(part_count)
                 .select(F.col("id").cast("int").alias("part_number"), F.lit(pos).cast("long").alias("row_ordinal"),
                         F.lit(text).alias("line")))
        lines = lines.unionByName(extra)
    tasks, written = partitions or max(part_count, 1), Observation()
    (lines.withColumn("_task", F.pmod("part_number", F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")
     .observe(written, F.count_if(F.col("row_ordinal").between(0, 2 ** 62 - 1)).alias("rows"))
     .sortWithinPartitions("part_number", "row_ordinal")
     .select("part_number", "line")
     .write.mode("overwrite").partitionBy("part_number").option("lineSep", line_end).text(staging))
    out: dict[int, str] = {}
    for st in fs(spark).list_files(staging):
        parent = st.path.rsplit("/", 2)[-2]
        if not parent.startswith("part_number=") or st.name.startswith(("_", ".")):
            continue
        k = int(parent.split("=", 1)[1])
        if k in out:
            raise RuntimeError(f"part {k} was written as more than one file")
        out[k] = st.path
    return out, int(written.get.get("rows", 0)) if out else 0


def export_delimited(df: DataFrame, out_dir: str, naming: DatedNaming, batch_size: int,
                     dialect: Dialect = Dialect(), columns: list[str] | None = None,
                     header_names: list[str] | None = None, order_by: list[Column] | None = None,
                     allow_zero_record: bool = True, clock: _dt.datetime | None = None,
                     write_control: bool = True) -> ExportResult:
    """Export ``df`` as numbered delimited parts plus a control file and publish them rerun-safely.

    The control file's record_count is the number of data rows observed while the
    parts were written, not a second query. Work files are removed after publishing.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    header_names = header_names or columns
    data = df.select(*columns)
    order = order_by or all_columns_order(data)
    if not naming.numbered:
        batch_size = 2 ** 62
    work = new_work_dir(spark, f"stage-{naming.base}")
    parted, total = parts_with_total(data, order, batch_size, folder=f"{work}/numbered")
    if total == 0 and not allow_zero_record:
        fs(spark).delete(work, recursive=True)
        raise EmptyResultError(f"no rows for {naming.base} on {naming.pos_dt}")
    part_count = max(1, -(-total // batch_size))
    lines = parted.select("part_number", "row_ordinal", render_line(parted, columns, dialect).alias("line"))
    staged, written = stage_lines(lines, part_count, header_line(header_names, dialect) if dialect.header else None,
                                  f"{work}/parts", dialect.line_end,
                                  partitions=staging_partitions(part_count, total, batch_size,
                                                                spark.sparkContext.defaultParallelism))
    if sorted(staged) != list(range(part_count)):
        raise RuntimeError(f"expected parts 0..{part_count - 1}, staged {sorted(staged)}")
    if written != total:
        raise RuntimeError(f"wrote {written} rows, expected {total}")
    control = None
    if write_control:
        clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        control = (naming.control_name(),
                   control_file_bytes(written, clock, naming.pos_dt.isoformat(), dialect))
    final = publish(spark, [(staged[k], naming.data_name(k)) for k in range(part_count)], out_dir, naming, control)
    fs(spark).delete(work, recursive=True)
    return ExportResult(record_count=written, files=final[:part_count],
                        control_file=final[-1] if control else None, part_count=part_count, batch_size=batch_size)


def export_delimited_by_date(df: DataFrame, date_col: str, out_dir: str, naming_for, batch_size: int,
                             dialect: Dialect = Dialect(), columns: list[str] | None = None,
                             order_by: list[Column] | None = None, allow_zero_record: bool = True,
                             clock: _dt.datetime | None = None,
                             dates: list[_dt.date] | None = None) -> dict[_dt.date, ExportResult | Exception]:
    """Export many business dates in one pass: parts are numbered within each date.

    Rows are sorted by (date, order) once and numbered globally; each date's first
    ordinal (one row per date, collected) turns that into a position within the
    date. All parts of all dates are written by one job, then published date by
    date, so the dates stay independent: a date without rows that may not be
    empty fails alone. ``naming_for(date)`` gives each date's ``DatedNaming``.
    """
    spark = df.sparkSession
    columns = columns or [c for c in df.columns]
    data = df.select(*dict.fromkeys([date_col, *columns]))
    order = [F.col(date_col).asc_nulls_first()] + (order_by or all_columns_order(data.select(*columns)))
    work = new_work_dir(spark, "stage-by-date")
    numbered, _ = ordinal_with_total(data, order, folder=f"{work}/numbered")
    starts = {r["d"]: (r["first"], r["n"]) for r in numbered.groupBy(F.col(date_col).alias("d")).agg(
        F.min("row_ordinal").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    dates = dates if dates is not None else sorted(starts)
    plan = {}
    for d in dates:
        n = starts.get(d, (0, 0))[1]
        plan[d] = (n, max(1, -(-n // batch_size)) if naming_for(d).numbered else 1)
    firsts = spark.createDataFrame([(d, starts[d][0]) for d in starts], f"_d date, _first long")
    b = batch_size if (not dates or naming_for(dates[0]).numbered) else 2 ** 62
    parted = (numbered.join(F.broadcast(firsts), F.col(date_col) == F.col("_d"))
              .withColumn("part_number", F.floor((F.col("row_ordinal") - F.col("_first")) / F.lit(b)).cast("int")))
    lines = parted.select(F.col("_d"), "part_number", "row_ordinal", render_line(parted, columns, dialect).alias("line"))
    heads = [(d, k) for d in dates for k in range(plan[d][1]) if plan[d][0] > 0 or allow_zero_record]
    if dialect.header and heads:
        hdr = header_line(columns, dialect)
        lines = lines.unionByName(spark.createDataFrame(heads, "_d date, part_number int").select(
            "_d", "part_number", F.lit(-1).cast("long").alias("row_ordinal"), F.lit(hdr).alias("line")))
    staging, obs = f"{work}/parts", Observation()
    n_keys = staging_partitions(max(1, sum(p for _, p in plan.values())), sum(n for n, _ in plan.values()),
                                batch_size, spark.sparkContext.defaultParallelism)
    (lines.repartition(n_keys, "_d", "part_number")
     .observe(obs, F.count_if(F.col("row_ordinal") >= 0).alias("rows"))
     .sortWithinPartitions("_d", "part_number", "row_ordinal")
     .select("_d", "part_number", "line")
     .write.mode("overwrite").partitionBy("_d", "part_number").option("lineSep", dialect.line_end).text(staging))
    staged: dict[tuple[str, int], str] = {}
    for st in fs(spark).list_files(staging):
        if st.name.startswith(("_", ".")):
            continue
        segs = st.path.rsplit("/", 3)
        staged[(segs[-3].split("=", 1)[1], int(segs[-2].split("=", 1)[1]))] = st.path
    written = int(obs.get.get("rows", 0)) if staged else 0
    expected = sum(n for n, _ in plan.values())
    if written != expected:
        raise RuntimeError(f"wrote {written} rows, expected {expected}")
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out: dict[_dt.date, ExportResult | Exception] = {}
    for d in dates:
        n, parts = plan[d]
        naming = naming_for(d)
        if n == 0 and not allow_zero_record:
            out[d] = EmptyResultError(f"no rows for {naming.base} on {d}")
            continue
        try:
            files = [(staged[(d.isoformat(), k)], naming.data_name(k)) for k in range(parts)]
            control = (naming.control_name(), control_file_bytes(n, clock, d.isoformat(), dialect))
            final = publish(spark, files, out_dir, naming, control)
            out[d] = ExportResult(record_count=n, files=final[:parts], control_file=final[-1], part_count=parts)
        except Exception as exc:
            out[d] = exc
    fs(spark).delete(work, recursive=True)
    return out
