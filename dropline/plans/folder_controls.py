"""Control files derived from a folder tree: what arrived for a dataset, per date in the file names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.render import Dialect, header_line, quote_field
from dropline.plans.handoff import files_below
from dropline.session import stored
from dropline.sinks.control import CONTROL_COLUMNS
from dropline.sinks.delivery import set_files_aside
from dropline.sinks.files import write_named_files
from dropline.sources.dated_files import NoInputFilesError
from dropline.sources.delimited import delimited_reader
from dropline.sources.files import line_counts

CONTROL_DIALECT = Dialect(line_end="\n")


def write_folder_controls(spark: SparkSession, root: str, dataset: str, extension: str, generated: _dt.date,
                          pos_dt: _dt.date | None = None) -> DataFrame:
    """Write a control file into ``root`` for each date of the dataset's files anywhere below it.

    Takes files named ``<dataset>_<yyyyMMdd>*.<extension>`` in exactly this case, of one date or of all. Names that end in
    ``_<date>_<number>_<date>`` form groups of their own, named by both dates. A record counts the files' lines without
    one header line each. Earlier control files are replaced. Fails if no file matches. Returns the written (path,
    size_bytes).
    """
    name, end = F.col("file_name"), rf"\.\Q{extension}\E$"
    files = files_below(spark, root).withColumn("date", F.regexp_extract(name, rf"^\Q{dataset}\E_([0-9]{{8}}).*{end}", 1))
    files = files.where(F.col("date") == f"{pos_dt:%Y%m%d}" if pos_dt else F.col("date") != "")
    if files.isEmpty():
        raise NoInputFilesError(f"no .{extension} file of {dataset} below {root}")
    span = rf"_([0-9]{{8}})_[0-9]+_([0-9]{{8}}){end}"
    span_dates = F.concat_ws("_", F.regexp_extract(name, span, 1), F.regexp_extract(name, span, 2))
    records = (files.join(line_counts(spark, root, f"{dataset}_*.{extension}"), "path", "left")
               .groupBy(F.when(name.rlike(span), span_dates).otherwise(F.col("date")).alias("date_of_data"))
               .agg(F.sum(F.greatest(F.coalesce("lines", F.lit(0)) - 1, F.lit(0))).alias("number_of_records"),
                    F.array_join(F.array_sort(F.collect_list("file_name")), ",").alias("source_file_name"))
               .withColumn("date_of_generated_data", F.lit(f"{generated:%Y%m%d}")))
    line = F.concat_ws("|", *[quote_field(F.col(c).cast("string"), CONTROL_DIALECT) for c in CONTROL_COLUMNS])
    controls = stored(records.select(
        F.concat(F.lit(f"{root.rstrip('/')}/{dataset}_"), "date_of_data", F.lit(".ctl")).alias("path"),
        F.encode(F.concat(F.lit(header_line(CONTROL_COLUMNS, CONTROL_DIALECT) + "\n"), line, F.lit("\n")), "UTF-8")
        .alias("content")), "folder-controls")
    stored(set_files_aside(controls, "path"), "controls-aside")
    return stored(write_named_files(controls), "controls-written")


def read_folder_controls(spark: SparkSession, root: str) -> DataFrame:
    """The control records in ``root``, each with the name of its ``control_file``."""
    return (delimited_reader(spark, CONTROL_DIALECT).csv(f"{root.rstrip('/')}/*.ctl")
            .select(F.col("_metadata.file_name").alias("control_file"), "date_of_data",
                    F.col("number_of_records").cast("long").alias("number_of_records"), "source_file_name"))
