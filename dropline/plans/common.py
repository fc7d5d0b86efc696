"""Shared job plumbing: job definitions, holidays, run-date resolution, clocks."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dropline.functions.dates import holiday_calendar, shift_one_date
from dropline.functions.render import Dialect
from dropline.sinks.naming import DatedNaming
from dropline.sources.tables import read_table

# Fixed run clock used by the named queries so that results never depend on the wall clock.
DEFAULT_CLOCK = _dt.datetime(2024, 3, 29, 2, 0, 0)


@dataclass(frozen=True)
class JobSpec:
    """One row of the job-definition table."""

    job_nm: str
    area_nm: str
    source_kind: str
    source_name: str
    base_file_name: str
    part_suffix: str | None
    batch_size: int
    file_extension: str
    delimiter: str | None
    quoting: str | None
    with_header: bool
    allow_zero_record: bool
    allow_zero_file: bool
    date_offset: int
    header_rows: int | None
    footer_rows: int | None
    key_section: str | None

    def naming(self, pos_dt: _dt.date) -> DatedNaming:
        return DatedNaming(self.base_file_name, pos_dt, self.file_extension, self.part_suffix)

    def dialect(self) -> Dialect:
        return Dialect(delimiter=self.delimiter or "|", quoting=(self.quoting or "ALL"), header=self.with_header)


def _job(row: Row) -> JobSpec:
    return JobSpec(**{k: row.asDict().get(k) for k in JobSpec.__dataclass_fields__})


def load_job(spark: SparkSession, data_dir: str, job_nm: str) -> JobSpec:
    """Read one job definition (configuration, a single row) from ``extract_jobs``."""
    row = read_table(spark, data_dir, "extract_jobs").where(F.col("job_nm") == job_nm).first()
    if row is None:
        raise KeyError(f"unknown job {job_nm}")
    return _job(row)


def load_jobs(spark: SparkSession, data_dir: str) -> list[JobSpec]:
    """All job definitions: configuration, one row per job."""
    return [_job(r) for r in read_table(spark, data_dir, "extract_jobs").orderBy("job_nm").collect()]


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_calendar(read_table(spark, data_dir, "holiday_files"))


def resolve_pos_dt(spark: SparkSession, data_dir: str, run_date: _dt.date, offset: int) -> _dt.date:
    return shift_one_date(spark, run_date, offset, holidays(spark, data_dir))
