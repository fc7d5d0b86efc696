"""Dated file selection over real folders: pick a job's input files for a business date by name.

``append`` mode picks the numbered parts ``<base>_<yyyyMMdd>_part-<n>.<ext>``;
``replace`` mode picks exactly ``<base>_<yyyyMMdd>.<ext>``. Extensions match in
any case. Nothing selected fails the run.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession

from dropline.session import fs
from dropline.sources.files import MANIFEST_SCHEMA, manifest_rows


class NoInputFilesError(FileNotFoundError):
    """Raised when no input file matches a job's dated name pattern."""


def dated_name_pattern(base: str, pos_dt: _dt.date, extension: str, mode: str) -> re.Pattern:
    b, d, e = re.escape(base), pos_dt.strftime("%Y%m%d"), re.escape(extension)
    if mode == "append":
        return re.compile(rf"{b}_{d}_part-[0-9]+\.(?i:{e})")
    if mode == "replace":
        return re.compile(rf"{b}_{d}\.(?i:{e})")
    raise ValueError(f"unknown mode {mode}")


def select_dated_files(spark: SparkSession, folder: str, base: str, pos_dt: _dt.date, extension: str,
                       mode: str = "append") -> DataFrame:
    """Manifest of the folder's files matching the job's dated name; fails when nothing matches."""
    pat = dated_name_pattern(base, pos_dt, extension, mode)
    picked = [s for s in fs(spark).list_dir(folder) if not s.is_dir and pat.fullmatch(s.name.strip())]
    if not picked:
        raise NoInputFilesError(f"no {mode} input for {base} on {pos_dt} in {folder}")
    return spark.createDataFrame(manifest_rows(picked), MANIFEST_SCHEMA)
