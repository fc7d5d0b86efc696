"""Key collection and key tables for inbound card files.

Keys are collected from the body records (distinct values of the key field) or
from the header of the first file. Each distinct key is unwrapped once by a key
service: a table of ``(wrapped_key, clear_key)`` joined on the key, or a
caller-supplied function applied to batches of distinct keys inside tasks. The
clear key is re-encrypted in the same projection and never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.functions.crypto import rewrap_key
from dropline.functions.dates import first_eight_digit_run
from dropline.sources.fixed_width import (CARD_BODY_KEY, CARD_HEADER_KEY, FieldSpec, decode_line, slice_field,
                                          strip_header_trailer)


class KeyUnwrapError(RuntimeError):
    """Raised when a key needed for a key file cannot be unwrapped."""


class KeyService:
    """Unwraps distinct wrapped keys into ``(wrapped_key, clear_key)`` rows."""

    def unwrap(self, keys: DataFrame) -> DataFrame:
        raise NotImplementedError


class KeyTableService(KeyService):
    """A key service backed by a table of wrapped and clear keys; unknown keys get a null clear key."""

    def __init__(self, table: DataFrame, wrapped_col: str = "wrapped_key", clear_col: str = "clear_key"):
        self._t = table.select(F.col(wrapped_col).alias("wrapped_key"), F.col(clear_col).alias("clear_key"))

    def unwrap(self, keys: DataFrame) -> DataFrame:
        return keys.select("wrapped_key").join(self._t, "wrapped_key", "left")


class FunctionKeyService(KeyService):
    """A caller-supplied unwrap function (wrapped key -> clear key or None), run in tasks on key batches."""

    def __init__(self, fn: Callable[[str], str | None]):
        self._fn = fn

    def unwrap(self, keys: DataFrame) -> DataFrame:
        from dropline.session import ship_package
        ship_package(keys.sparkSession)
        fn = self._fn

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield pd.DataFrame({"wrapped_key": pdf["wrapped_key"],
                                    "clear_key": [fn(k) for k in pdf["wrapped_key"]]})

        return keys.select("wrapped_key").mapInPandas(run, "wrapped_key string, clear_key string")


def with_text(lines: DataFrame, encoding: str = "windows-1252") -> DataFrame:
    return lines.withColumn("text", decode_line(F.col("line"), encoding))


def body_keys(lines: DataFrame, header_rows: int = 1, footer_rows: int = 1,
              key: FieldSpec = CARD_BODY_KEY) -> DataFrame:
    """(file_name, line_no, file_date, wrapped_key) for every body line holding a key."""
    body = with_text(strip_header_trailer(lines, header_rows, footer_rows))
    return (body.select("file_name", "line_no", first_eight_digit_run(F.col("file_name")).alias("file_date"),
                        slice_field(F.col("text"), key).alias("wrapped_key"))
            .where(F.col("wrapped_key").isNotNull()))


def header_keys(lines: DataFrame, key: FieldSpec = CARD_HEADER_KEY, require_h01: bool = False) -> DataFrame:
    """(file_name, line_no, file_date, wrapped_key) from line 1 of every file."""
    first = with_text(lines.where(F.col("line_no") == 1))
    if require_h01:
        first = first.where(F.col("text").startswith("H01"))
    return (first.select("file_name", "line_no", first_eight_digit_run(F.col("file_name")).alias("file_date"),
                         slice_field(F.col("text"), key).alias("wrapped_key"))
            .where(F.col("wrapped_key").isNotNull()))


def first_file_per_date(lines: DataFrame) -> DataFrame:
    """The smallest file name (byte order) of every file date."""
    files = lines.select("file_name").distinct().withColumn("file_date", first_eight_digit_run(F.col("file_name")))
    return files.groupBy("file_date").agg(F.min("file_name").alias("file_name"))


def build_key_table(date_keys: DataFrame, service: KeyService, date_text: Column) -> DataFrame:
    """Join (date, wrapped_key) rows to the unwrapped keys and re-encrypt under the date key.

    ``date_keys`` holds one row per date and key; the service sees each distinct
    key once, whatever the number of dates.
    """
    distinct = date_keys.select("wrapped_key").distinct()
    clear = service.unwrap(distinct)
    joined = date_keys.join(clear, "wrapped_key", "left")
    return joined.withColumn("encrypted_key", F.when(F.col("clear_key").isNotNull(),
                                                     rewrap_key(F.col("clear_key"), date_text))).drop("clear_key")
