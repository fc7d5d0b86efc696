"""Jobs that are stopped half-way lose nothing, and names that resemble each other don't mix."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from dropline.functions.render import timestamp_text
from dropline.operators.archives import expand_archives
from dropline.operators.decrypt import decrypt_files
from dropline.plans.transfers import whole_second
from dropline.session import fs, local_path
from dropline.sinks import tables
from dropline.sinks.delivery import deliver_files, set_files_aside
from dropline.streaming import inbox


def test_file_without_a_key_fails_the_run(spark, tmp_dir):
    files = spark.createDataFrame([("/in/a.gpg", bytearray(b"x" * 16))], "path string, content binary")
    keys = spark.createDataFrame([("cards", bytearray(b"k" * 16))], "system string, key binary")
    with pytest.raises(Exception, match="no key"):
        decrypt_files(files, keys, F.lit("loans"), f"{tmp_dir}/out").collect()


@pytest.mark.parametrize("stopped", ["before the files move", "while they move"])
def test_inbox_counts_each_file_once_after_a_stop(spark, tmp_dir, monkeypatch, stopped):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/inbox")
    for i in range(4):
        with open(f"{d}/inbox/card_{i}.txt", "wb") as f:
            f.write(b"H01\r\nbody\r\nT01")
    args = (f"{tmp_dir}/inbox", f"{tmp_dir}/ckpt", f"{tmp_dir}/sink", f"{tmp_dir}/archive")
    real, moved = inbox.archive_committed, []

    def stop(*a):
        if os.path.exists(f"{d}/ckpt/commits/0"):
            if stopped == "while they move":
                os.rename(f"{d}/inbox/card_0.txt", f"{d}/archive/card_0.txt")
            moved.append(1)
            raise KeyboardInterrupt
    monkeypatch.setattr(inbox, "archive_committed", stop)
    with pytest.raises(KeyboardInterrupt):
        inbox.run_inbox(spark, *args)
    monkeypatch.setattr(inbox, "archive_committed", real)
    inbox.run_inbox(spark, *args)
    got = [(r.file_name, r.times_processed) for r in inbox.inbox_results(spark, f"{tmp_dir}/sink").orderBy("file_name").collect()]
    assert moved and got == [(f"card_{i}.txt", 1) for i in range(4)]
    assert os.listdir(f"{d}/inbox") == [] and len([n for n in os.listdir(f"{d}/archive") if n.endswith("txt")]) == 4


@pytest.mark.parametrize("moves", [0, 1, 5, 9])
def test_compaction_keeps_rows_when_it_is_stopped(spark, tmp_dir, monkeypatch, moves):
    path = f"{tmp_dir}/log"
    rows = [(i, f"2024-03-0{i % 2 + 1}") for i in range(60)]
    for _ in range(2):
        spark.createDataFrame(rows, "v int, pos_dt string").repartition(2).write.mode("append").partitionBy("pos_dt").parquet(path)
    real, left = type(fs(spark)).rename, [moves]

    def rename(self, a, b):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        real(self, a, b)
    monkeypatch.setattr(type(fs(spark)), "rename", rename)
    with pytest.raises(KeyboardInterrupt):
        tables.compact_table(spark, path, "pos_dt", 2, 3)
    monkeypatch.setattr(type(fs(spark)), "rename", real)
    tables.compact_table(spark, path, "pos_dt", 2, 3)
    spark.catalog.refreshByPath(path)
    got = {r.pos_dt: (r.row_count, r.file_count) for r in tables.partition_file_counts(spark, path, "pos_dt").collect()}
    assert got == {"2024-03-01": (60, 3), "2024-03-02": (60, 3)}


def test_archives_of_one_name_and_damaged_ones(spark, tmp_dir):
    d = local_path(tmp_dir)
    for folder in "abc":
        os.makedirs(f"{d}/{folder}")
        with zipfile.ZipFile(f"{d}/{folder}/inner.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("x.txt", folder * 5000)
    with open(f"{d}/c/inner.zip", "r+b") as f:  # made-up damage inside the compressed bytes
        f.seek(38)
        f.write(b"\xff" * 8)
    paths = spark.createDataFrame([(f"{d}/{x}/inner.zip",) for x in "abc"], "path string")
    got = {r.archive_path[-11]: r for r in expand_archives(paths, f"{tmp_dir}/out").collect()}
    assert (got["a"].status, got["b"].status, got["c"].status) == ("ok", "ok", "failed")
    assert open(local_path(got["a"].output_path)).read(1) == "a" and open(local_path(got["b"].output_path)).read(1) == "b"


def test_second_try_of_a_finished_move_is_complete(spark, tmp_dir):
    d = local_path(tmp_dir)
    with open(f"{d}/a.csv", "w") as f:
        f.write("x")
    manifest = spark.createDataFrame([(f"{d}/a.csv", f"{d}/to/a.csv")], "file_path string, target_path string")
    for _ in range(2):
        assert [r.status for r in deliver_files(manifest).collect()] == ["Completed"]
        assert [r.in_use for r in set_files_aside(manifest).collect()] == [False]


def test_zone_less_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (spark.sql("select timestamp_ntz'2024-03-10 02:30:00.25' t")
               .select(whole_second(F.col("t")).alias("s"), timestamp_text(F.col("t")).alias("x")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.s, row.x) == (dt.datetime(2024, 3, 10, 2, 30), "2024-03-10 02:30:00.250000")
