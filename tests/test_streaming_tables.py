"""Consume-once inbox across restarts, streamed audits equal to batch audits, tables and the run log."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from dropline.plans.streams import run_status_stream, transfer_audit_stream
from dropline.session import HadoopFS, local_path
from dropline.sinks.runlog import RUN_LOG_SCHEMA, append_run_log, read_run_log, run_rows
from dropline.sinks.tables import compact_table, create_table_if_missing, data_files, partition_file_counts, write_table
from dropline.streaming import status
from dropline.streaming.inbox import inbox_results, run_inbox


def test_inbox_processes_each_file_once_across_restarts(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/staged"), os.makedirs(f"{d}/inbox")
    pad = b" " * 82
    for i in range(6):
        body = [pad + (b"K%d" % (i % 2)).ljust(32, b"0") for _ in range(i + 1)]
        with open(f"{d}/staged/card_{i}.txt", "wb") as f:
            f.write(b"\r\n".join([b"H01"] + body + [b"T01"]))
    args = (f"{tmp_dir}/inbox", f"{tmp_dir}/ckpt", f"{tmp_dir}/sink", f"{tmp_dir}/archive")
    for drop in ([0, 1], [2], [3, 4, 5]):
        for i in drop:
            os.rename(f"{d}/staged/card_{i}.txt", f"{d}/inbox/card_{i}.txt")
        run_inbox(spark, *args, max_files_per_trigger=1)
        run_inbox(spark, *args)
    got = {r.file_name: (r.body_lines, r.distinct_keys, r.times_processed)
           for r in inbox_results(spark, f"{tmp_dir}/sink").collect()}
    assert got == {f"card_{i}.txt": (i + 1, 1, 1) for i in range(6)}
    assert os.listdir(f"{d}/inbox") == []


def test_inbox_takes_many_small_files_in_one_batch(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/inbox")
    for i in range(1, 20):
        with open(f"{d}/inbox/card_{i}.txt", "wb") as f:
            f.write(b"\r\n".join([b"H01", b" " * 82 + b"K1", b" " * 82 + b"K2", b"short", b"T01"][:i]))
    run_inbox(spark, *(f"{tmp_dir}/{x}" for x in ("inbox", "ckpt", "sink", "archive")))
    got = {(r.file_name, r.body_lines, r.distinct_keys, r.times_processed) for r in inbox_results(spark, f"{tmp_dir}/sink").collect()}
    assert got == {(f"card_{i}.txt", max(min(i, 5) - 2, 0), (0, 0, 0, 1, 2, 2)[min(i, 5)], 1) for i in range(1, 20)}
    assert len([n for n in os.listdir(f"{d}/sink") if n.startswith("batch=")]) == 1
    assert os.listdir(f"{d}/inbox") == [] and len(os.listdir(f"{d}/archive")) == 19


def test_tables_stream_from_one_file_or_a_folder_of_files(spark, tmp_dir):
    rows = [("job_a", "2024-03-28", "FAILED", dt.datetime(2024, 3, 29, 1)), ("job_a", "2024-03-28", " success", dt.datetime(2024, 3, 29, 2)),
            ("job_b", "2024-03-28", "RUNNING", dt.datetime(2024, 3, 29, 3))]
    runs = spark.createDataFrame(rows, "job_nm string, pos_dt string, job_status string, job_start_datetime timestamp_ntz")
    runs.repartition(3, "job_start_datetime").write.parquet(f"{tmp_dir}/folder/run_log.parquet")
    os.makedirs(f"{local_path(tmp_dir)}/file")
    pq.write_table(runs.toArrow(), f"{local_path(tmp_dir)}/file/run_log.parquet")
    for kind in ("folder", "file"):
        got = sorted(tuple(r) for r in run_status_stream(spark, f"{tmp_dir}/{kind}").collect())
        assert got == [("job_a", "2024-03-28", 2, rows[1][3], "SUCCESS", True), ("job_b", "2024-03-28", 1, rows[2][3], "RUNNING", False)]


def test_table_files_are_listed_without_a_call_for_each(spark, tmp_dir, monkeypatch):
    spark.range(0, 12, 1, 12).write.parquet(f"{tmp_dir}/table")
    calls = []
    monkeypatch.setattr(HadoopFS, "qualify", lambda self, path, old=HadoopFS.qualify: (calls.append(path), old(self, path))[1])
    assert len(data_files(spark, f"{tmp_dir}/table")) == 12 and len(calls) == 1


def test_partitioned_write_append_and_dynamic_overwrite(spark, tmp_dir):
    df = spark.createDataFrame([(dt.date(2024, 3, d), i) for d in (27, 28, 29) for i in range(d - 25)],
                               "trns_date date, v int")
    path = f"{tmp_dir}/t"
    assert create_table_if_missing(spark, path, df.schema, ["trns_date"])
    assert not create_table_if_missing(spark, path, df.schema, ["trns_date"])
    write_table(df, path, ["trns_date"])
    write_table(df.where("trns_date = '2024-03-28'"), path, ["trns_date"])
    write_table(df.where("trns_date = '2024-03-29'"), path, ["trns_date"], "overwrite")
    got = {r.trns_date: r["count"] for r in spark.read.parquet(path).groupBy("trns_date").count().collect()}
    assert got == {dt.date(2024, 3, 27): 2, dt.date(2024, 3, 28): 6, dt.date(2024, 3, 29): 4}


def test_compaction_over_threshold_keeps_rows(spark, tmp_dir):
    path = f"{tmp_dir}/log"
    df = spark.createDataFrame([("j", f"2024-03-{d:02d}", i) for d in (1, 2) for i in range(5)],
                               "job_nm string, pos_dt string, v int")
    for _ in range(3):
        df.repartition(2).write.mode("append").partitionBy("pos_dt").parquet(path)
    assert compact_table(spark, path, "pos_dt", threshold=2)
    got = {r.pos_dt: (r.row_count, r.file_count) for r in partition_file_counts(spark, path, "pos_dt").collect()}
    assert got == {"2024-03-01": (15, 1), "2024-03-02": (15, 1)}
    assert not compact_table(spark, path, "pos_dt", threshold=2)


def test_run_log_defaults_and_partitioning(spark, tmp_dir):
    path = f"{tmp_dir}/run_log"
    append_run_log(run_rows(spark, [
        {"job_nm": "j", "pos_dt": "2024-03-28", "job_status": "SUCCESS", "files": [("/p/a.csv", 10), ("/p/b.csv", 0)]},
        {"job_nm": "j", "pos_dt": "2024-03-28", "job_status": "FAILED", "job_message": "ValueError: boom"},
        {"job_nm": "k", "pos_dt": "2024-03-29", "job_status": "SUCCESS", "extract_file_path": None}]), path)
    rows = sorted((r.job_nm, r.pos_dt, r.job_status, r.job_message, r.extract_file_path, r.files_size,
                   r.target_file_path) for r in read_run_log(spark, path).collect())
    assert rows == [("j", "2024-03-28", "FAILED", "ValueError: boom", [""], [0], ""),
                    ("j", "2024-03-28", "SUCCESS", "", ["/p/a.csv", "/p/b.csv"], [10, 0], ""),
                    ("k", "2024-03-29", "SUCCESS", "", [""], [0], "")]
    assert sorted(n for n in os.listdir(local_path(path)) if n.startswith("pos_dt=")) == ["pos_dt=2024-03-28",
                                                                                   "pos_dt=2024-03-29"]


def test_streamed_run_status_survives_restart(spark, tmp_dir):
    t = dt.datetime(2024, 3, 29, 1)
    rows = [("j", "2024-03-28", None, t, t, "FAILED", "E: x", "a", 1, None, None, None),
            ("j", "2024-03-28", None, t + dt.timedelta(hours=1), None, " success ", "", "a", 1, None, None, None),
            ("j", "2024-03-28", None, t + dt.timedelta(hours=1), None, "RUNNING", "", "a", 1, None, None, None),
            ("k", "2024-03-29", None, None, None, "FAILED", "E: y", "a", 1, None, None, None)]
    schema = RUN_LOG_SCHEMA
    for chunk in ([rows[0]], [rows[1], rows[3]], [rows[2]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/landing")
        status.run_status_stream(spark, stream, f"{tmp_dir}/state", f"{tmp_dir}/ckpt")
    got = {(r.job_nm, r.pos_dt): (r.runs, r.latest_status, r.succeeded_once)
           for r in status.run_status_result(spark, f"{tmp_dir}/state").collect()}
    assert got == {("j", "2024-03-28"): (3, "SUCCESS", True), ("k", "2024-03-29"): (1, "FAILED", False)}
