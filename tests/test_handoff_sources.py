"""Lake hand-off over real folders, dated file selection, control-file layouts, JDBC options and quarantine."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dropline.plans.cards import quarantine_failed_trailers
from dropline.plans.handoff import hand_off_folders
from dropline.session import HadoopFS, local_path
from dropline.sinks.control import write_file_derived_control
from dropline.sources.dated_files import NoInputFilesError, select_dated_files

POS = dt.date(2024, 3, 28)


def _write(path: str, size: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(b"r" * size)


def test_handoff_counts_records_and_runs_again(spark, tmp_dir):
    """Made-up deliveries: two parts with a header each beside files that aren't delivered, and an older part at the target."""
    d = local_path(tmp_dir)
    files = {"src/cards/txn_daily_20240328_part-0.csv": "id\n1\n2\n3\n", "src/cards/txn_daily_20240328_part 1+é.csv": "id\n4",
             "src/cards/txn_daily_20240328_part-2.csv": "", "src/cards/txn_daily_20240328.ctl": "x", "src/cards/txn_daily_20240328_part-3.csv.tmp": "x\ny\nz",
             "dst/cards/txn_daily_20240328_part-5.csv": "id\n9", "dst/cards/other_20240328.csv": "id\n8"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{d}/{name}"), exist_ok=True)
        with open(f"{d}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    bases = spark.createDataFrame([("txn_daily",)], "base string")
    parts = ["txn_daily_20240328_part 1+é.csv", "txn_daily_20240328_part-0.csv", "txn_daily_20240328_part-2.csv"]
    for _ in range(2):
        outcome = hand_off_folders(spark, f"{tmp_dir}/src", f"{tmp_dir}/dst", bases, dt.date(2024, 3, 29)).collect()
        assert [(r.folder, r.status, r.source_files) for r in outcome] == [("cards", "delivered", parts)]
        assert sorted(n for n in os.listdir(f"{d}/dst/cards") if not n.startswith(".")) == ["other_20240328.csv", "txn_daily_20240328.ctl", *parts]
        with open(f"{d}/dst/cards/txn_daily_20240328.ctl", encoding="utf-8") as f:
            assert f.read().split("\n")[1] == "20240328|20240329|4|" + ",".join(parts)


def test_dated_file_selection_modes(spark, tmp_dir):
    d = local_path(tmp_dir)
    for n in ("txn_daily_20240328_part-0.CSV", "txn_daily_20240328_part-12.csv", "txn_daily_20240328.csv",
              "card_bal_20240328.dat", "card_bal_20240328_part-0.dat"):
        _write(f"{d}/{n}", 1)
    app = sorted(r.file_location.rsplit("/", 1)[-1] for r in
                 select_dated_files(spark, tmp_dir, "txn_daily", POS, "csv", "append").collect())
    assert app == ["txn_daily_20240328_part-0.CSV", "txn_daily_20240328_part-12.csv"]
    rep = [r.file_location.rsplit("/", 1)[-1] for r in
           select_dated_files(spark, tmp_dir, "card_bal", POS, "dat", "replace").collect()]
    assert rep == ["card_bal_20240328.dat"]
    with pytest.raises(NoInputFilesError):
        select_dated_files(spark, tmp_dir, "branch", POS, "csv", "replace")


def test_file_derived_control_layout(spark, tmp_dir):
    recs = spark.createDataFrame([("20240328", 5, 2, "a_20240328.txt,b_20240328.txt")],
                                 "date_of_data string, number_of_records bigint, file_count bigint, "
                                 "source_file_name string")
    path = write_file_derived_control(spark, recs, "20240329", f"{tmp_dir}/x.ctl")
    with open(local_path(path), "rb") as f:
        assert f.read() == (b'"date_of_data"|"date_of_generated_data"|"number_of_records"|"source_file_name"\n'
                            b'"20240328"|"20240329"|"5"|"a_20240328.txt,b_20240328.txt"\n')
    with pytest.raises(FileNotFoundError):
        write_file_derived_control(spark, recs.limit(0), "20240329", f"{tmp_dir}/y.ctl")


def test_quarantine_keeps_failed_files_out(spark, tmp_dir):
    rows = [("ok.txt", 1, b"H01"), ("ok.txt", 2, b"D01"), ("ok.txt", 3, b"T010000000001"),
            ("bad.txt", 1, b"H01"), ("bad.txt", 2, b"D01"), ("bad.txt", 3, b"T010000000009")]
    lines = spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in rows], "file_name string, line_no int, line binary")
    good = quarantine_failed_trailers(spark, lines, f"{tmp_dir}/q")
    assert {r.file_name for r in good.collect()} == {"ok.txt"}
    assert {r.file_name for r in spark.read.parquet(f"{tmp_dir}/q").collect()} == {"bad.txt"}


def test_jdbc_partitioned_read_needs_bounds(spark):
    from dropline.sources.jdbc import jdbc_query
    with pytest.raises(ValueError):
        jdbc_query(spark, "jdbc:none", "SELECT 1", partition_column="id")


def test_invalid_source_query_fails(spark, sf001):
    from dropline.plans.purchase_refs import purref_dated_query, purref_source_read
    with pytest.raises(Exception):
        purref_source_read(spark, sf001, "SELEC * FROM purchase_ref_view")
    with pytest.raises(Exception):
        purref_source_read(spark, sf001, "SELECT no_such_column FROM purchase_ref_view")
    assert purref_dated_query(spark, sf001).count() == spark.read.parquet(f"{sf001}/purchase_refs.parquet") \
        .where("trns_date = DATE'2024-03-28'").count()


def test_dated_query_filter_reaches_the_scan(spark, sf001):
    from dropline.plans.purchase_refs import purref_dated_query
    plan = purref_dated_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trns_date), EqualTo(trns_date,2024-03-28)]" in plan
    assert "remark" not in plan.split("ReadSchema:")[1]


def test_handoff_lists_folders_and_counts_lines_in_tasks(spark, tmp_dir, monkeypatch):
    root = local_path(tmp_dir)
    for name, text in {"a/b/base_20240328_1.csv": "h\nx\ny", "a/b/base_20240328_2.csv": "", "a/.hidden": "x", "top_20240328.csv": "h\n"}.items():
        os.makedirs(os.path.dirname(f"{root}/source/{name}"), exist_ok=True)
        with open(f"{root}/source/{name}", "w") as f:
            f.write(text)
    monkeypatch.setattr(HadoopFS, "list_files", lambda *_: pytest.fail("listed by the driver"))
    bases = spark.createDataFrame([("base",), ("top",)], "base string")
    done = hand_off_folders(spark, f"{tmp_dir}/source", f"{tmp_dir}/target", bases, dt.date(2024, 3, 29))
    assert sorted((r.folder, r.prefix, r.status, len(r.source_files)) for r in done.collect()) == [
        ("", "top_20240328", "delivered", 1), ("a/b", "base_20240328", "delivered", 2)]
    with open(f"{root}/target/a/b/base_20240328.ctl") as f:
        assert f.read().split("\n")[1] == "20240328|20240329|2|base_20240328_1.csv,base_20240328_2.csv"
