"""Many dates and jobs at once: one failure stops no other; arrivals and rows added in between aren't lost."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from dropline.operators.keys import KeyTableService
from dropline.plans.common import JobSpec
from dropline.plans.key_files import key_file_statuses, run_key_file_days
from dropline.plans.inbound_days import InboundPlaces, inbound_files_in_place, prepare_inbound_days
from dropline.plans.late_dates import delivered_dates, reextract_late_dates
from dropline.session import fs, local_path
from dropline.sinks import tables
from dropline.sinks.runlog import read_run_log
from dropline.streaming.inbox import inbox_results, run_inbox


def job(name: str, **changes) -> JobSpec:
    plain = dict(job_nm=name, area_nm="area", source_kind="sql", source_name=name, base_file_name=name, part_suffix="part", batch_size=2,
                 file_extension="csv", delimiter="|", quoting="ALL", with_header=True, allow_zero_record=True, allow_zero_file=True,
                 date_offset=0, header_rows=1, footer_rows=1, key_section="body")
    return JobSpec(**plain | changes)


def card_file(count: int, keys: list[str], trailer: str | None = None) -> bytes:
    """A made-up inbound card file."""
    lines = ["H01"] + [f"D01{' ' * 79}{k.ljust(32)}" for k in keys[:1] * (count - len(keys)) + keys]
    return "\n".join([*lines, trailer if trailer is not None else f"T01{count:010d}"]).encode("windows-1252")


def test_bad_inbound_files_go_to_quarantine_and_stop_no_other(spark, tmp_dir):
    """All file contents and keys are made up for the test."""
    d, key = local_path(tmp_dir), b"0123456789abcdef"
    good, other = card_file(3, ["K1", "K2"]), card_file(1, ["K1"])
    files = {("one", "a/card_20240328_1.txt.gpg"): good, ("one", "b/card_20240328_1.txt.gpg"): other, ("one", "card_20240328_2.txt.gpg"): card_file(2, ["K1"], "T010000000009"),
             ("one", "card_20240328_3.txt.gpg"): card_file(2, ["K9"]), ("two", "card_20240329_1.txt.gpg"): card_file(2, ["K1", "K9"]), ("two", "nodate.txt.gpg"): good}
    rows = [(z, m, bytearray(c)) for (z, m), c in files.items()]
    sealed = spark.createDataFrame(rows, "z string, m string, c binary").select("z", "m", F.aes_encrypt("c", F.lit(key), F.lit("ECB"), F.lit("PKCS")).alias("c")).collect()
    os.makedirs(f"{d}/in")
    for z in ("one", "two"):
        with zipfile.ZipFile(f"{d}/in/{z}.zip", "w") as archive:
            for r in sealed:
                if r.z == z:
                    archive.writestr(r.m, bytes(r.c))
            archive.writestr(f"card_20240328_{z}.txt.gpg", b"not encrypted")
    with open(f"{d}/in/three_20240330.zip", "wb") as f:
        f.write(b"damaged on purpose")
    vault = spark.createDataFrame([("K1", "a" * 32), ("K2", "b" * 32)], "wrapped_key string, clear_key string")
    places = InboundPlaces(f"{tmp_dir}/target", f"{tmp_dir}/quarantine", f"{tmp_dir}/log")
    keys = spark.createDataFrame([("cards", bytearray(key))], "system string, key binary")
    found = prepare_inbound_days(spark, f"{tmp_dir}/in/*.zip", "cards", keys, KeyTableService(vault), job("keys", file_extension="key", part_suffix=None), places, dt.datetime(2024, 4, 1))
    assert sorted((r.file_name, r.reason or "") for r in found.collect()) == [
        ("card_20240328_1_decrypted.txt", ""), ("card_20240328_1_decrypted.txt", ""), ("card_20240328_2_decrypted.txt", "trailer missing or wrong"),
        ("card_20240328_3_decrypted.txt", "key can't be unwrapped"), ("card_20240328_one.txt.gpg", "not decrypted"), ("card_20240328_two.txt.gpg", "not decrypted"),
        ("card_20240329_1_decrypted.txt", "key can't be unwrapped"), ("nodate_decrypted.txt", "no date in its name"), ("three_20240330.zip", "archive not expanded")]
    there = [tuple(r)[1:] for r in inbound_files_in_place(spark, places).where("place = 'target'").collect()]
    assert sorted(there, key=repr) == sorted([("card_20240328_1_decrypted.txt", 5, hashlib.sha256(good).hexdigest()), ("card_20240328_1_decrypted.txt", 3, hashlib.sha256(other).hexdigest()),
                                              ("keys_20240328.key", 2, None)], key=repr)
    log = {r.pos_dt: (r.job_status, r.job_message, len(r.extract_file_path)) for r in read_run_log(spark, places.run_log).collect()}
    assert log == {"2024-03-28": ("SUCCESS", "4 files in quarantine", 3), "2024-03-29": ("SUCCESS", "1 files in quarantine", 1),
                   "2024-03-30": ("SUCCESS", "1 files in quarantine", 1), "undated": ("SUCCESS", "1 files in quarantine", 1)}


def test_rows_added_after_a_stopped_compaction_stay(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/log"
    add = lambda n: spark.createDataFrame([(i, "2024-03-01") for i in range(n)], "v int, pos_dt string").repartition(3).write.mode("append").partitionBy("pos_dt").parquet(path)
    add(60)
    real = tables._swap_in
    monkeypatch.setattr(tables, "_swap_in", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        tables.compact_table(spark, path, "pos_dt", 2)
    monkeypatch.setattr(tables, "_swap_in", real)
    add(25)
    tables.compact_table(spark, path, "pos_dt", 2)
    spark.catalog.refreshByPath(path)
    assert [tuple(r)[1:] for r in tables.partition_file_counts(spark, path, "pos_dt").collect()] == [(85, 1)]


def test_a_file_sent_again_under_its_name_is_processed(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/inbox")
    args = (f"{tmp_dir}/inbox", f"{tmp_dir}/ckpt", f"{tmp_dir}/sink", f"{tmp_dir}/archive")
    for lines in (1, 2, 3):
        with open(f"{d}/inbox/card.txt", "wb") as f:
            f.write(b"\r\n".join([b"H01", *[b"body"] * lines, b"T01"]))
        run_inbox(spark, *args)
    assert sorted(r.body_lines for r in spark.read.parquet(args[2]).collect()) == [1, 2, 3]
    assert [r.times_processed for r in inbox_results(spark, args[2]).collect()] == [3]
    assert len([n for n in os.listdir(f"{d}/archive") if n.endswith("card.txt") and not n.startswith(".")]) == 3


def card_lines(files: dict[str, list[str]]) -> list[tuple[str, int, bytearray]]:
    """Made-up card files: a header, one line for each key at its place, and a trailer."""
    return [(name, i, bytearray(line.encode())) for name, keys in files.items()
            for i, line in enumerate(["H01", *["D01" + " " * 79 + key for key in keys], "T01"], 1)]


def test_key_files_of_all_days(spark, tmp_dir):
    """Made-up keys; on the second run the service has lost one."""
    a, b, c = ("A" * 32, "B" * 32, "C" * 32)
    files = {"k_20240301.txt": [a, b, a], "k_20240301_2.txt": [b], "k_20240302.txt": [c, "", a], "k_20240303.txt": [""], "undated.txt": [c]}
    lines = spark.createDataFrame(card_lines(files), "file_name string, line_no int, line binary")
    clear = "0123456789abcdef" * 2
    spec, out = job("keys", file_extension="key", allow_zero_record=False), f"{tmp_dir}/keys"
    empty = ("2024-03-03", 0, 0, "FAILED", "EmptyResultError: no keys for 2024-03-03", None)
    good = [("2024-03-01", 2, 0, "SUCCESS", "", "keys_20240301.key"), ("2024-03-02", 2, 0, "SUCCESS", "", "keys_20240302.key"), empty]
    lost = [good[0], ("2024-03-02", 2, 1, "FAILED", "KeyUnwrapError: 1 key(s) cannot be unwrapped for 2024-03-02", None), empty]
    for run, (known, expected) in enumerate((([a, b, c, c], good), ([a, b], lost))):
        service = KeyTableService(spark.createDataFrame([(k, clear) for k in known], "wrapped_key string, clear_key string"))
        days = run_key_file_days(spark, lines, service, spec, out, f"{tmp_dir}/log-{run}", dt.datetime(2024, 3, 4))
        assert sorted(map(tuple, key_file_statuses(spark, days, out, f"{tmp_dir}/log-{run}").collect())) == expected
    with open(local_path(f"{out}/20240301/keys_20240301.key")) as f:
        text = f.read()
    assert len(text.splitlines()) == 3 and clear not in text


def test_plans_do_not_show_the_key_of_a_date(spark):
    from dropline.plans.cards import body_key_file
    lines = spark.createDataFrame(card_lines({"k_20240301.txt": ["A" * 32]}), "file_name string, line_no int, line binary")
    service = KeyTableService(spark.createDataFrame([("A" * 32, "0123456789abcdef" * 2)], "wrapped_key string, clear_key string"))
    table = body_key_file(spark, lines, service, dt.date(2024, 3, 1), dt.date(2024, 3, 2), 1, 1, "x.key")
    assert hashlib.sha256(b"2024-03-01").hexdigest() not in table._jdf.queryExecution().toString().lower()
    assert table.count() == 1 and table.first().encrypted_key


def test_late_dates_are_delivered_again(spark, tmp_dir):
    """Made-up rows: the first date has a late one; a second run with another late row replaces the first one's files."""
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [(1, first, first), (2, first, dt.date(2024, 3, 3)), (3, first, None), (4, second, dt.date(2024, 3, 3)), (4, second, None)]
    spec, target = job("refs"), f"{tmp_dir}/target"

    def run(rows):
        source = spark.createDataFrame(rows, "id int, day date, changed date")
        reextract_late_dates(spark, source, "day", "changed", spec, f"{tmp_dir}/out", target, f"{tmp_dir}/log", dt.datetime(2024, 3, 9))
        return sorted(map(tuple, delivered_dates(spark, target, spec, source.columns).collect()))

    assert run(rows) == [(first, 2, 3, 3)]
    assert run([*rows[3:], (5, second, dt.date(2024, 3, 8))]) == [(first, 2, 3, 3), (second, 2, 3, 3)]
    assert run(rows[:2]) == [(first, 1, 2, 2), (second, 2, 3, 3)]
    log = read_run_log(spark, f"{tmp_dir}/log").collect()
    assert len(log) == 3 and {(r.job_status, r.extract_file_path[0].rsplit(".", 1)[1]) for r in log} == {("SUCCESS", "ctl")}


def test_a_days_key_file_is_logged(spark, sf001, tmp_dir):
    from dropline.plans.cards import cardkey_body_key_file
    table = cardkey_body_key_file(spark, sf001, work_dir=tmp_dir)
    run, = read_run_log(spark, f"{tmp_dir}/run_log").collect()
    failed = table.where("encrypted_key is null").count() > 0
    assert (run.job_status, run.extract_file_path[0].endswith(".key")) == (("FAILED", False) if failed else ("SUCCESS", True))
