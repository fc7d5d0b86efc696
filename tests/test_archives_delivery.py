"""Archive expansion (nested folders, empty, corrupt and escaping members, nesting), decryption and delivery."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from dropline.operators.archives import ArchiveError, expand_nested, expand_to_table, list_archives, safe_member
from dropline.operators.decrypt import decrypt_files, decrypted_name, select_inputs
from dropline.session import local_path
from dropline.sinks import delivery
from dropline.sinks.delivery import copy_file, deliver_files, set_files_aside


def _zip(path: str, members: dict[str, bytes]) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        for n, b in members.items():
            zf.writestr(n, b)


def test_expand_valid_corrupt_and_escaping_archives(spark, tmp_dir):
    d = local_path(tmp_dir)
    _zip(f"{d}/good.zip", {"data/a.txt": b"l1\r\nl2\r\nl3", "data/sub/b.txt": b"x", "data/empty.txt": b""})
    _zip(f"{d}/escape.zip", {"ok.txt": b"fine", "../escape.txt": b"outside"})
    with open(f"{d}/corrupt.zip", "wb") as f:
        f.write(b"PK\x03\x04 this is not really a zip archive" * 10)
    rows, out = expand_to_table(spark, list_archives(spark, f"{tmp_dir}/*.zip"))
    ok = sorted((r.archive_name, r.member_path, r.size_bytes, r.line_count) for r in rows.where("status = 'ok'").collect())
    assert ok == [("good.zip", "data/a.txt", 10, 3), ("good.zip", "data/empty.txt", 0, 0),
                  ("good.zip", "data/sub/b.txt", 1, 1)]
    failed = sorted(r.archive_name for r in rows.where("status = 'failed'").collect())
    assert failed == ["corrupt.zip", "escape.zip"]
    assert not os.path.exists(os.path.join(local_path(out), "..", "escape.txt"))
    written = rows.where("archive_name = 'good.zip' and member_path = 'data/a.txt'").first().output_path
    assert written.startswith(out)
    with open(local_path(written), "rb") as f:
        assert f.read() == b"l1\r\nl2\r\nl3"


def test_safe_member():
    assert safe_member("a/b.txt") == "a/b.txt"
    assert safe_member("a/../b.txt") == "b.txt"
    assert safe_member("../x") is None and safe_member("/etc/x") is None and safe_member("a/../../x") is None


def test_nested_expansion_and_depth_limit(spark, tmp_dir):
    d = local_path(tmp_dir)
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as zf:
        zf.writestr("f.txt", b"abc")
    mid = io.BytesIO()
    with zipfile.ZipFile(mid, "w") as zf:
        zf.writestr("f.txt.zip", inner.getvalue())
        zf.writestr("top.txt", b"t")
    _zip(f"{d}/outer.zip", {"day.ZIP": mid.getvalue()})
    got = sorted((r.member_path, r.depth, r.size_bytes) for r in
                 expand_nested(spark, list_archives(spark, f"{tmp_dir}/outer.zip")).collect())
    assert got == [("outer.zip/day.ZIP/f.txt.zip/f.txt", 3, 3), ("outer.zip/day.ZIP/top.txt", 2, 1)]
    with pytest.raises(ArchiveError):
        expand_nested(spark, list_archives(spark, f"{tmp_dir}/outer.zip"), max_depth=2)


def test_decrypted_names(spark):
    df = spark.createDataFrame([("a.csv.gpg",), ("a.txt.GPG",), ("x.tar.gz.gpg",), ("plain.gpg",)], "n string")
    assert [r.o for r in df.select(decrypted_name(F.col("n")).alias("o")).collect()] == [
        "a_decrypted.csv", "a_decrypted.txt", "x.tar_decrypted.gz", "plain_decrypted"]


def test_decrypt_glob_wins_and_round_trip(spark, tmp_dir):
    d = local_path(tmp_dir)
    key = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
    plain = {"s1.txt": b"line1\nline2", "s2.csv": b"a|b\n1|2\n"}
    enc = spark.createDataFrame([(n, bytearray(b)) for n, b in plain.items()], "n string, b binary").select(
        "n", F.aes_encrypt("b", F.unhex(F.lit(key.hex())), F.lit("ECB"), F.lit("PKCS")).alias("e")).collect()
    os.makedirs(f"{d}/in", exist_ok=True)
    for r in enc:
        with open(f"{d}/in/{r.n}.gpg", "wb") as f:
            f.write(bytes(r.e))
    manifest = spark.createDataFrame([(f"{tmp_dir}/in/s1.txt.gpg",)], "file_location string")
    files = select_inputs(spark, glob=f"{tmp_dir}/in/*.gpg", manifest=manifest)
    keys = spark.createDataFrame([("cards", bytearray(key))], "system string, key binary")
    out = {r.source_name: r for r in decrypt_files(files, keys, F.lit("cards"), f"{tmp_dir}/out").collect()}
    assert set(out) == {"s1.txt.gpg", "s2.csv.gpg"}
    assert out["s2.csv.gpg"].output_name == "s2_decrypted.csv"
    assert out["s2.csv.gpg"].sha256 == hashlib.sha256(plain["s2.csv"]).hexdigest()
    assert out["s1.txt.gpg"].line_count == 2
    assert out["s1.txt.gpg"].output_path.endswith("/s1_decrypted.txt")
    with open(local_path(out["s1.txt.gpg"].output_path), "rb") as f:
        assert f.read() == plain["s1.txt"]


def test_delivery_is_idempotent_and_keeps_zero_byte_files(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/src/x", exist_ok=True)
    for name, size in (("a.csv", 1598), ("x/b.ctl", 0)):
        with open(f"{d}/src/{name}", "wb") as f:
            f.write(b"z" * size)
    manifest = spark.createDataFrame([(f"{tmp_dir}/src/{n}", f"{tmp_dir}/dst/{n}") for n in ("a.csv", "x/b.ctl")]
                                     + [(f"{tmp_dir}/src/missing.csv", f"{tmp_dir}/dst/missing.csv")],
                                     "file_path string, target_path string")
    first = sorted((r.file_path.rsplit("/", 1)[-1], r.source_size, r.target_size, r.status)
                   for r in deliver_files(manifest).collect())
    again = sorted((r.file_path.rsplit("/", 1)[-1], r.source_size, r.target_size, r.status)
                   for r in deliver_files(manifest).collect())
    assert first == again == [("a.csv", 1598, 1598, "Completed"), ("b.ctl", 0, 0, "Completed"),
                              ("missing.csv", None, None, "Failed")]
    assert os.path.exists(f"{d}/src/a.csv")
    done = manifest.where("file_path like '%a.csv'")
    for _ in range(2):  # the step may be repeated
        assert [r.in_use for r in set_files_aside(done).collect()] == [False]
    assert not os.path.exists(f"{d}/src/a.csv") and os.path.exists(f"{d}/dst/a.csv")
    assert [n.rsplit("-", 1)[-1] for n in os.listdir(f"{d}/src") if n.startswith(".superseded-")] == ["a.csv"]


def test_refused_copies_are_tried_again_and_leave_no_partial_file(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/src")
    for name in ("0", "2", "9"):
        with open(f"{d}/src/{name}", "w") as f:
            f.write("x" * 10)

    def refusing(source, target):
        # Made up for the test: the target refuses as many copies as the file's name says.
        tries = f"{source}.tries"
        with open(tries, "a") as f:
            f.write("x")
        if os.path.getsize(tries) <= int(source.rsplit("/", 1)[-1]):
            raise OSError("refused")
        copy_file(source, target)

    manifest = spark.createDataFrame([(f"{d}/src/{n}", f"{d}/dst/{n}") for n in ("0", "2", "9")],
                                     "file_path string, target_path string")
    got = sorted((r.file_path[-1], r.status, r.attempts) for r in deliver_files(manifest, wait=0, copy=refusing).collect())
    assert got == [("0", "Completed", 1), ("2", "Completed", 3), ("9", "Failed", 5)]
    assert sorted(os.listdir(f"{d}/dst")) == ["0", "2"]


def test_a_delivered_source_is_read_once(tmp_path, monkeypatch):
    source, target, read, digest = f"{tmp_path}/a", f"{tmp_path}/new/folder/a", [], delivery._digest
    with open(source, "wb") as f:
        f.write(bytes(range(250)) * 1000)
    monkeypatch.setattr(delivery, "_digest", lambda filesystem, path: read.append(path) or digest(filesystem, path))
    assert delivery.deliver_one(source, target, copy_file, 5, 0) == (source, target, 250_000, 250_000, "Completed", "", 1)
    assert read == [target]
    # Made up for the test: a copy that alters the file is no delivery, whether or not it says what it read.
    for sent in (None, (250_000, digest(*delivery._arrow_fs(source))[1])):
        def altering(_, there, sent=sent):
            with open(there, "wb") as f:
                f.write(b"x" * 250_000)
            return sent
        assert delivery.deliver_one(source, target, altering, 2, 0)[4:] == ("Failed", "size or digest differs", 2)


def test_inbound_preparation_unzips_decrypts_and_builds_key_file(spark, tmp_dir):
    from dropline.operators.keys import KeyTableService
    from dropline.plans.common import JobSpec
    from dropline.plans.inbound import inbound_preparation
    import datetime as dt
    d = local_path(tmp_dir)
    key = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
    # Made-up card key file: a header carrying a share key at offset 66, one body line and a trailer.
    header = b"H01" + b" " * 62 + b"S" * 32
    text = b"\r\n".join([header, b"D01" + b" " * 79 + b"K" * 32, b"T010000000001"])
    enc = spark.createDataFrame([(bytearray(text),)], "b binary").select(
        F.aes_encrypt("b", F.unhex(F.lit(key.hex())), F.lit("ECB"), F.lit("PKCS")).alias("e")).first().e
    _zip(f"{d}/in.zip", {"cardkey_20240328_1.txt.gpg": bytes(enc)})
    vault = spark.createDataFrame([("S" * 32, "0123456789abcdef0123456789abcdef")], "wrapped_key string, clear_key string")
    job = JobSpec("inbnd_hdr", "cards", "archive", "cardkey", "cardkey_header", None, 10, "key", "|", "MINIMAL",
                  True, False, False, 0, 0, 1, "header")
    keys = spark.createDataFrame([("cards", bytearray(key))], "system string, key binary")
    run = inbound_preparation(spark, f"{tmp_dir}/in.zip", job, dt.date(2024, 3, 28), dt.date(2024, 3, 29),
                              KeyTableService(vault), f"{tmp_dir}/work", f"{tmp_dir}/lake", keys, F.lit("cards"))
    assert run.status == "SUCCESS"
    rows = run.key_table.collect()
    assert len(rows) == 1 and rows[0].encrypted_key is not None and rows[0].data_file_name == "cardkey_header_20240328.key"
    names = sorted(r.file_location.rsplit("/", 1)[-1] for r in run.manifest.collect())
    assert names == ["cardkey_20240328_1_decrypted.txt", "cardkey_header_20240328.key"]
    assert all(r.status == "Completed" for r in run.delivered.collect())
    missing = inbound_preparation(spark, f"{tmp_dir}/in.zip", job, dt.date(2024, 3, 28), dt.date(2024, 3, 29),
                                  KeyTableService(vault.limit(0)), f"{tmp_dir}/work2", None, keys, F.lit("cards"))
    assert missing.status == "FAILED" and not os.path.exists(f"{d}/work2/keys/cardkey_header_20240328.key")
