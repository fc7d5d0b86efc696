"""Queries without reference SQL checked row by row against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from dropline.plans import cards, documents, extracts, purchase_refs, runs, transfers
from test_render import expected_line

FOLDERS = ["sf0.01", "odd"]


def _table(data_root, folder, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def _val(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_ragged_flatten(spark, data_root, folder):
    docs = _table(data_root, folder, "campaign_docs")
    want = {}
    for doc_id, text in zip(docs.doc_id, docs.doc):
        d = json.loads(text)
        row = []
        for c in documents.RAGGED_COLUMNS:
            if c not in d:
                row.append("")
            elif d[c] is None:
                row.append(None)
            elif isinstance(d[c], str):
                row.append(d[c])
            else:
                row.append(json.dumps(d[c], separators=(",", ":"), ensure_ascii=False))
        want[doc_id] = tuple(row)
    got = {r.doc_id: tuple(r)[1:] for r in documents.ragged_document_flatten(spark, os.path.join(data_root, folder))
           .collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_doc_scan(spark, data_root, folder):
    docs = _table(data_root, folder, "campaign_docs")
    got = {r.doc_id: r for r in documents.campaign_doc_scan(spark, os.path.join(data_root, folder)).collect()}
    assert len(got) == len(docs)
    for doc_id, text in zip(docs.doc_id, docs.doc):
        d, r = json.loads(text), got[doc_id]
        assert r.parsed and r.oid == d["_id"]["$oid"]
        assert (r.campaign_id, r.cis_id, r.campaign_name, r.pos_dt) == tuple(
            d.get(k) for k in ("campaign_id", "cis_id", "campaign_name", "pos_dt"))
        c = (d.get("created_at") or {}).get("$date") if isinstance(d.get("created_at"), dict) else None
        if c:
            exp = dt.datetime.fromisoformat(c.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert r.created_at == exp.replace(microsecond=exp.microsecond // 1000 * 1000)
        tiers = d.get("tiers")
        if tiers is None:
            assert r.tiers is None
        else:
            assert len(r.tiers) == len(tiers)
            for t, g in zip(tiers, r.tiers):
                assert (g.tier_id, g.point_amount, g.remain) == (t.get("tier_id"), t.get("point_amount"), t.get("remain"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimited_line_render(spark, data_root, folder):
    pr = _table(data_root, folder, "purchase_refs")
    day = pr[pr.trns_date == dt.date(2024, 3, 28)]

    def text(v):
        v = _val(v)
        if v is None:
            return None
        if isinstance(v, dt.date):
            return v.isoformat()
        return str(v)

    want = sorted(expected_line([text(v) for v in row]) for row in day.itertuples(index=False))
    got = sorted(r.line for r in extracts.delimited_line_render(spark, os.path.join(data_root, folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_value_rendering(spark, data_root, folder):
    ts = _table(data_root, folder, "transfer_status")
    want = []
    for tid, started, status, b in zip(ts.transfer_id, ts.started_at, ts.status, ts.bytes_transferred):
        s = started.to_pydatetime()
        st = str(s) if s.microsecond else s.strftime("%Y-%m-%d %H:%M:%S")
        done = "" if status is None else ("True" if status.strip().lower() == "completed" else "False")
        ratio = "" if pd.isna(b) else repr(int(b) / 1_000_000)
        want.append((int(tid), st, done, ratio))
    got = [tuple(r) for r in transfers.export_value_rendering(spark, os.path.join(data_root, folder)).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fixed_width_parse(spark, data_root, folder):
    cl = _table(data_root, folder, "card_lines")
    n = cl.groupby("file_name").line_no.transform("max")
    body = cl[(cl.line_no > 1) & (cl.line_no < n)]

    def field(text, off, size):
        if len(text) < off:
            return None
        v = text[off - 1: off - 1 + size].strip(" ")
        return v or None

    want = {}
    for f, no, line in zip(body.file_name, body.line_no, body.line):
        t = bytes(line).decode("cp1252", errors="replace")
        want[(f, no)] = (field(t, 1, 3), field(t, 4, 16), field(t, 20, 40), field(t, 83, 32))
    got = {(r.file_name, r.line_no): (r.rec_type, r.card_no, r.holder_name, r.enc_key)
           for r in cards.cardkey_fixed_width_parse(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimited_read_back_recovers_values(spark, data_root, folder):
    pr = _table(data_root, folder, "purchase_refs")
    day = pr[pr.trns_date == dt.date(2024, 3, 28)]

    def text(v):
        v = _val(v)
        return None if v is None or v == "" else v

    def order(t):
        return tuple((x is None, "" if x is None else str(x)) for x in t)

    want = sorted(((text(a), text(b), text(c), text(d), None if pd.isna(e) else float(e))
                   for a, b, c, d, e in zip(day.pur_ref_no, day.pur_no, day.client_code, day.remark, day.fac_fee_amt)),
                  key=order)
    rows = extracts.delimited_read_back(spark, os.path.join(data_root, folder)).collect()
    got = sorted(((r.pur_ref_no, r.pur_no, r.client_code, r.remark,
                   None if r.fac_fee_amt is None else float(r.fac_fee_amt)) for r in rows), key=order)
    assert got == want
    assert {r.control_count for r in rows} == {len(day)} or not rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_part_manifest_sizes_equal_rendered_bytes(spark, data_root, folder):
    pr = _table(data_root, folder, "purchase_refs")
    day = pr[pr.trns_date == dt.date(2024, 3, 28)]

    def text(v):
        v = _val(v)
        return None if v is None else (v.isoformat() if isinstance(v, dt.date) else str(v))

    def key(row):
        return tuple((v is not None, v) for v in row)

    rows = sorted(([_val(v) for v in r] for r in day.itertuples(index=False)), key=lambda r: key(r))
    lines = [expected_line([text(v) for v in r]) for r in rows]
    header = expected_line(list(pr.columns))
    manifest = {r.file_name: r for r in extracts.extract_part_manifest(spark, os.path.join(data_root, folder)).collect()}
    for k in range(max(1, -(-len(lines) // 400))):
        chunk = lines[400 * k: 400 * (k + 1)]
        expected = len(("".join(x + "\r\n" for x in [header] + chunk)).encode("utf-8"))
        r = manifest[f"extrct_purref_20240328_part-{k}.csv"]
        assert (r.file_size, r.rows) == (expected, len(chunk))
        assert r.file_created_datetime is not None
    assert manifest["extrct_purref_20240328.ctl"].rows == len(lines)


def test_key_tables_decrypt_back_to_the_vault_keys(spark, sf001):
    from pyspark.sql import functions as F
    from dropline.functions.crypto import aes_ecb_decrypt, sha256_key
    vault = spark.read.parquet(os.path.join(sf001, "key_vault.parquet"))
    for table in (cards.key_table_all_dates(spark, sf001), cards.cardkey_body_key_file(spark, sf001)):
        t = table.join(vault, F.col("hsm_key") == F.col("wrapped_key"), "left")
        back = F.decode(aes_ecb_decrypt(F.unhex("encrypted_key"), sha256_key(F.col("date_of_key"))), "US-ASCII")
        rows = t.select(back.alias("b"), "clear_key", "encrypted_key").collect()
        assert rows
        for r in rows:
            assert (r.encrypted_key is None) == (r.clear_key is None)
            if r.clear_key is not None:
                assert r.b == r.clear_key and len(r.encrypted_key) == 64


def test_column_encryption_roundtrip_on_the_vault(spark, sf001):
    rows = cards.column_encryption_roundtrip(spark, sf001).collect()
    assert rows and all(r.roundtrip_ok for r in rows)
    assert all(len(x) == 64 and x == x.lower() for r in rows for x in (r.enc_hex_key, r.enc_text_key, r.enc_sha_key))
