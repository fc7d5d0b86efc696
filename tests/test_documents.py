"""Document validation, typed projection, ragged flattening, field order and normalisation."""

from __future__ import annotations

import json
from dropline.plans.documents import first_tier_projection, variant_docs

# Made-up campaign documents: an empty tiers array, a missing field, an explicit null, a key only in the last one.
DOCS = [
    ("a1", '{"_id": {"$oid": "a1"}, "campaign_id": "C1", "cis_id": "000123", "tiers": [], "pos_dt": "2024-03-28"}'),
    ("a2", '{"_id": {"$oid": "a2"}, "campaign_id": null, "tiers": [{"tier_id": "T1", "start_progress": 1.5, '
           '"point_amount": 7}], "pos_dt": "2024-03-28"}'),
    ("a3", '{"_id": {"$oid": "a3"}, "cis_id": "000009", "tiers": null, "owner": {"$ref": "c", "$id": {"$oid": "ff"}}}'),
    ("a4", '{"pos_dt": "2024-03-29", "_id": {"$oid": "a4"}, "channel": "app", "n": 3, "ok": true}'),
    ("bad", '{"_id": {"$oid": "bad"}} trailing'),
    ("arr", "[1, 2]"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id string, doc string")


def test_first_tier_projection_handles_empty_null_and_missing(spark):
    parsed = variant_docs(_docs(spark)).where("parsed")
    got = {r._id: r for r in first_tier_projection(parsed).collect()}
    assert got["a1"].tier_tier_id is None and got["a1"].cis_id == "000123"
    assert (got["a2"].campaign_id, got["a2"].tier_tier_id, got["a2"].tier_start_progress,
            got["a2"].tier_point_amount) == (None, "T1", 1.5, 7)
    assert got["a3"].tier_tier_id is None and got["a4"].campaign_id is None


def test_each_document_is_parsed_once(spark):
    plan = first_tier_projection(variant_docs(_docs(spark)).where("parsed"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_valid_documents_pass_only_clean_ones(spark):
    from dropline.plans.documents import quarantine_reasons, valid_documents
    docs = spark.createDataFrame(DOCS, "doc_id string, doc string")
    reasons = {r.doc_id: r.reason for r in quarantine_reasons(docs).collect()}
    assert reasons == {"a1": None, "a2": None, "a3": "no_pos_dt", "a4": None, "bad": "not_json", "arr": "not_json"}
    assert sorted(r.doc_id for r in valid_documents(docs).collect()) == ["a1", "a2", "a4"]
