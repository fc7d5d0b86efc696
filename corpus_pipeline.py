"""Prepare a text corpus for training: language, near-duplicates, benchmark leaks, secrets, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm import credentials
from dropline.llm.common import save
from dropline.llm.decontamination import find_contamination
from dropline.llm.language import UNDETERMINED, fit_languages, language_of
from dropline.llm.packing import default_tokenizer, pack_documents
from dropline.llm.simhash import near_duplicate_groups, simhash
from dropline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one language has more weight than all others together."""
    found = language_of(fit_languages(docs), spark)("text")
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] > 0.5))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group, and one row of it.

    Ids that are null or repeated don't tell rows apart, so their rows are ranked by group: least id, then least text.
    """
    groups = save(near_duplicate_groups(docs), "near-duplicate-groups")
    unclear = save(groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("id")), "unclear-ids")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    others = groups.where("doc_id > component_id").select(F.col("doc_id").alias("id")).unionAll(unclear).distinct()
    clear = docs.join(save(others, "near-duplicates"), same_id, "left_anti")
    roots = groups.join(unclear, same_id, "left_semi").select("fingerprint", "component_id", "root").distinct()
    first = F.row_number().over(Window.partitionBy("root").orderBy(F.asc_nulls_last("doc_id"), "text"))
    ranked = (docs.join(unclear, same_id, "left_semi").withColumn("fingerprint", simhash("text")).join(roots, "fingerprint")
              .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).withColumn("place", first))
    return clear.unionByName(ranked.where("place = 1").select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Texts are told apart by their hash, as ids may be null or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_contamination(texts, read_table(spark, sf_dir, "benchmark"))
    leaks = save(found.where("n_hit > 0").select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    clean = docs.withColumn("text", credentials.redact_secrets(credentials.train_field(docs), spark)("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
