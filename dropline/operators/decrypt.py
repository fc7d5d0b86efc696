"""Bulk file decryption: decrypt every file of a glob or manifest with its source system's key.

Decryption is a native column expression over ``binaryFile`` content (by
default AES-ECB with PKCS padding, the way inbound payloads are wrapped), so the
bytes stay in the JVM; a caller may pass another ``decryptor(content, key)``.
Output files are written by tasks under the rule ``a.csv.gpg`` ->
``a_decrypted.csv``. A configured glob takes precedence over an incoming
manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import ship_package

Decryptor = Callable[[Column, Column], Column]

DECRYPTED_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("output_name", T.StringType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])


def aes_ecb_pkcs(content: Column, key: Column) -> Column:
    return F.aes_decrypt(content, key, F.lit("ECB"), F.lit("PKCS"))


def decrypted_name(name: Column, suffix: str = "_decrypted", encrypted_ext: str = ".gpg") -> Column:
    """Drop the encrypted extension and insert ``suffix`` before the last remaining extension."""
    import re
    base = F.regexp_replace(name, r"(?i)" + re.escape(encrypted_ext) + "$", "")
    stem = F.regexp_extract(base, r"^(.*)\.([^.]*)$", 1)
    ext = F.regexp_extract(base, r"^(.*)\.([^.]*)$", 2)
    return F.when(stem != "", F.concat(stem, F.lit(suffix), F.lit("."), ext)).otherwise(F.concat(base, F.lit(suffix)))


def select_inputs(spark: SparkSession, glob: str | None = None, manifest: DataFrame | None = None,
                  manifest_col: str = "file_location") -> DataFrame:
    """Encrypted files to process: the configured glob when given, else the manifest's paths."""
    if glob:
        return spark.read.format("binaryFile").load(glob)
    if manifest is None:
        raise ValueError("either a glob or a manifest is required")
    paths = [r[0] for r in manifest.select(manifest_col).distinct().collect()]
    return spark.read.format("binaryFile").load(paths)


def decrypt_files(files: DataFrame, keys: DataFrame, system_of: Column, out_dir: str,
                  decryptor: Decryptor = aes_ecb_pkcs, line_sep: bytes = b"\n") -> DataFrame:
    """Decrypt ``files`` (binaryFile rows) with the key of each file's source system.

    ``keys`` holds ``(system, key)`` rows (key as bytes); ``system_of`` derives a
    file's system from its columns. A file whose system has no key fails the run. Where
    ``decryptor`` gives null, nothing is written and the output columns are null.
    Writes each output under ``out_dir``, in a folder per source folder so that
    equal names never meet, and returns ``DECRYPTED_SCHEMA`` rows plus the plain
    text's line count and digest.
    """
    spark = files.sparkSession
    ship_package(spark)
    name = F.substring_index("path", "/", -1)
    files = files.withColumn("system", system_of).join(
        F.broadcast(keys.select("system", "key")), "system", "left")
    no_key = F.raise_error(F.concat(F.lit("no key for the source system of "), F.col("path")))
    key = F.coalesce(F.col("key"), no_key.cast("binary"))
    plain = files.select(F.col("path").alias("source_path"), name.alias("source_name"),
                         decrypted_name(name).alias("output_name"), decryptor(F.col("content"), key).alias("plain"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from dropline.sinks.delivery import _arrow_fs
        for pdf in batches:
            out = []
            for sp, sn, on, data in zip(pdf["source_path"], pdf["source_name"], pdf["output_name"], pdf["plain"]):
                if data is None:
                    out.append((sp, sn, on, None, None, None, None))
                    continue
                folder = hashlib.sha256(sp.rsplit("/", 1)[0].encode()).hexdigest()[:12]
                target = f"{out_dir.rstrip('/')}/{folder}/{on}"
                dfs, p = _arrow_fs(target)
                dfs.create_dir(p.rsplit("/", 1)[0], recursive=True)
                with dfs.open_output_stream(p) as f:
                    f.write(bytes(data))
                blob = bytes(data)
                lines = blob.count(line_sep) + 1 if blob else 0
                out.append((sp, sn, on, target, len(blob), lines, hashlib.sha256(blob).hexdigest()))
            written = pd.DataFrame(out, columns=["source_path", "source_name", "output_name", "output_path",
                                                 "size_bytes", "line_count", "sha256"])
            yield written.astype({"size_bytes": "Int64", "line_count": "Int64"})

    schema = T.StructType(DECRYPTED_SCHEMA.fields + [T.StructField("line_count", T.LongType()),
                                                     T.StructField("sha256", T.StringType())])
    return plain.mapInPandas(write, schema)
