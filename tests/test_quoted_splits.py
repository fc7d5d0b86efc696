"""Quoted values with line breaks come back exactly for any split size; deliveries prove their content."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from dropline.plans import content_proof

ODD_VALUES = ["a", "x\r\ny", "\n", "\r", 'q"z', "back\\", '\\"', "|", "é日\n\n\r\n", "", None, " pad ", '"', "\\", "a\nb" * 40, '"|"', "#c"]


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (str(size), "0"))]
    for n, v in before.items():
        spark.conf.set(n, v)


def test_a_changed_value_shows_though_counts_agree(spark, tmp_dir):
    days = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
    rows = [(d, i % 3, ODD_VALUES[i % len(ODD_VALUES)]) for d in days for i in range(40)]
    schema = "day date, n int, v string"
    changed = list(rows)
    changed[45] = (days[1], rows[45][1], "other")       # one value of the second day
    changed[85] = changed[84]                           # one row of the third day twice, another one missing
    del changed[125]                                    # one row of the fourth day
    source = spark.createDataFrame(rows, schema)
    content_proof.keep_fingerprints(source.repartition(5), "day", f"{tmp_dir}/kept")
    content_proof.write_deliveries(spark.createDataFrame(changed[::-1], schema), "day", f"{tmp_dir}/out")
    got = sorted(tuple(r) for r in content_proof.prove_deliveries(source, "day", f"{tmp_dir}/out", f"{tmp_dir}/kept").collect())
    assert got == [(days[0], 40, 40, 0, 0, True), (days[1], 40, 40, 1, 1, False), (days[2], 40, 40, 1, 1, False), (days[3], 40, 39, 1, 0, False)]
