"""Schema-driven date predicates for tables partitioned by business-date columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def schema_date_predicate(schema: T.StructType, pos_dt: _dt.date) -> Column | None:
    """AND of predicates for whichever of ``pos_dt``, ``pos_yr``, ``pos_mo`` the schema has.

    Names match case-insensitively. ``pos_dt`` compares as ``yyyy-MM-dd`` text;
    ``pos_yr`` and ``pos_mo`` compare as integers when their type is integral and
    as zero-padded text otherwise. Other ``pos_*`` columns are ignored; a schema
    with none of the three gives ``None`` (no filter).
    """
    preds: list[Column] = []
    for f in schema.fields:
        name = f.name.lower()
        col = F.col(f"`{f.name}`")
        integral = isinstance(f.dataType, _INTEGRAL)
        if name == "pos_dt":
            preds.append(col.cast("string") == F.lit(pos_dt.isoformat()))
        elif name == "pos_yr":
            preds.append(col == F.lit(pos_dt.year) if integral else col == F.lit(f"{pos_dt.year:04d}"))
        elif name == "pos_mo":
            preds.append(col == F.lit(pos_dt.month) if integral else col == F.lit(f"{pos_dt.month:02d}"))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
