"""Identifier masking and zero padding as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_pattern(value: Column, pattern: str, mask_char: str = "*", keep_char: str = "%") -> Column:
    """Walk ``pattern`` and the value together.

    ``keep_char`` copies the next character of the value, ``mask_char`` consumes one
    and writes ``mask_char``, any other pattern character is written and consumes
    nothing. Once the value is used up the rest of the pattern writes nothing;
    value characters beyond the pattern are dropped.
    """
    n = F.length(value)
    pieces: list[Column] = []
    i = 0
    for ch in pattern:
        live = n > F.lit(i)
        if ch == keep_char:
            pieces.append(F.when(live, F.substring(value, i + 1, 1)).otherwise(F.lit("")))
            i += 1
        elif ch == mask_char:
            pieces.append(F.when(live, F.lit(mask_char)).otherwise(F.lit("")))
            i += 1
        else:
            pieces.append(F.when(live, F.lit(ch)).otherwise(F.lit("")))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.concat(*pieces) if pieces else F.lit(""))


def zero_pad(value: Column, width: int) -> Column:
    """Spaces become zeros, then left-pad with zeros to ``width``; longer values are never cut."""
    s = F.replace(value, F.lit(" "), F.lit("0"))
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), F.lit("0"))
