"""Multi-party chat formatting: each participant in turn becomes the assistant of the dialogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.sources.tables import read_table

SHARED_ROLE = "system"


def _unmarked(words: Column) -> Column:
    """The words with a backslash more in each ``<|``, ``<\\|`` and so on, so that no text can open or end a turn."""
    return F.regexp_replace(words, r"<(\\*)\|", r"<\\$1|")


def _header(speaker: Column, own: Column) -> Column:
    return (F.when(own, "<|im_start|>assistant\n")
            .when(speaker == SHARED_ROLE, "<|im_start|>system\n")
            .otherwise(F.concat(F.lit("<|im_start|>user name="), F.regexp_replace(_unmarked(speaker), r"\R", " "), F.lit("\n"))))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as assistant and all others as named users.

    ``turns`` has ``conv_id, turn, role, text``; ``role`` names the speaker. System turns are instructions: they stay
    system turns in every rendering and have no rendering of their own. Returns ``conv_id, perspective, text,
    loss_spans, n_turns, n_own_turns``. ``loss_spans`` holds the character ranges (end exclusive) of the assistant's
    words and their end marks, the only parts to learn from. Turn marks in a text or name get a backslash (``<\\|im_end|>``),
    and line breaks in a name become blanks, so only real turns begin or end one.

    Turns are ordered by ``turn`` (null last), then speaker, then text; repeated rows are kept. A null role is the
    speaker ``unknown``, a null text is empty. Rows without a ``conv_id`` form one dialogue. A dialogue of system turns
    alone, like an empty table, gives no rows. Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        _unmarked(F.coalesce("text", F.lit(""))).alias("words"))
    people = F.collect_set(F.when(F.col("speaker") != SHARED_ROLE, F.col("speaker"))).over(Window.partitionBy("conv_id"))
    views = rows.withColumn("people", people).withColumn("perspective", F.explode("people"))
    own = F.col("speaker") == F.col("perspective")
    order = (Window.partitionBy("conv_id", "perspective")
             .orderBy(F.col("turn").asc_nulls_last(), "speaker", "words"))
    parts = (views.select("conv_id", "perspective", own.alias("own"), "turn", "speaker", "words",
                          _header(F.col("speaker"), own).alias("header"),
                          F.concat("words", F.lit("<|im_end|>")).alias("body"))
             .withColumn("place", F.row_number().over(order))
             .withColumn("end", F.sum(F.length("header") + F.length("body") + 1)
                         .over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1))
    part = F.struct("place", F.concat("header", "body", F.lit("\n")).alias("text"), "own",
                    (F.col("end") - F.length("body")).alias("start"), "end")
    return (parts.groupBy("conv_id", "perspective").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("conv_id", "perspective", F.concat_ws("", "parts.text").alias("text"),
                    F.transform(F.filter("parts", lambda p: p["own"]),
                                lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("loss_spans"),
                    F.size("parts").alias("n_turns"))
            .withColumn("n_own_turns", F.size("loss_spans")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue of the ``conversations`` table from each participant's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
