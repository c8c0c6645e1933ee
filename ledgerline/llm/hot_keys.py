"""Joining rows with facts about their group, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one group are dealt to; as many as a long has bits.
PARTS = 64


def join_groups(rows: DataFrame, keys: list[str], spread_by: list[str], facts: list[Column], having: str = "true") -> DataFrame:
    """``rows`` with aggregates over their group as further columns.

    Aggregates are combined inside each task first. For the way back the rows of a
    group are dealt to parts by ``spread_by`` and the group's facts are repeated for
    each part that it has, so no task gets a whole large group and a small group is
    repeated no more often than it has rows. Groups that fail ``having``, a condition
    on the facts, are left out with their rows, as are rows with a null key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(PARTS)).cast("int"))
    groups = (dealt.groupBy(*keys).agg(*facts, F.bit_or(F.expr("shiftleft(1L, _part)")).alias("_parts")).where(having)
              .withColumn("_part", F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), p -> getbit(_parts, p) = 1)"))))
    return dealt.join(groups.drop("_parts"), [*keys, "_part"]).drop("_part")
