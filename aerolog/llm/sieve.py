"""Telling most rows without a partner apart before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap is sent to every executor as rows of 64 bits: 2 million at most,
# whatever the number of keys. More keys only let more rows through.
BITS = 1 << 27


def mark_possible(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Append ``flag``: false only where ``column`` is surely not among that column's values in ``keys``."""
    bit = F.pmod(F.xxhash64(column), F.lit(BITS))
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    words = (keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    held = F.call_function("shiftright", F.col("_bits"), place).bitwiseAND(1) == 1
    return (df.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
            .withColumn(flag, F.coalesce(held, F.lit(False))).drop("_word", "_bits"))
