"""Finding rows of a new load that repeat stored ones, without regrouping the stored ones.

Every load leaves a Bloom filter of its keys: rows of (words, word, mask), where a key
sets four bits in one 64-bit word.  A filter takes a few bytes a key and is only ever
appended to.  The keys of a new load are looked up in the filters, and the stored rows
are read only for those that all bits speak for, about one in fifty and the true repeats;
these are then compared column by column.  So only the new load and possible repeats move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import dimension_join
from salesmart.session import checkpointed

KEYS_PER_WORD = 5


def _mask(key: Column) -> Column:
    """The four bits that a key sets in its word."""
    spread = F.xxhash64(key, F.lit(1))
    bits = [F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), b) for b in bits])


def key_filter(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The filter of the keys that ``rows`` hold in ``columns``; nulls count as values."""
    # A power of two, so that filters of any number of loads have few sizes.
    words = 1 << max(rows.count() // KEYS_PER_WORD, 1).bit_length()
    key = F.xxhash64(*columns)
    return (
        rows.groupBy(F.pmod(key, F.lit(words)).alias("word"))
        .agg(F.bit_or(_mask(key)).alias("mask"))
        .select(F.lit(words).cast("long").alias("words"), "word", "mask")
    )


def possibly_known(keys: DataFrame, known: DataFrame) -> DataFrame:
    """The hashes in ``keys`` (_key) that some filter in ``known`` speaks for.

    No key that a filter was made from is missed.
    """
    sizes = [r["words"] for r in known.select("words").distinct().collect()]
    if not sizes:
        return keys.limit(0)
    asked = keys.select(
        "_key", F.explode(F.array(*[F.lit(n).cast("long") for n in sizes])).alias("words")
    ).select("_key", "words", F.pmod("_key", "words").alias("word"), _mask(F.col("_key")).alias("_need"))
    met = dimension_join(known, asked, ["words", "word"])
    return met.where(F.col("mask").bitwiseAND(F.col("_need")) == F.col("_need")).select("_key").distinct()


def repeats_with_load(
    load: DataFrame, stored: DataFrame, known: DataFrame, columns: list[str]
) -> DataFrame:
    """Groups of rows that agree on ``columns``, over both frames, and have a part in ``load``.

    Both frames have an ``id``; ``known`` holds the filters of ``stored``.  Returns
    ``columns``, copies, first_id and last_id.  Nulls compare equal.
    """
    measures = {"copies": F.sum, "first_id": F.min, "last_id": F.max}
    own = [F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id")]
    key = F.xxhash64(*columns).alias("_key")
    new = checkpointed(load.groupBy(*columns).agg(*own).select("*", key))
    possible = checkpointed(possibly_known(new.select("_key").distinct(), known))
    earlier = dimension_join(stored.select("id", *columns, key), possible, "_key", "left_semi")
    earlier = earlier.groupBy("_key", *columns).agg(*own)
    # A false alarm of the filter brings stored rows whose key the load does not hold.
    sides = new.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)))
    merged = sides.groupBy(*columns).agg(
        *[add(name).alias(name) for name, add in measures.items()], F.bool_or("_new").alias("_new")
    )
    return merged.where("_new AND copies > 1").drop("_new")
