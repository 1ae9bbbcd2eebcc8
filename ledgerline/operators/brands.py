"""Suggest known brands for brand spellings whose spend finds no sales.

Spellings are compared by edit distance.  If two texts are at most ``NEAR`` edits apart and one
is cut into ``NEAR + 1`` pieces, the other holds one of the pieces unchanged, at nearly the
same place.  So near pairs come from an equality join on pieces and lengths.  Only spellings
with no known brand that near are compared with every known brand.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import broadcast_if_small
from ledgerline.schemas import TOTAL_MONEY

NEAR = 2


def folded(brand: str) -> Column:
    """A spelling without outer spaces, A to Z in lower case."""
    return F.translate(F.trim(brand), ascii_uppercase, ascii_lowercase)


def _pieces(text: DataFrame, shifts: list[int], lengths: list[int]) -> DataFrame:
    """Pieces of ``text``, cut as a text of some other length and looked for some places to either side."""
    each = lambda values: F.explode(F.array(*(F.lit(v) for v in values)))
    cut = lambda piece: F.floor(piece * F.col("length") / (NEAR + 1)).cast("int")
    begin = cut(F.col("piece")) + F.col("shift")
    size = cut(F.col("piece") + 1) - cut(F.col("piece"))
    return (
        text.withColumn("longer", each(lengths)).withColumn("length", F.length("text") + F.col("longer")).where("length >= 0")
        .withColumn("piece", each(range(NEAR + 1))).withColumn("shift", each(shifts))
        .where((begin >= 0) & (begin + size <= F.length("text")))
        .select("text", "length", "piece", F.substring("text", begin + 1, size).alias("part")).distinct()
    )


def nearest_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest known text of each wanted one: (text, brand, distance).

    ``wanted`` has distinct ``text``; ``known`` has distinct ``text`` with its ``brand`` and ``n_rows``.
    Ties go to more rows, then to the smaller brand.
    """
    target = known.select(F.col("text").alias("known"), "brand", (-F.col("n_rows")).alias("rank"))

    def best(pairs: DataFrame) -> DataFrame:
        found = F.min(F.struct(F.levenshtein("text", "known").alias("distance"), "rank", "brand"))
        return pairs.groupBy("text").agg(found.alias("best"))

    around = list(range(-NEAR, NEAR + 1))
    shared = _pieces(wanted, around, around).join(
        _pieces(known.select("text"), [0], [0]).withColumnRenamed("text", "known"), ["length", "piece", "part"]
    )
    near = best(shared.select("text", "known").distinct().join(target, "known")).where(F.col("best.distance") <= NEAR)
    far = best(wanted.join(near, "text", "left_anti").crossJoin(broadcast_if_small(target)))
    return near.unionByName(far).select("text", "best.brand", "best.distance")


def suggest_brands(spend: DataFrame, brand_months: DataFrame) -> DataFrame:
    """The nearest known brand of every spelling that has spend but no sales, with its rows and spend.

    Known brands are those of ``brand_months`` (brand-month sales).  Case and outer spaces don't count.
    """
    known = brand_months.groupBy("short_brand").agg(F.sum("n_rows").alias("n_rows"))
    lost = spend.where("short_brand IS NOT NULL").join(broadcast_if_small(known), "short_brand", "left_anti")
    lost = lost.groupBy("short_brand").agg(F.count(F.lit(1)).alias("n_spend_rows"), F.sum("amount").cast(TOTAL_MONEY).alias("spend"))
    lost = lost.withColumn("text", folded("short_brand"))
    # Of brands that differ in case or spaces alone, only the first in line can be suggested.
    first = F.min(F.struct((-F.col("n_rows")).alias("rank"), F.col("short_brand").alias("brand")))
    texts = known.groupBy(folded("short_brand").alias("text")).agg(first.alias("f")).select("text", "f.brand", (-F.col("f.rank")).alias("n_rows"))
    found = nearest_texts(lost.select("text").distinct(), texts)
    return lost.join(found, "text", "left").select(
        "short_brand", F.col("brand").alias("suggested_brand"), F.col("distance").cast("int").alias("distance"), "n_spend_rows", "spend"
    )
