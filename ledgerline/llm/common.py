"""Helpers shared by the corpus operators: tables, stored steps and running totals."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a temporary folder; a
    cluster session fails, since executors don't share the driver's disk.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later jobs reread the files, also after executors
    are lost.  The files stay until the owner of the folder clears it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_fraction(*columns: str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the values alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def with_running_totals(
    rows: DataFrame, group: list[str], chunk: str, order: list[str], measures: dict[str, str], position: str
) -> DataFrame:
    """Add the totals of all earlier rows of each group, without gathering a group.

    ``chunk`` cuts each group into consecutive pieces that one task can hold;
    only the totals of whole chunks are summed along a group.  ``measures``
    maps each column to the column for its running total, which excludes the
    row itself; ``position`` gets the row's rank from 0.  Keys must not be null.
    """
    keys = [*group, chunk]
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *(F.sum(column).alias(f"_sum_{name}") for column, name in measures.items())
    )
    starts = sums.select(
        *keys,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        *(F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in measures.values()),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumns(
            {
                position: F.col("_rows_before") + F.count(F.lit(1)).over(inside),
                **{
                    name: F.col(f"_before_{name}") + F.coalesce(F.sum(column).over(inside), F.lit(0))
                    for column, name in measures.items()
                },
            }
        )
        .drop("_rows_before", *(f"_before_{n}" for n in measures.values()))
    )


def beside_row(df: DataFrame, *results: str) -> DataFrame:
    """Unpack the struct ``row`` and put result columns beside it; they replace columns of the same name."""
    taken = {name.lower() for name in results}
    fields = [f for f in df.schema["row"].dataType.names if f.lower() not in taken]
    return df.select(*(F.col("row").getField(f).alias(f) for f in fields), *results)
