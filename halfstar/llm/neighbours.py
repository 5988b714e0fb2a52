"""The next row in the order of a key, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the next row by ascending ``key``.

    After the last row comes the first. A null key is the smallest, and rows with equal keys follow in the order of
    a hash of ``columns[0]``. The rows are split into ranges of the key and sorted in each; a copy of the first row
    of every range closes the range before it. An empty table gives an empty result.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts)
    place: Column = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<double>"),
                                    lambda b: b <= F.col(key)))
    rows = df.withColumn("_tie", F.xxhash64(columns[0])).withColumn("_part", place)

    # One row for each range: its first row and the range before it, around the circle.
    line = Window.orderBy("_part")
    last = F.max("_part").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = rows.groupBy("_part").agg(F.min(F.struct(key, "_tie")).alias("first")).select(
        F.col(f"first.{key}").alias("_first"), F.col("first._tie").alias("_first_tie"),
        F.coalesce(F.lag("_part").over(line), last).alias("_before"))
    closing = (rows.join(F.broadcast(firsts), F.col(key).eqNullSafe(F.col("_first")) & (F.col("_tie") == F.col("_first_tie")))
               .withColumn("_part", F.col("_before")).drop("_first", "_first_tie", "_before"))
    both = rows.withColumn("_closing", F.lit(False)).unionByName(closing.withColumn("_closing", F.lit(True)))
    order = Window.partitionBy("_part").orderBy("_closing", F.col(key).asc_nulls_first(), "_tie")
    return (both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_closing")).drop("_part", "_tie", "_closing"))
