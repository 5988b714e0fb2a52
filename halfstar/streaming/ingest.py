"""Stream the raw rating export into typed rows and a quarantine.

The export folder is read as a file stream; every micro-batch is parsed with
the same rules as the batch loader and written by Spark's file sink, whose
commit log makes each input file land exactly once across restarts.  Accepted
and rejected lines go to one table partitioned by ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.streaming.files import FILES_PER_BATCH, file_stream
from halfstar.sources import parse_rating_lines

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def ingest_rating_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream over everything available now, then return the accepted rows."""
    lines = file_stream(spark, LINES_SCHEMA, source, files_per_batch)
    parsed = parse_rating_lines(lines)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    rows = parsed.select("line", "user_id", "item_id", "rating", "ts", "reason", status.alias("status"))
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("status").trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(out).where(F.col("status") == "accepted").select("user_id", "item_id", "rating", "ts")
