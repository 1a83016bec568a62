"""Landing stream records unchanged in the raw zone.

Each record's payload becomes one line of a text file under zero-padded
``year=YYYY/month=MM/day=DD`` folders of its arrival date in UTC. The
streaming file sink commits each micro-batch's files in its metadata log, so a
restart neither loses nor repeats a record; the processing-time trigger (60
seconds by default) is the landing buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.times import utc_date


def with_date_folders(records: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    """Adds zero-padded year, month and day text of the UTC date of ts."""
    d = utc_date(ts)
    return records.withColumns({
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    })


def land_raw(records: DataFrame, path: str, checkpoint: str, interval: str = "60 seconds",
             available_now: bool = False) -> StreamingQuery:
    """Starts writing each record's data as one line into the date folders of
    its arrival. An empty payload gives an empty line."""
    lines = with_date_folders(records).select(F.coalesce(F.col("data"), F.lit("")).alias("value"),
                                              "year", "month", "day")
    writer = (lines.writeStream.format("text")
              .partitionBy("year", "month", "day")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines with the folder date as integers (year, month, day, data)."""
    df = spark.read.format("text").load(path)
    return df.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
                     F.col("value").alias("data"))
