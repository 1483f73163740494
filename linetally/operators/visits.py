"""Access logs over time: visits of a host, and its busiest hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.logs import request_second, split_log_line


def timed_requests(df: DataFrame, line: str = "line") -> DataFrame:
    """``host``, ``second`` (since 1970, UTC) and ``bytes`` (0 without an accepted size) of lines with a valid time."""
    parsed = split_log_line(df, line).select("host", request_second(line).alias("second"), F.coalesce("bytes", F.lit(0)).alias("bytes"))
    return parsed.where("second is not null")


def host_visits(requests: DataFrame, pause: int = 1800) -> DataFrame:
    """Requests of a host that come at most ``pause`` seconds apart: ``host``, ``started_at``, ``ended_at``, ``requests``, ``bytes``.

    Requests in the same stretch of ``pause`` seconds always belong together. They are summed before
    the shuffle, so a host has at most one row for each such stretch, however busy it is.
    """
    stretches = requests.groupBy("host", F.floor(F.col("second") / pause).alias("stretch")).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count("*").alias("n"), F.sum(F.col("bytes").cast("bigint")).alias("size")
    )
    in_order = Window.partitionBy("host").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    visits = stretches.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
    return visits.groupBy("host", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"),
        F.timestamp_seconds(F.max("last")).alias("ended_at"),
        F.sum("n").alias("requests"),
        F.sum("size").alias("bytes"),
    ).drop("visit")


def busiest_hour(requests: DataFrame, length: int = 3600) -> DataFrame:
    """The ``length`` seconds from a request on with most requests of a host: ``host``, ``started_at``, ``requests``, ``bytes``.

    The earliest wins a tie. Requests are summed by second first. Each second is also dealt to
    the stretch before its own, so stretches of a busy host are searched by different tasks.
    """
    seconds = requests.groupBy("host", "second").agg(F.count("*").alias("n"), F.sum(F.col("bytes").cast("bigint")).alias("size"))
    own = F.floor(F.col("second") / length)
    dealt = seconds.withColumn("own", own).withColumn("stretch", F.explode(F.array(own - 1, own)))
    ahead = Window.partitionBy("host", "stretch").orderBy("second").rangeBetween(0, length - 1)
    hours = dealt.withColumns({"requests": F.sum("n").over(ahead), "size": F.sum("size").over(ahead)}).where("own = stretch")
    best = F.max(F.struct("requests", -F.col("second"), "size")).alias("best")
    return hours.groupBy("host").agg(best).select(
        "host", F.timestamp_seconds(-F.col("best.col2")).alias("started_at"), "best.requests", F.col("best.size").alias("bytes")
    )
