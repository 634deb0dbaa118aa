"""Who drove directly behind whom, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ordering import numbered

# Samples of a session in one slice of its time.
SLICE = 256


def held_positions(samples: DataFrame) -> DataFrame:
    """``session_key, slice, driver_number, position, starts, ends``: how long each position was held, in microseconds.

    A position holds until the driver's next sample, the last one until the session's last
    sample. A session's time is cut into slices of ``SLICE`` samples, so a crowded session only
    has more slices, and a position held over several of them has a row in each. The rows of a
    slice are in one partition.
    """
    valid = samples.where("session_key IS NOT NULL AND date IS NOT NULL AND driver_number IS NOT NULL AND position >= 1") \
        .select("session_key", "driver_number", "position", F.unix_micros("date").alias("starts"), "seq")
    # Of samples with the same date, all but the last hold for no time at all.
    placed = numbered(valid, ["session_key"], ["starts", "seq"], "place", unkept=["seq"]).drop("file")
    # The first sample of a slice also ends the slice before.
    sliced = placed.withColumn("slice", F.explode(F.sequence(F.floor((F.col("place") - 1) / SLICE), F.floor(F.col("place") / SLICE))))

    last = sliced.groupBy("session_key", "driver_number", "slice").agg(F.max_by("position", "place").alias("position"))
    close = last.groupBy("session_key").agg(F.max("slice").alias("close"))
    later = F.lead("slice").over(Window.partitionBy("session_key", "driver_number").orderBy("slice"))
    carried = last.withColumn("later", later).join(close, "session_key") \
        .withColumn("until", F.coalesce("later", "close")).where("until > slice") \
        .select("session_key", "driver_number", "position", F.explode(F.sequence(F.col("slice") + 1, "until")).alias("slice"))

    # Positions carried into a slice have no place and no date there: they come first and start with it.
    # Ordering the whole slice by car lets both windows share one sort.
    whole = Window.partitionBy("session_key", "slice").orderBy("driver_number", "place") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.lead("starts").over(Window.partitionBy("session_key", "slice", "driver_number").orderBy("place"))
    return sliced.unionByName(carried, allowMissingColumns=True).repartition("session_key", "slice") \
        .select("session_key", "slice", "driver_number", "position",
                F.coalesce("starts", F.min("starts").over(whole)).alias("starts"),
                F.coalesce(following, F.max("starts").over(whole)).alias("ends")) \
        .where("ends > starts")


def running_nose_to_tail(samples: DataFrame) -> DataFrame:
    """``session_key, driver_a, driver_b, adjacent_us``: how long two drivers held neighbouring positions.

    Within a slice of the session's time, those who held a position meet those who held the
    one ahead of it; what they share is summed over the slices.
    """
    places = held_positions(samples).groupBy("session_key", "slice", "position") \
        .agg(F.collect_list(F.struct("driver_number", "starts", "ends")).alias("held"))
    ahead = F.lag(F.struct("position", "held")).over(Window.partitionBy("session_key", "slice").orderBy("position"))
    overlap = F.least("own.ends", "other.ends") - F.greatest("own.starts", "other.starts")
    return places.withColumn("ahead", ahead).where("ahead.position = position - 1") \
        .select("session_key", F.explode("held").alias("own"), "ahead.held") \
        .select("session_key", "own", F.explode("held").alias("other")).where(overlap > 0) \
        .groupBy("session_key", F.least("own.driver_number", "other.driver_number").alias("driver_a"),
                 F.greatest("own.driver_number", "other.driver_number").alias("driver_b")) \
        .agg(F.sum(overlap).alias("adjacent_us"))
