"""Driver scores from who finished ahead of whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.slots import pair_within
from pitwall.plans.season import Season
from pitwall.session import checkpoint_root


def finish_pairs(entries: DataFrame) -> DataFrame:
    """``loser, winner, races``: how often one driver finished ahead of another."""
    races = entries.where(F.col("session") == "race").select("year", "race_id", "driver_id", "position")
    pairs = pair_within(races, ["year", "race_id"]).where("a_position <> b_position")
    ahead = F.col("a_position") < F.col("b_position")
    return pairs.groupBy(F.when(ahead, F.col("b_driver_id")).otherwise(F.col("a_driver_id")).alias("loser"),
                         F.when(ahead, F.col("a_driver_id")).otherwise(F.col("b_driver_id")).alias("winner")) \
        .agg(F.count(F.lit(1)).alias("races"))


def order_scores(drivers: DataFrame, pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
                 steps: int = 4) -> DataFrame:
    """``driver_id, score, beat, beaten_by``: scores that beaten drivers hand on to those who beat them.

    Every driver gives ``damping`` of their score to the drivers who finished ahead of them, by
    how often; the rest, and what unbeaten drivers would give, goes to all alike. Scores
    add up to 1. As all get the same from that pot, its size only scales the scores:
    it is taken as 1 a driver, and the scores are brought to their sum at the end.

    The exchange is repeated, ``steps`` times a job, until no score can be off by more than
    ``tolerance`` of itself. Each exchange shrinks the total error to ``damping`` of what it
    was, so the last change bounds the error left, and no score is below 1.
    """
    checkpoint_root(drivers.sparkSession)
    beaten = pairs.groupBy(F.col("loser").alias("driver_id")).agg(F.sum("races").alias("beaten_by"))
    beat = pairs.groupBy(F.col("winner").alias("driver_id")).agg(F.sum("races").alias("beat"))
    scores = drivers.select("driver_id").distinct().join(beaten, "driver_id", "left").join(beat, "driver_id", "left") \
        .na.fill(0, ["beat", "beaten_by"]).withColumn("score", F.lit(1 / (1 - damping))).checkpoint()
    shares = pairs.join(beaten, F.col("loser") == F.col("driver_id")) \
        .select("loser", "winner", (F.col("races") / F.col("beaten_by")).alias("share")).checkpoint()
    while True:
        for _ in range(steps):
            given = shares.join(scores.select(F.col("driver_id").alias("loser"), "score"), "loser") \
                .groupBy(F.col("winner").alias("driver_id")).agg(F.sum(F.col("share") * F.col("score")).alias("given"))
            scores = scores.join(given, "driver_id", "left").select(
                "driver_id", "beat", "beaten_by", F.col("score").alias("before"),
                (1 + damping * F.coalesce("given", F.lit(0.0))).alias("score"))
        scores = scores.checkpoint()
        change, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        if not total or change * damping / (1 - damping) <= tolerance:
            return scores.select("driver_id", (F.col("score") / F.lit(total)).alias("score"), "beat", "beaten_by")


def finish_order_scores(season: Season) -> DataFrame:
    """Scores of all drivers with a race entry, over all seasons."""
    # The pairs are read in every round; the checkpoint keeps the position feed out of that.
    checkpoint_root(season.feed_drivers.sparkSession)
    entries = season.entries.where(F.col("session") == "race").checkpoint()
    return order_scores(entries.select("driver_id"), finish_pairs(entries))
