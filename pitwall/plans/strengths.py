"""Driver strengths from teammate duels: same car, so the driver makes the difference."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.slots import pair_within
from pitwall.plans.season import Season
from pitwall.session import checkpoint_root


def teammate_duels(season: Season) -> DataFrame:
    """``driver_id, other_id, wins, losses`` over all qualifyings in which both drove for one constructor.

    Every pair appears from both sides.
    """
    quali = season.entries.where((F.col("session") == "qualifying") & F.col("constructor_id").isNotNull()) \
        .select("year", "race_id", "constructor_id", "driver_id", "position")
    pairs = pair_within(quali, ["year", "race_id", "constructor_id"])
    counted = pairs.groupBy(F.col("a_driver_id").alias("a"), F.col("b_driver_id").alias("b")).agg(
        F.count_if(F.col("a_position") < F.col("b_position")).alias("a_wins"),
        F.count_if(F.col("b_position") < F.col("a_position")).alias("b_wins"))
    sides = F.array(F.struct(F.col("a").alias("driver_id"), F.col("b").alias("other_id"),
                             F.col("a_wins").alias("wins"), F.col("b_wins").alias("losses")),
                    F.struct(F.col("b").alias("driver_id"), F.col("a").alias("other_id"),
                             F.col("b_wins").alias("wins"), F.col("a_wins").alias("losses")))
    return counted.select(F.inline(sides))


def fit_strengths(duels: DataFrame) -> DataFrame:
    """``driver_id, strength, wins, losses``: how strongly each driver beats others, 1 being average.

    A driver of strength p beats one of strength q with probability p / (p + q); a unit normal
    prior on ln(strength) keeps unbeaten drivers finite. That is a logistic regression with one
    weight per driver, on the counts of each pair. The fitted weights, one number per driver, are
    all that Spark's driver holds. No duels give no rows.
    """
    totals = duels.groupBy("driver_id").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    duel_count = totals.agg(F.sum("wins")).first()[0]
    if not duel_count:
        return totals.select("driver_id", F.lit(None).cast("double").alias("strength"), "wins", "losses")
    index = StringIndexer(inputCol="driver_id", outputCol="i", stringOrderType="alphabetAsc").fit(totals)
    drivers = index.transform(totals)
    size = len(index.labels)

    @F.udf(VectorUDT())
    def contrast(i, j):
        return Vectors.sparse(size, {int(i): 1.0} if j is None else {int(i): 1.0, int(j): -1.0})

    numbers = drivers.select("driver_id", "i")
    others = numbers.select(F.col("driver_id").alias("other_id"), F.col("i").alias("j"))
    # Seen from both sides, each duel is one win and one loss, so both rows carry half its weight.
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), (F.col("wins") / 2).alias("weight")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("losses") / 2).alias("weight")))
    rows = duels.join(numbers, "driver_id").join(others, "other_id") \
        .select(contrast("i", "j").alias("features"), F.inline(outcomes)).where("weight > 0")
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False,
                               regParam=1 / duel_count, tol=1e-12, maxIter=1000).fit(rows)
    alone = drivers.withColumn("features", contrast("i", F.lit(None).cast("double")))
    log_strength = vector_to_array("rawPrediction")[1]
    return model.transform(alone).select("driver_id", F.exp(log_strength).alias("strength"), "wins", "losses")


def driver_strengths(season: Season) -> DataFrame:
    """Strength of every driver who ever had a teammate in qualifying, over all seasons."""
    duels = teammate_duels(season)
    # Fitting reads the counts several times; the checkpoint keeps the position feed out of that.
    checkpoint_root(duels.sparkSession)
    return fit_strengths(duels.checkpoint())
