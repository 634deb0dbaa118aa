"""Race finish prediction from qualifying position and season form.

Features per (year, race, driver) with both a qualifying and a race entry:

* ``quali_position``
* ``driver_form``: mean race finish of the driver in earlier races of the season
* ``team_form``: mean race finish of the qualifying constructor in earlier races
* ``races_before``: how many earlier race entries the driver has that season
* ``field``: number of classified race entries in the race

Form uses only strictly earlier rounds (a range frame ending before the
current race id), so no feature sees the result it predicts. A first race
has no form; it falls back to the qualifying position. Races are split into
training and held-out sets by a hash of (year, race_id), so a whole race is
on one side. The model is a Spark MLlib gradient-boosted tree regressor,
trained on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.slots import align_sessions
from pitwall.plans.season import Season
from pitwall.session import checkpoint_root

FEATURES = ["quali_position", "driver_form", "team_form", "races_before", "field"]

# One race in this many is held out for evaluation.
HOLDOUT_EVERY = 5


def finish_features(entries: DataFrame) -> DataFrame:
    """Feature rows for every aligned (year, race, driver)."""
    pairs = align_sessions(entries)
    earlier = Window.partitionBy("year", "driver_id").orderBy("race_id") \
        .rangeBetween(Window.unboundedPreceding, -1)
    team_earlier = Window.partitionBy("year", "quali_constructor_id").orderBy("race_id") \
        .rangeBetween(Window.unboundedPreceding, -1)
    field = entries.where(F.col("session") == "qualifying").groupBy("year", "race_id") \
        .agg(F.count(F.lit(1)).cast("double").alias("field"))
    in_team = pairs.where(F.col("quali_constructor_id").isNotNull()).select(
        "year", "race_id", "driver_id", F.avg("race_position").over(team_earlier).alias("_team_form"))
    out = pairs.join(field, ["year", "race_id"], "inner").select(
        "year", "race_id", "driver_id", "field",
        F.col("quali_position").cast("double").alias("quali_position"),
        F.col("race_position").cast("double").alias("race_position"),
        F.avg("race_position").over(earlier).alias("_driver_form"),
        F.count(F.lit(1)).over(earlier).cast("double").alias("races_before"),
    ).join(in_team, ["year", "race_id", "driver_id"], "left")
    return out.select(
        "year", "race_id", "driver_id", "quali_position", "race_position",
        F.coalesce("_driver_form", "quali_position").alias("driver_form"),
        F.coalesce("_team_form", "quali_position").alias("team_form"),
        "races_before", "field",
        (F.abs(F.xxhash64("year", "race_id")) % HOLDOUT_EVERY == 0).alias("held_out"),
    )


def race_finish_model(season: Season, max_iter: int = 40, max_depth: int = 3, min_leaf: int = 20,
                      seed: int = 7) -> DataFrame:
    """Train on most races, predict every row; ``held_out`` marks evaluation rows.

    Absolute loss fits the median finish, so a few far-off places (a final of
    99 from a corrupt sample) do not drag predictions; leaves need at least
    ``min_leaf`` rows.
    """
    # Fitting scans the features once per boosting round; a reliable checkpoint
    # keeps those scans off the season build.
    checkpoint_root(season.entries.sparkSession)
    rows = finish_features(season.entries).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="race_position", predictionCol="predicted_finish",
                       maxIter=max_iter, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                       lossType="absolute", stepSize=0.3, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(rows.where(~F.col("held_out")))
    return model.transform(rows).select(
        "year", "race_id", "driver_id", "quali_position", "driver_form", "team_form", "races_before", "field",
        "predicted_finish", "race_position", "held_out")


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error on held-out rows of the model, of "finish where you
    qualified" and of the training mean."""
    train_mean = predictions.where(~F.col("held_out")).agg(F.avg("race_position")).head()[0]
    test = predictions.where("held_out")
    return test.agg(
        F.avg(F.abs(F.col("predicted_finish") - F.col("race_position"))).alias("model_mae"),
        F.avg(F.abs(F.col("quali_position") - F.col("race_position"))).alias("quali_mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("race_position"))).alias("mean_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
