"""Approximate answers with stated error, from mergeable sketches.

Sketches are built per partition and merged, so the state per group stays a
few kilobytes however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.slots import align_sessions
from pitwall.plans.season import Season

# HyperLogLog sketch size (log2 of buckets): 2^14 buckets give a relative
# standard error of about 0.8%, well inside a 5% bound.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers_per_season(meetings: DataFrame, samples: DataFrame) -> DataFrame:
    """Estimated distinct car numbers per season in the position feed.

    Samples are first reduced to one HLL sketch and a count per meeting (map-side,
    so the hot session costs nothing extra), the per-meeting rows meet the
    meeting's season, and sketches merge per season.
    """
    per_meeting = samples.groupBy("meeting_key").agg(
        F.hll_sketch_agg("driver_number", HLL_LG_K).alias("_sk"), F.count(F.lit(1)).alias("_n"))
    season_of = meetings.groupBy("meeting_key").agg(F.min_by("year", "seq").alias("year"))
    joined = per_meeting.join(season_of, "meeting_key", "inner")
    return joined.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("drivers_estimate"),
        F.sum("_n").cast("bigint").alias("samples"),
    )


def approx_position_gain_quantiles(season: Season, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of places gained over every aligned pair."""
    pairs = align_sessions(season.entries)
    agg = pairs.agg(
        F.percentile_approx("positions_gained", list(quantiles), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))).alias("_i", "_z"), "n") \
        .select(F.col("_z.quantile").alias("quantile"), F.col("_z.value").cast("bigint").alias("value"), "n")


def heavy_hitter_sessions(samples: DataFrame, share: float = 0.05) -> DataFrame:
    """Sessions holding at least ``share`` of all position samples.

    Counts per session come from a partial aggregate (one row per session per
    input partition before the shuffle) and are exact; the total is a scalar
    subquery over the same scan.
    """
    per_session = samples.groupBy("session_key").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = samples.agg(F.count(F.lit(1))).scalar()
    return per_session.where(F.col("rows_estimate") >= F.lit(share) * total).select(
        "session_key", "rows_estimate", (F.col("rows_estimate") / total).cast("double").alias("share_estimate"))
