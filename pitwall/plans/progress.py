"""How positions change while cars run: from lap to lap and from session to session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.classification import final_positions, kept_finals
from pitwall.operators.ordering import running_max_before

# Ten minutes of samples of one car make a block (order values step by half a microsecond).
BLOCK_ORDERS = 2 * 600 * 1_000_000
NO_END = (1 << 63) - 1


def lap_ends(laps: DataFrame) -> DataFrame:
    """``session_key, driver_number, lap_number, ends``: the laps with a known start.

    The last record of a lap counts. A lap ends when the car's next later lap starts; the
    last one stays open (null). The windows hold one car's laps of one session.
    """
    started = laps.groupBy("session_key", "driver_number", "lap_number") \
        .agg(F.max_by("date_start", "seq").alias("starts")).where(F.col("starts").isNotNull())
    car = Window.partitionBy("session_key", "driver_number").orderBy("starts")
    following = started.withColumn("next", F.lead("starts").over(car))
    # Laps that start together share the end that the last of them found.
    together = Window.partitionBy("session_key", "driver_number", "starts")
    later = F.when(F.col("next") > F.col("starts"), F.col("next"))
    return following.select("session_key", "driver_number", "lap_number", F.max(later).over(together).alias("ends"))


def lap_positions(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Each car's position at the end of every lap and the places it gained on that lap.

    The position is the latest one measured before the lap's end, however old. Lap ends and
    samples are ordered together in time, in blocks of ten minutes of one car, so samples
    are shuffled once and a crowded session spreads over many tasks.
    """
    ends = lap_ends(laps).select(
        F.struct("session_key", "driver_number").alias("car"), "lap_number",
        # An end sorts before the samples measured at the same instant, which do not count.
        F.coalesce(F.unix_micros("ends") * 2, F.lit(NO_END)).alias("at"))
    measured = samples.where((F.col("position") >= 1) & F.col("driver_number").isNotNull()).select(
        F.struct("session_key", "driver_number").alias("car"),
        (F.unix_micros("date") * 2 + 1).alias("at"),
        F.struct("date", "seq", "position").alias("sample"))
    timeline = ends.unionByName(measured, allowMissingColumns=True)
    found = running_max_before(timeline, "car", "at", "sample", "latest", block_rows=BLOCK_ORDERS) \
        .where(F.col("lap_number").isNotNull()) \
        .select("car.session_key", "car.driver_number", "lap_number", F.col("latest.position").alias("position"))
    previous = F.lag("position").over(Window.partitionBy("session_key", "driver_number").orderBy("lap_number"))
    return found.withColumn("places_gained", previous - F.col("position"))


def held_sessions(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Sessions with a known start, numbered within their meeting in the order they were held."""
    named = sessions.groupBy("session_key").agg(F.min_by(F.struct("meeting_key", "session_name"), "seq").alias("s"))
    starts = times.groupBy("session_key").agg(F.max_by("date_start", "seq").alias("starts"))
    number = F.row_number().over(Window.partitionBy("meeting_key").orderBy("starts", "session_key"))
    return named.join(starts, "session_key").select("session_key", "s.*", "starts") \
        .select("meeting_key", number.alias("session_no"), "session_key", "session_name")


def weekend_progress(sessions: DataFrame, times: DataFrame, samples: DataFrame) -> DataFrame:
    """Each driver's final position per session of a weekend and the places gained since their previous one."""
    finals = kept_finals(final_positions(samples)).select("session_key", "driver_number",
                                                          F.col("final").alias("position"))
    placed = held_sessions(sessions, times).join(finals, "session_key")
    previous = F.lag("position").over(Window.partitionBy("meeting_key", "driver_number").orderBy("session_no"))
    return placed.withColumn("places_gained", previous - F.col("position"))


def slow_laps(laps: DataFrame, tolerance: float = 5) -> DataFrame:
    """Laps on which a car lost more than ``tolerance`` times its usual deviation against its usual lap.

    Usual lap and usual deviation are medians over one car's laps of a session, so the slow laps
    themselves hardly move them. A lap without a known start, or whose next lap has none,
    has no time.
    """
    starts = laps.groupBy("session_key", "driver_number", "lap_number").agg(F.max_by("date_start", "seq").alias("starts"))
    in_order = Window.partitionBy("session_key", "driver_number").orderBy("lap_number")
    ends = F.when(F.lead("lap_number").over(in_order) == F.col("lap_number") + 1, F.lead("starts").over(in_order))
    car = Window.partitionBy("session_key", "driver_number")
    timed = starts.withColumn("ends", ends) \
        .withColumn("lap_us", F.unix_micros("ends") - F.unix_micros("starts")).where("lap_us > 0") \
        .withColumn("lost_us", F.col("lap_us") - F.median("lap_us").over(car)) \
        .withColumn("deviation_us", F.median(F.abs("lost_us")).over(car))
    return timed.where(F.col("lost_us") > tolerance * F.col("deviation_us")) \
        .select("session_key", "driver_number", "lap_number", "lap_us", "lost_us", "deviation_us")
