"""Held-out accuracy of the race finish model."""

from __future__ import annotations

import os
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitwall import jobs
from pitwall.plans.model import finish_features, holdout_errors, race_finish_model
from tests.conftest import data_root


@dataclass
class EntriesOnly:
    entries: DataFrame


def _entries_following_qualifying(spark) -> DataFrame:
    """Made-up classifications where the race order is the qualifying order with
    small swaps, so qualifying position carries most of the signal."""
    rng = random.Random(11)
    rows = []
    for year in (2030, 2031, 2032):
        for race in range(1, 21):
            grid = list(range(1, 21))
            rng.shuffle(grid)
            quali = {driver: pos for pos, driver in enumerate(grid, start=1)}
            noisy = sorted(grid, key=lambda d: quali[d] + rng.uniform(-2.5, 2.5))
            for driver in grid:
                rows.append((year, race, "qualifying", driver, driver // 2, quali[driver]))
            for pos, driver in enumerate(noisy, start=1):
                rows.append((year, race, "race", driver, driver // 2, pos))
    return spark.createDataFrame(rows, "year int, race_id int, session string, driver_id int, "
                                       "constructor_id int, position bigint")


def test_model_learns_qualifying_signal(spark):
    predictions = race_finish_model(EntriesOnly(_entries_following_qualifying(spark)))
    err = holdout_errors(predictions).head()
    assert err["rows"] > 0
    assert err["model_mae"] < 0.6 * err["mean_mae"]
    assert err["model_mae"] <= err["quali_mae"] * 1.15


def test_model_is_no_worse_than_baselines_on_feed_data(spark):
    predictions = jobs.race_finish_model(spark, os.path.join(data_root(), "sf0.01"))
    err = holdout_errors(predictions).head()
    assert err["model_mae"] <= err["quali_mae"]
    assert err["model_mae"] <= 1.05 * err["mean_mae"]


def test_form_features_use_only_earlier_rounds(spark):
    entries = spark.createDataFrame(
        [(2030, 1, "qualifying", 7, 1, 3), (2030, 1, "race", 7, 1, 5),
         (2030, 2, "qualifying", 7, 1, 2), (2030, 2, "race", 7, 1, 1),
         (2030, 3, "qualifying", 7, 1, 4), (2030, 3, "race", 7, 1, 9)],
        "year int, race_id int, session string, driver_id int, constructor_id int, position bigint")
    rows = {r.race_id: (r.driver_form, r.races_before) for r in finish_features(entries).collect()}
    assert rows == {1: (3.0, 0.0), 2: (5.0, 1.0), 3: (3.0, 2.0)}
