"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``. Jobs that store
tables write under a new folder inside the session's ``spark.checkpoint.dir``
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import (
    feeds, graph, loader, pipelines, progress, proximity, ranking, reconcile, reports, season as season_plan, sketches, suggestions)
from pitwall.plans.loader import Sheets
from pitwall.plans.season import Season
from pitwall.session import conform, work_dir
from pitwall.sources.tables import Tables, table_path

SHEET_TABLES = ["quali_sheet_rows", "race_sheet_rows", "team_code_map", "driver_code_map", "track_code_map"]

LAP_POSITION_SCHEMA = "session_key string, driver_number int, lap_number int, position int, places_gained int"
SUGGESTION_SCHEMA = "kind string, name string, suggestion string, code string, distance int"


def _sheets(spark: SparkSession, base: str) -> Sheets:
    t = Tables(spark, base)
    return Sheets(t.quali_sheet_rows, t.race_sheet_rows, t.team_code_map, t.driver_code_map, t.track_code_map)


def _season(spark: SparkSession, base: str) -> Season:
    t = Tables(spark, base)
    return Season(t.feed_meetings, t.feed_sessions, t.feed_drivers, t.position_samples)


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).position_samples


# --- season builder -------------------------------------------------------

def season_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Drivers-feed records as season driver rows, last record per driver flagged."""
    out = season_plan.season_driver_records(Tables(spark, base).feed_drivers)
    return conform(out, "seq bigint, year int, driver_id int, driver_name string, team_name string, "
                        "country_code string, is_last boolean")


def season_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Meeting records as numbered season tracks, first meeting per circuit flagged."""
    out = season_plan.season_track_records(Tables(spark, base).feed_meetings)
    return conform(out, "year int, track_id int, track_name string, circuit_key string, country_name string, "
                        "location string, kept boolean")


def season_constructors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty team names per season, numbered by first appearance."""
    out = season_plan.season_constructors(Tables(spark, base).feed_drivers)
    return conform(out, "year int, constructor_id int, constructor_name string")


def pick_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The qualifying and race session chosen for every meeting."""
    from pitwall.operators.classification import pick_sessions as pick
    t = Tables(spark, base)
    return conform(pick(t.feed_meetings, t.feed_sessions),
                   "meeting_key string, quali_session_key string, race_session_key string")


def pack_position_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Every session's final places packed into an array of car numbers."""
    return conform(feeds.pack_position_arrays(_samples(spark, base)), "session_key string, positions array<int>")


def attach_constructor_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each season driver's last team and its season constructor id."""
    out = season_plan.driver_constructor_ids(Tables(spark, base).feed_drivers)
    return conform(out, "year int, driver_number int, team_name string, constructor_id int")


def meeting_positions(spark: SparkSession, base: str) -> DataFrame:
    """Samples and drivers of each meeting's chosen qualifying and race sessions."""
    t = Tables(spark, base)
    out = feeds.meeting_positions(t.feed_meetings, t.feed_sessions, t.position_samples)
    return conform(out, "meeting_key string, kind string, session_key string, samples bigint, drivers bigint")


def build_season(spark: SparkSession, base: str) -> DataFrame:
    """Build and store race documents and season dimensions for all seasons."""
    target = work_dir(spark, "season")
    out = pipelines.build_season(spark, _season(spark, base), target)
    return conform(out, "year int, race_id int, meeting_key string, circuit_key string, date string, "
                        "quali_positions string, race_positions string")


def build_entries_from_documents(spark: SparkSession, base: str) -> DataFrame:
    """Store the slot table flattened from the stored race documents."""
    target = work_dir(spark, "entries")
    docs = pipelines.build_season(spark, _season(spark, base), f"{target}/season")
    out = pipelines.write_entries(spark, season_plan.entries_from_documents(docs), f"{target}/entries")
    return conform(out, "year int, race_id int, session string, driver_id int, constructor_id int, position bigint")


# --- reports --------------------------------------------------------------

def list_constructors(spark: SparkSession, base: str) -> DataFrame:
    """All constructors of all seasons."""
    return conform(reports.list_constructors(_season(spark, base)),
                   "year int, constructor_id int, constructor_name string")


def drivers_with_teams(spark: SparkSession, base: str) -> DataFrame:
    """Season drivers with the constructor matching their team name."""
    return conform(reports.drivers_with_teams(_season(spark, base)),
                   "year int, driver_id int, driver_name string, team_name string, constructor_name string")


def list_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Season tracks with country and location."""
    return conform(reports.list_tracks(_season(spark, base)),
                   "year int, track_id int, track_name string, country_name string, location string")


def race_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every race with its track, country and date."""
    return conform(reports.race_calendar(_season(spark, base)),
                   "year int, race_id int, track_name string, country_name string, date string")


def quali_vs_race(spark: SparkSession, base: str, track_name: str = reports.DEFAULT_TRACK) -> DataFrame:
    """Qualifying against race positions at one named track."""
    return conform(reports.quali_vs_race(_season(spark, base), track_name),
                   "year int, race_id int, driver_id int, track_name string, driver_name string, "
                   "constructor_name string, quali_position bigint, race_position bigint, positions_gained bigint")


def top_position_gainers(spark: SparkSession, base: str) -> DataFrame:
    """The ten single-race drivers who gained most places."""
    return conform(reports.top_position_gainers(_season(spark, base)),
                   "rank int, driver_name string, constructor_name string, track_name string, "
                   "quali_position bigint, race_position bigint, positions_gained bigint")


def podium_counts(spark: SparkSession, base: str) -> DataFrame:
    """Podium finishes per driver and constructor name."""
    return conform(reports.podium_counts(_season(spark, base)),
                   "driver_name string, constructor_name string, podium_count bigint")


def driver_standings(spark: SparkSession, base: str) -> DataFrame:
    """Championship points per driver and constructor name."""
    return conform(reports.driver_standings(_season(spark, base)),
                   "driver_name string, constructor_name string, total_points bigint")


def constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    """Championship points per constructor name."""
    return conform(reports.constructor_standings(_season(spark, base)),
                   "constructor_name string, total_points bigint")


def best_finish(spark: SparkSession, base: str) -> DataFrame:
    """Best finish per driver and constructor with all tracks raced, best first."""
    return conform(reports.best_finish(_season(spark, base)),
                   "driver_name string, constructor_name string, best_finish bigint, tracks array<string>")


def teammate_quali_h2h(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying head-to-heads of teammates."""
    return conform(reports.teammate_quali_h2h(_season(spark, base)),
                   "team string, driver1 string, driver2 string, driver1_ahead bigint, driver2_ahead bigint")


def align_quali_race(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's qualifying and race position within one race."""
    return conform(reports.align_quali_race(_season(spark, base)),
                   "year int, race_id int, driver_id int, quali_position bigint, race_position bigint, "
                   "positions_gained bigint")


def season_driver_standings(spark: SparkSession, base: str) -> DataFrame:
    """Per-season driver championship table with ranks."""
    return conform(reports.season_driver_standings(_season(spark, base)),
                   "year int, driver_id int, points bigint, wins bigint, podiums bigint, races bigint, rank int")


def season_constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    """Per-season constructor championship table with ranks."""
    return conform(reports.season_constructor_standings(_season(spark, base)),
                   "year int, constructor_id int, points bigint, entries bigint, rank int")


def standings_after_each_round(spark: SparkSession, base: str) -> DataFrame:
    """Running points and rank of every driver after each round."""
    return conform(reports.standings_after_each_round(_season(spark, base)),
                   "year int, race_id int, driver_id int, cumulative_points bigint, rank int")


def teammate_race_h2h(spark: SparkSession, base: str) -> DataFrame:
    """Race head-to-heads of drivers sharing a constructor."""
    return conform(reports.teammate_race_h2h(_season(spark, base)),
                   "year int, constructor_id int, driver1_id int, driver2_id int, races bigint, "
                   "driver1_ahead bigint, driver2_ahead bigint")


def driver_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Season summary per driver."""
    return conform(reports.driver_season_summary(_season(spark, base)),
                   "year int, driver_id int, races bigint, qualis bigint, best_finish bigint, "
                   "avg_finish double, avg_quali double, points bigint")


def positions_gained_by_driver(spark: SparkSession, base: str) -> DataFrame:
    """Places gained from qualifying to race per driver and season."""
    return conform(reports.positions_gained_by_driver(_season(spark, base)),
                   "year int, driver_id int, races bigint, total_gained bigint, avg_gained double, "
                   "best_gain bigint, worst_gain bigint")


def track_position_change(spark: SparkSession, base: str) -> DataFrame:
    """How much the order changes from qualifying to race per circuit."""
    return conform(reports.track_position_change(_season(spark, base)),
                   "circuit_key string, races bigint, pairs bigint, avg_abs_change double, share_gained double")


def teammate_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Networks of drivers linked by sharing a constructor in a race."""
    return conform(graph.teammate_graph_components(_season(spark, base)),
                   "driver_id int, component int, size bigint")


# --- feed checks and sketches ----------------------------------------------

def dedupe_position_samples(spark: SparkSession, base: str) -> DataFrame:
    """Position samples without re-delivered copies."""
    return conform(feeds.dedupe_position_samples(_samples(spark, base)),
                   "seq bigint, session_key string, meeting_key string, driver_number int, position int, "
                   "date timestamp, copies bigint")


def late_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples that arrived after a later-measured sample of their session."""
    return conform(feeds.late_samples(_samples(spark, base)),
                   "seq bigint, session_key string, driver_number int, date timestamp, lateness_us bigint")


def position_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Final places claimed by several drivers."""
    return conform(feeds.position_clashes(_samples(spark, base)),
                   "session_key string, position int, winner int, losers array<int>, claimants bigint")


def classification_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Empty places and unusable finals per session."""
    return conform(feeds.classification_gaps(_samples(spark, base)),
                   "session_key string, length bigint, filled bigint, gaps bigint, dropped bigint")


def driver_team_changes(spark: SparkSession, base: str) -> DataFrame:
    """Drivers naming more than one team in a season."""
    return conform(feeds.driver_team_changes(Tables(spark, base).feed_drivers),
                   "year int, driver_number int, teams array<string>, last_team string, records bigint")


def invalid_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples that cannot place a driver, with the rule broken."""
    return conform(feeds.invalid_samples(_samples(spark, base)), "seq bigint, session_key string, reason string")


def approx_distinct_drivers_per_season(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct cars per season in the position feed."""
    t = Tables(spark, base)
    return conform(sketches.approx_distinct_drivers_per_season(t.feed_meetings, t.position_samples),
                   "year int, drivers_estimate double, samples bigint")


def approx_position_gain_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of places gained."""
    return conform(sketches.approx_position_gain_quantiles(_season(spark, base)),
                   "quantile double, value bigint, n bigint")


def heavy_hitter_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions holding at least 5% of the position feed."""
    return conform(sketches.heavy_hitter_sessions(_samples(spark, base)),
                   "session_key string, rows_estimate bigint, share_estimate double")


# --- sheet loader ----------------------------------------------------------

def season_sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    """Both sheets as one row set with sheet kind and season year."""
    return conform(loader.season_sheet_rows(_sheets(spark, base)),
                   "sheet string, file_name string, line_no int, year int, track string, position string, "
                   "driver string, team string, starting_grid string, fastest_lap_time string")


def year_from_file_name(spark: SparkSession, base: str) -> DataFrame:
    """Season year and row count of every sheet file."""
    return conform(loader.year_from_file_names(_sheets(spark, base)), "file_name string, year int, rows bigint")


def resolve_code_maps(spark: SparkSession, base: str) -> DataFrame:
    """One code per name and map: the last one listed."""
    return conform(loader.resolve_code_maps(_sheets(spark, base)),
                   "map string, name string, code string, first_line_no bigint, last_line_no bigint")


def code_lookup_or_unknown(spark: SparkSession, base: str) -> DataFrame:
    """Code and use count of every name used in the sheets."""
    return conform(loader.code_lookup_or_unknown(_sheets(spark, base)),
                   "kind string, name string, code string, rows bigint")


def normalize_qualifying(spark: SparkSession, base: str) -> DataFrame:
    """Coded qualifying facts, one per sheet row."""
    return conform(loader.normalize_qualifying(_sheets(spark, base)),
                   "file_name string, line_no int, year int, track_code string, driver_code string, "
                   "constructor_code string, position string")


def normalize_race(spark: SparkSession, base: str) -> DataFrame:
    """Coded race facts, one per sheet row, with the grid as an integer."""
    return conform(loader.normalize_race(_sheets(spark, base)),
                   "file_name string, line_no int, year int, track_code string, driver_code string, "
                   "constructor_code string, position string, starting_grid int, grid_valid boolean")


def reject_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every input row a load refuses, with its rule."""
    return conform(loader.rejected_rows(_sheets(spark, base)),
                   "source string, file_name string, line_no bigint, reason string, value string")


def code_map_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Codes shared by several names and names listed under several codes."""
    return conform(loader.code_map_conflicts(_sheets(spark, base)),
                   "map string, kind string, value string, members array<string>, n bigint")


def duplicate_sheet_files(spark: SparkSession, base: str) -> DataFrame:
    """Sheet files with lines that landed more than once."""
    return conform(loader.duplicate_sheet_files(_sheets(spark, base)),
                   "sheet string, file_name string, rows bigint, distinct_lines bigint, landings bigint")


def sheet_race_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying and race drivers of each sheet race."""
    return conform(loader.sheet_race_coverage(_sheets(spark, base)),
                   "year int, track string, quali_drivers bigint, race_drivers bigint, common bigint, "
                   "only_race bigint")


def load_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Store the three code dimensions, inserting only new ids."""
    target = work_dir(spark, "dimensions")
    out = pipelines.load_dimensions(spark, _sheets(spark, base), target)
    return conform(out, "dimension string, id string, name string")


def load_results(spark: SparkSession, base: str) -> DataFrame:
    """Store coded qualifying and race facts, rejected rows and dimensions."""
    pipelines.require_inputs(spark, [table_path(base, n) for n in SHEET_TABLES])
    target = work_dir(spark, "results")
    out = pipelines.load_results(spark, _sheets(spark, base), target)
    return conform(out, "session string, id bigint, year int, track_code string, driver_code string, "
                        "constructor_code string, position string, starting_grid int, file_name string, "
                        "line_no int")


def append_facts_with_ids(spark: SparkSession, base: str) -> DataFrame:
    """Append coded qualifying facts twice with continuing ids."""
    target = work_dir(spark, "appended")
    out = pipelines.append_qualifying_twice(spark, _sheets(spark, base), target)
    return conform(out, "id bigint, load int, file_name string, line_no int, year int, track_code string, "
                        "driver_code string, constructor_code string, position string")


def replace_season_results(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Reload one season by replacing its stored facts (run twice to show it is idempotent)."""
    sheets = _sheets(spark, base)
    target = work_dir(spark, "facts")
    pipelines.load_all_seasons(sheets, target)
    pipelines.replace_season(spark, sheets, target, year)
    out = pipelines.replace_season(spark, sheets, target, year)
    return conform(out, "session string, year int, track_code string, driver_code string, "
                        "constructor_code string, position string, starting_grid int, file_name string, "
                        "line_no int")


def build_one_season(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Rebuild one season from the feeds in a season store of its own."""
    return pipelines.build_one_season(spark, _season(spark, base), work_dir(spark, "season-store"), year)


def build_entries_from_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Store the slot table derived from stored sheet facts."""
    target = work_dir(spark, "sheet-entries")
    out = pipelines.entries_from_sheets(spark, _sheets(spark, base), target)
    return conform(out, "year int, race_id string, session string, driver_id string, constructor_id string, "
                        "position bigint")


def _facts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return loader.loadable_facts(_sheets(spark, base))


def grid_vs_finish(spark: SparkSession, base: str) -> DataFrame:
    """Places gained from grid to finish per driver code and season."""
    _, race = _facts(spark, base)
    return conform(loader.grid_vs_finish(race),
                   "year int, driver_code string, races bigint, places_gained bigint, avg_places_gained double")


def official_points_audit(spark: SparkSession, base: str) -> DataFrame:
    """Official sheet points against the points table."""
    coded = loader.normalize_race(_sheets(spark, base)).where("grid_valid")
    return conform(loader.official_points_audit(coded),
                   "year int, driver_code string, official_points bigint, table_points bigint, difference bigint")


def retirement_counts(spark: SparkSession, base: str) -> DataFrame:
    """Classified finishes, NC and DQ per driver code and season."""
    _, race = _facts(spark, base)
    return conform(loader.retirement_counts(race),
                   "year int, driver_code string, starts bigint, classified bigint, not_classified bigint, "
                   "disqualified bigint")


def sheet_driver_standings(spark: SparkSession, base: str) -> DataFrame:
    """Driver standings from the sheets by driver and constructor code."""
    quali, race = _facts(spark, base)
    entries = loader.entries_from_facts(quali, race)
    return conform(loader.sheet_driver_standings(entries),
                   "year int, driver_id string, constructor_id string, total_points bigint, races bigint")


# --- streaming -------------------------------------------------------------

def stream_final_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's final per session, kept by a stream over the position feed."""
    from pitwall.streaming.positions import run_final_positions
    out = run_final_positions(spark, base, work_dir(spark, "stream-finals"))
    return conform(out, "session_key string, driver_number int, position int, last_seq bigint, "
                        "first_seq bigint, samples bigint")


def stream_sample_rate(spark: SparkSession, base: str) -> DataFrame:
    """Samples and drivers per session and minute, kept by a stream."""
    from pitwall.streaming.positions import run_sample_rate
    out = run_sample_rate(spark, base, work_dir(spark, "stream-rate"))
    return conform(out, "session_key string, window_start timestamp, samples bigint, drivers bigint")


def stream_late_arrivals_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counts that close after a two-minute allowance; later samples are diverted."""
    from pitwall.streaming.positions import run_late_arrival_windows
    out = run_late_arrival_windows(spark, base, work_dir(spark, "stream-late"))
    return conform(out, "session_key string, window_start timestamp, samples bigint, diverted bigint, "
                        "closed boolean")


def incremental_sheet_load(spark: SparkSession, base: str) -> DataFrame:
    """Sheet files loaded as they land, each line once, resumable."""
    from pitwall.streaming.sheets import run_incremental_load
    out = run_incremental_load(spark, base, _sheets(spark, base), work_dir(spark, "stream-sheets"))
    return conform(out, "session string, year int, track_code string, driver_code string, "
                        "constructor_code string, position string, starting_grid int, file_name string, "
                        "line_no int")


def stream_race_documents(spark: SparkSession, base: str) -> DataFrame:
    """Race documents kept current while all four feeds stream in."""
    from pitwall.streaming.documents import run_document_stream
    out = run_document_stream(spark, base, work_dir(spark, "stream-documents"))
    return conform(out, "year int, race_id int, meeting_key string, circuit_key string, date string, "
                        "quali_positions string, race_positions string")


def race_finish_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted race finish for every aligned driver, trained on most races."""
    from pitwall.plans.model import race_finish_model as fit_and_predict
    return conform(fit_and_predict(_season(spark, base)),
                   "year int, race_id int, driver_id int, quali_position double, driver_form double, "
                   "team_form double, races_before double, field double, predicted_finish double, "
                   "race_position double, held_out boolean")


# --- added timing and standings jobs ----------------------------------------

def qualifying_session_times(spark: SparkSession, base: str) -> DataFrame:
    """Q1-Q3 times in seconds per qualifying line with the gap to pole."""
    from pitwall.plans.timing import qualifying_session_times as times
    return conform(times(_sheets(spark, base)),
                   "year int, track_code string, driver_code string, position string, q1_seconds double, "
                   "q2_seconds double, q3_seconds double, best_seconds double, gap_to_pole_seconds double, "
                   "file_name string, line_no int")


def race_time_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Finish status, gap to the winner, laps down and race time per race line."""
    from pitwall.plans.timing import race_time_gaps as gaps
    return conform(gaps(_sheets(spark, base)),
                   "year int, track_code string, driver_code string, position string, status string, "
                   "gap_seconds double, laps_down int, race_seconds double, file_name string, line_no int")


def fastest_lap_holders(spark: SparkSession, base: str) -> DataFrame:
    """Race lines credited with the fastest lap and the bonus points they carry."""
    from pitwall.plans.timing import fastest_lap_holders as holders
    return conform(holders(_sheets(spark, base)),
                   "year int, track_code string, driver_code string, position string, lap_time string, "
                   "lap_seconds double, official_points bigint, table_points bigint, bonus_points bigint, "
                   "file_name string, line_no int")


def constructor_standings_after_each_round(spark: SparkSession, base: str) -> DataFrame:
    """Running points and rank of every constructor after each round."""
    return conform(reports.constructor_standings_after_each_round(_season(spark, base)),
                   "year int, race_id int, constructor_id int, cumulative_points bigint, rank int")


def sprint_classifications(spark: SparkSession, base: str) -> DataFrame:
    """Sprint-qualifying and sprint classifications of every sprint weekend."""
    t = Tables(spark, base)
    out = season_plan.sprint_classifications(t.feed_meetings, t.feed_sessions, t.feed_drivers, t.position_samples)
    return conform(out, "year int, race_id int, meeting_key string, sprint_quali_session_key string, "
                        "sprint_session_key string, sprint_quali_positions string, sprint_positions string")


def qualifying_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying sessions, Q2 and Q3 appearances and timed Q3 laps per driver code and season."""
    from pitwall.plans.timing import qualifying_stage_counts as stages
    return conform(stages(_sheets(spark, base)),
                   "year int, driver_code string, sessions bigint, reached_q2 bigint, reached_q3 bigint, "
                   "timed_q3 bigint")


# --- progress, strengths and cross-checks ------------------------------------

def lap_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every car's position at the end of each lap and the places gained on it."""
    t = Tables(spark, base)
    return conform(progress.lap_positions(t.feed_laps, t.position_samples), LAP_POSITION_SCHEMA)


def weekend_progress(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's finals through a weekend's sessions in the order they were held."""
    t = Tables(spark, base)
    return conform(progress.weekend_progress(t.feed_sessions, t.feed_session_times, t.position_samples),
                   "meeting_key string, session_no int, session_key string, session_name string, "
                   "driver_number int, position int, places_gained int")


def driver_strengths(spark: SparkSession, base: str) -> DataFrame:
    """Car-independent driver ratings from qualifying duels of teammates."""
    from pitwall.plans.strengths import driver_strengths as rate
    return conform(rate(_season(spark, base)), "driver_id int, strength double, wins bigint, losses bigint")


def title_decided(spark: SparkSession, base: str) -> DataFrame:
    """The round that settled each season's drivers' championship, and who won it."""
    return conform(reports.title_decided(_season(spark, base)),
                   "year int, champion_id int, race_id int, rounds_left int, lead bigint")


def reconcile_sheets_with_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Race results of the sheets against those of the feeds, driver by driver."""
    return conform(reconcile.reconcile_sheets_with_feeds(Tables(spark, base).race_sheet_rows, _season(spark, base)),
                   "year int, track string, driver string, sheet_position bigint, feed_position bigint, "
                   "status string")


# --- closer looks at feeds, laps and results -----------------------------------

def suggest_codes(spark: SparkSession, base: str) -> DataFrame:
    """The closest coded names for every sheet name that the code maps miss."""
    sheets = _sheets(spark, base)
    return conform(suggestions.suggest_codes(suggestions.sheet_names(sheets), sheets), SUGGESTION_SCHEMA)


def running_nose_to_tail(spark: SparkSession, base: str) -> DataFrame:
    """How long each pair of drivers ran directly behind one another, per session."""
    return conform(proximity.running_nose_to_tail(_samples(spark, base)),
                   "session_key string, driver_a int, driver_b int, adjacent_us bigint")


def stream_lap_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every car's position at the end of each lap, kept current by a stream over laps and samples."""
    from pitwall.streaming.laps import run_lap_positions
    return conform(run_lap_positions(spark, base, work_dir(spark, "stream-laps")), LAP_POSITION_SCHEMA)


def position_feed_silences(spark: SparkSession, base: str) -> DataFrame:
    """The bursts in which each session's samples arrived, and the silences between them."""
    return conform(feeds.position_feed_silences(_samples(spark, base)),
                   "session_key string, burst_start timestamp, burst_end timestamp, samples bigint, silence_us bigint")


def slow_laps(spark: SparkSession, base: str) -> DataFrame:
    """Pit stops and other slow laps, judged against the same car's usual lap."""
    return conform(progress.slow_laps(Tables(spark, base).feed_laps),
                   "session_key string, driver_number int, lap_number int, lap_us bigint, lost_us double, "
                   "deviation_us double")


def scoring_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Every driver's longest run of races with points."""
    return conform(reports.scoring_streaks(_season(spark, base)),
                   "driver_id int, races bigint, first_year int, first_race_id int, last_year int, last_race_id int")


def points_with_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Championship points per driver with subtotals per constructor and season and a grand total."""
    return conform(reports.points_with_subtotals(_season(spark, base)),
                   "level string, year int, constructor_id int, driver_id int, points bigint, races bigint")


def finish_order_scores(spark: SparkSession, base: str) -> DataFrame:
    """Driver scores that count beating a strong driver for more."""
    return conform(ranking.finish_order_scores(_season(spark, base)),
                   "driver_id int, score double, beat bigint, beaten_by bigint")


def session_samples(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable random sample of 100 rows of every session of the position feed."""
    return conform(feeds.session_samples(_samples(spark, base)),
                   "seq bigint, session_key string, meeting_key string, driver_number int, position int, "
                   "date timestamp, session_rows bigint")


def late_data_effect(spark: SparkSession, base: str) -> DataFrame:
    """Championship points and ranks by order of arrival and by time of measurement."""
    return conform(reports.late_data_effect(_season(spark, base)),
                   "year int, driver_id int, points bigint, rank int, measured_points bigint, measured_rank int")


def merge_result_sources(spark: SparkSession, base: str) -> DataFrame:
    """Store one results table of all sessions, from the sheets or else from the feeds."""
    target = work_dir(spark, "merged-results")
    out = conform(reconcile.merge_result_sources(_sheets(spark, base), _season(spark, base)),
                  "year int, track string, session string, driver string, constructor_code string, position bigint, "
                  "source string")
    out.write.partitionBy("year").parquet(target)
    return spark.read.schema(out.schema).parquet(target).select(*out.columns)
