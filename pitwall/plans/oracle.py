"""Reference SQL (DuckDB dialect) that states what the jobs return.

Each entry is plain SQL over the landed tables, registered as views under
their table names. It is written directly from each job's definition, row by
row and with windows where that is the plainest statement, not as a copy of
the Spark plan. Tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

# Season tables shared by the report statements.
SEASON_CTES = """
sdrv AS (
  SELECT year, driver_number AS driver_id, full_name AS driver_name, team_name, country_code
  FROM (SELECT *, row_number() OVER (PARTITION BY year, driver_number ORDER BY seq DESC) AS rn
        FROM feed_drivers WHERE driver_number IS NOT NULL) WHERE rn = 1
),
scons AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY first_seq) AS INT) AS constructor_id,
         team_name AS constructor_name
  FROM (SELECT year, team_name, min(seq) AS first_seq FROM feed_drivers
        WHERE team_name IS NOT NULL AND team_name <> '' GROUP BY year, team_name)
),
strk_all AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY seq) AS INT) AS track_id,
         circuit_short_name AS track_name, circuit_key, country_name, location,
         seq = min(seq) OVER (PARTITION BY year, circuit_key) AS kept
  FROM feed_meetings
),
strk AS (SELECT * FROM strk_all WHERE kept),
dcons AS (
  SELECT l.year, l.driver_number, l.team_name, c.constructor_id
  FROM (SELECT year, driver_number, team_name FROM
          (SELECT *, row_number() OVER (PARTITION BY year, driver_number ORDER BY seq DESC) AS rn
           FROM feed_drivers WHERE driver_number IS NOT NULL) WHERE rn = 1) l
  LEFT JOIN scons c ON c.year = l.year AND c.constructor_name = l.team_name
),
meet AS (
  SELECT year, meeting_key, circuit_key, date_start AS date,
         CAST(row_number() OVER (PARTITION BY year ORDER BY seq) AS INT) AS race_id
  FROM (SELECT *, row_number() OVER (PARTITION BY year, meeting_key ORDER BY seq) AS rn FROM feed_meetings)
  WHERE rn = 1
),
picks AS (
  SELECT m.meeting_key,
         (SELECT arg_min(s.session_key, s.seq) FROM feed_sessions s
          WHERE s.meeting_key = m.meeting_key AND contains(s.session_name, 'Qualifying')) AS quali_session_key,
         (SELECT arg_min(s.session_key, s.seq) FROM feed_sessions s
          WHERE s.meeting_key = m.meeting_key AND contains(s.session_name, 'Race')) AS race_session_key
  FROM (SELECT DISTINCT meeting_key FROM feed_meetings) m
),
chosen AS (
  SELECT meeting_key, 'qualifying' AS kind, quali_session_key AS session_key FROM picks
  UNION ALL SELECT meeting_key, 'race' AS kind, race_session_key AS session_key FROM picks
),
fin AS (
  SELECT session_key, driver_number, position AS final, first_seq FROM (
    SELECT session_key, driver_number, position,
           row_number() OVER (PARTITION BY session_key, driver_number ORDER BY seq DESC) AS rn,
           min(seq) OVER (PARTITION BY session_key, driver_number) AS first_seq
    FROM position_samples WHERE driver_number IS NOT NULL) WHERE rn = 1
),
slots AS (
  SELECT year, race_id, kind, place, driver_id, constructor_id FROM (
    SELECT m.year, m.race_id, c.kind, f.final AS place, f.driver_number AS driver_id, dc.constructor_id,
           row_number() OVER (PARTITION BY m.year, m.race_id, c.kind, f.final ORDER BY f.first_seq DESC) AS rn
    FROM fin f JOIN chosen c ON c.session_key = f.session_key
    JOIN meet m ON m.meeting_key = c.meeting_key
    LEFT JOIN dcons dc ON dc.year = m.year AND dc.driver_number = f.driver_number
    WHERE f.final IS NOT NULL AND f.final >= 1) WHERE rn = 1
),
entries AS (
  SELECT year, race_id, kind AS session, driver_id, constructor_id, CAST(place AS BIGINT) AS position FROM slots
),
race_e AS (SELECT * FROM entries WHERE session = 'race'),
pairs AS (
  SELECT q.year, q.race_id, q.driver_id, q.position AS quali_position, r.position AS race_position,
         q.constructor_id AS quali_constructor_id, q.position - r.position AS positions_gained
  FROM entries q JOIN entries r ON q.year = r.year AND q.race_id = r.race_id AND q.driver_id = r.driver_id
  WHERE q.session = 'qualifying' AND r.session = 'race'
),
gains AS (
  SELECT p.year, p.race_id, p.driver_id, t.track_name, d.driver_name, c.constructor_name,
         p.quali_position, p.race_position, p.positions_gained
  FROM pairs p
  JOIN sdrv d ON d.year = p.year AND d.driver_id = p.driver_id
  JOIN scons c ON c.year = p.year AND c.constructor_id = p.quali_constructor_id
  JOIN meet m ON m.year = p.year AND m.race_id = p.race_id
  JOIN strk t ON t.year = p.year AND t.circuit_key = m.circuit_key
)
"""

# Points for places 1-10 in a DuckDB list (1-based); other places score 0.
_POINTS = "coalesce(CASE WHEN {p} BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][{p}] END, 0)"


def _season(select: str) -> str:
    return "WITH " + SEASON_CTES + select


def _points(col: str) -> str:
    return _POINTS.format(p=col)


SEASON_DRIVERS_SQL = """
SELECT seq, year, driver_number AS driver_id, full_name AS driver_name, team_name, country_code,
       CASE WHEN driver_number IS NULL THEN TRUE
            ELSE seq = max(seq) OVER (PARTITION BY year, driver_number) END AS is_last
FROM feed_drivers
"""

SEASON_TRACKS_SQL = _season("SELECT year, track_id, track_name, circuit_key, country_name, location, kept FROM strk_all")

SEASON_CONSTRUCTORS_SQL = _season("SELECT year, constructor_id, constructor_name FROM scons")

PICK_SESSIONS_SQL = _season("SELECT meeting_key, quali_session_key, race_session_key FROM picks")

ATTACH_CONSTRUCTOR_IDS_SQL = _season("SELECT year, driver_number, team_name, constructor_id FROM dcons")

MEETING_POSITIONS_SQL = _season("""
SELECT c.meeting_key, c.kind, c.session_key,
       CAST((SELECT count(*) FROM position_samples p WHERE p.session_key = c.session_key) AS BIGINT) AS samples,
       CAST((SELECT count(DISTINCT p.driver_number) FROM position_samples p
             WHERE p.session_key = c.session_key) AS BIGINT) AS drivers
FROM chosen c
""")

PACK_POSITION_ARRAYS_SQL = _season("""
, won AS (
  SELECT session_key, final AS place, driver_number FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, final ORDER BY first_seq DESC) AS rn
    FROM fin WHERE final IS NOT NULL AND final >= 1) WHERE rn = 1
), lens AS (SELECT session_key, max(place) AS n FROM won GROUP BY session_key),
cells AS (SELECT session_key, unnest(generate_series(1, n)) AS i FROM lens)
SELECT s.session_key,
       coalesce((SELECT list(w.driver_number ORDER BY c.i) FROM cells c
                 LEFT JOIN won w ON w.session_key = c.session_key AND w.place = c.i
                 WHERE c.session_key = s.session_key), []) AS positions
FROM (SELECT DISTINCT session_key FROM fin) s
""")

_DOCS = """
, lens AS (SELECT year, race_id, kind, max(place) AS n FROM slots GROUP BY year, race_id, kind),
cells AS (SELECT year, race_id, kind, unnest(generate_series(1, n)) AS i FROM lens),
arr AS (
  SELECT c.year, c.race_id, c.kind,
         '[' || string_agg(CASE WHEN s.driver_id IS NULL THEN 'null'
                                ELSE '{"driver_id":' || CAST(s.driver_id AS VARCHAR)
                                     || coalesce(',"constructor_id":' || CAST(s.constructor_id AS VARCHAR), '')
                                     || '}' END, ',' ORDER BY c.i) || ']' AS js
  FROM cells c LEFT JOIN slots s ON s.year = c.year AND s.race_id = c.race_id AND s.kind = c.kind AND s.place = c.i
  GROUP BY c.year, c.race_id, c.kind
),
docs AS (
  SELECT m.year, m.race_id, m.meeting_key, m.circuit_key, m.date,
         coalesce(q.js, '[]') AS quali_positions, coalesce(r.js, '[]') AS race_positions
  FROM meet m
  LEFT JOIN arr q ON q.year = m.year AND q.race_id = m.race_id AND q.kind = 'qualifying'
  LEFT JOIN arr r ON r.year = m.year AND r.race_id = m.race_id AND r.kind = 'race'
)
"""

BUILD_SEASON_SQL = _season(_DOCS + "SELECT * FROM docs")

BUILD_ENTRIES_FROM_DOCUMENTS_SQL = _season("SELECT * FROM entries")

LIST_CONSTRUCTORS_SQL = _season("SELECT year, constructor_id, constructor_name FROM scons")

DRIVERS_WITH_TEAMS_SQL = _season("""
SELECT d.year, d.driver_id, d.driver_name, d.team_name, c.constructor_name
FROM sdrv d JOIN scons c ON c.year = d.year AND c.constructor_name = d.team_name
ORDER BY c.constructor_name, d.driver_name
""")

LIST_TRACKS_SQL = _season("""
SELECT year, track_id, track_name, country_name, location FROM strk
ORDER BY country_name NULLS LAST, track_name
""")

RACE_CALENDAR_SQL = _season("""
SELECT m.year, m.race_id, t.track_name, t.country_name, m.date
FROM meet m JOIN strk t ON t.year = m.year AND t.circuit_key = m.circuit_key ORDER BY m.date
""")

QUALI_VS_RACE_SQL = _season("SELECT * FROM gains WHERE track_name = 'Belmont'")

TOP_POSITION_GAINERS_SQL = _season("""
SELECT CAST(row_number() OVER (ORDER BY positions_gained DESC, year, race_id, driver_id) AS INT) AS rank,
       driver_name, constructor_name, track_name, quali_position, race_position, positions_gained
FROM gains ORDER BY positions_gained DESC, year, race_id, driver_id LIMIT 10
""")

PODIUM_COUNTS_SQL = _season("""
SELECT d.driver_name, c.constructor_name, count(*) AS podium_count
FROM race_e e JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id
JOIN scons c ON c.year = e.year AND c.constructor_id = e.constructor_id
WHERE e.position <= 3 GROUP BY d.driver_name, c.constructor_name
""")

DRIVER_STANDINGS_SQL = _season(f"""
SELECT d.driver_name, c.constructor_name, CAST(sum({_points('e.position')}) AS BIGINT) AS total_points
FROM race_e e JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id
JOIN scons c ON c.year = e.year AND c.constructor_id = e.constructor_id
GROUP BY d.driver_name, c.constructor_name
""")

CONSTRUCTOR_STANDINGS_SQL = _season(f"""
SELECT c.constructor_name, CAST(sum({_points('e.position')}) AS BIGINT) AS total_points
FROM race_e e JOIN scons c ON c.year = e.year AND c.constructor_id = e.constructor_id
GROUP BY c.constructor_name
""")

BEST_FINISH_SQL = _season("""
SELECT d.driver_name, c.constructor_name, min(e.position) AS best_finish,
       list(t.track_name ORDER BY e.position, t.track_name) AS tracks
FROM race_e e JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id
JOIN scons c ON c.year = e.year AND c.constructor_id = e.constructor_id
JOIN meet m ON m.year = e.year AND m.race_id = e.race_id
JOIN strk t ON t.year = e.year AND t.circuit_key = m.circuit_key
GROUP BY d.driver_name, c.constructor_name
""")

TEAMMATE_QUALI_H2H_SQL = _season("""
, q AS (SELECT e.*, d.driver_name, d.team_name FROM entries e
        JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id WHERE e.session = 'qualifying')
SELECT c.constructor_name AS team, a.driver_name AS driver1, b.driver_name AS driver2,
       count(*) FILTER (WHERE a.position < b.position) AS driver1_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS driver2_ahead
FROM q a JOIN q b ON a.year = b.year AND a.race_id = b.race_id AND a.team_name = b.team_name
                 AND a.driver_id < b.driver_id
JOIN scons c ON c.year = a.year AND c.constructor_id = a.constructor_id
GROUP BY c.constructor_name, a.driver_name, b.driver_name
""")

ALIGN_QUALI_RACE_SQL = _season(
    "SELECT year, race_id, driver_id, quali_position, race_position, positions_gained FROM pairs")

SEASON_DRIVER_STANDINGS_SQL = _season(f"""
, t AS (SELECT year, driver_id, CAST(sum({_points('position')}) AS BIGINT) AS points,
               count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position <= 3) AS podiums,
               count(*) AS races
        FROM race_e GROUP BY year, driver_id)
SELECT *, CAST(1 + (SELECT count(*) FROM t o WHERE o.year = t.year AND o.points > t.points) AS INT) AS rank FROM t
""")

SEASON_CONSTRUCTOR_STANDINGS_SQL = _season(f"""
, t AS (SELECT year, constructor_id, CAST(sum({_points('position')}) AS BIGINT) AS points, count(*) AS entries
        FROM race_e WHERE constructor_id IS NOT NULL GROUP BY year, constructor_id)
SELECT *, CAST(1 + (SELECT count(*) FROM t o WHERE o.year = t.year AND o.points > t.points) AS INT) AS rank FROM t
""")

STANDINGS_AFTER_EACH_ROUND_SQL = _season(f"""
, firsts AS (SELECT year, driver_id, min(race_id) AS first_race FROM race_e GROUP BY year, driver_id),
rows_ AS (SELECT f.year, m.race_id, f.driver_id FROM firsts f JOIN meet m ON m.year = f.year AND m.race_id >= f.first_race),
cum AS (SELECT r.year, r.race_id, r.driver_id,
               CAST((SELECT coalesce(sum({_points('e.position')}), 0) FROM race_e e
                     WHERE e.year = r.year AND e.driver_id = r.driver_id AND e.race_id <= r.race_id) AS BIGINT)
               AS cumulative_points
        FROM rows_ r)
SELECT *, CAST(1 + (SELECT count(*) FROM cum o WHERE o.year = cum.year AND o.race_id = cum.race_id
                    AND o.cumulative_points > cum.cumulative_points) AS INT) AS rank FROM cum
""")

TEAMMATE_RACE_H2H_SQL = _season("""
SELECT a.year, a.constructor_id, a.driver_id AS driver1_id, b.driver_id AS driver2_id, count(*) AS races,
       count(*) FILTER (WHERE a.position < b.position) AS driver1_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS driver2_ahead
FROM race_e a JOIN race_e b ON a.year = b.year AND a.race_id = b.race_id AND a.constructor_id = b.constructor_id
                           AND a.driver_id < b.driver_id
GROUP BY a.year, a.constructor_id, a.driver_id, b.driver_id
""")

DRIVER_SEASON_SUMMARY_SQL = _season(f"""
SELECT year, driver_id,
       count(*) FILTER (WHERE session = 'race') AS races,
       count(*) FILTER (WHERE session = 'qualifying') AS qualis,
       min(position) FILTER (WHERE session = 'race') AS best_finish,
       avg(position) FILTER (WHERE session = 'race') AS avg_finish,
       avg(position) FILTER (WHERE session = 'qualifying') AS avg_quali,
       CAST(coalesce(sum({_points('position')}) FILTER (WHERE session = 'race'), 0) AS BIGINT) AS points
FROM entries GROUP BY year, driver_id
""")

POSITIONS_GAINED_BY_DRIVER_SQL = _season("""
SELECT year, driver_id, count(*) AS races, CAST(sum(positions_gained) AS BIGINT) AS total_gained,
       avg(positions_gained) AS avg_gained, max(positions_gained) AS best_gain, min(positions_gained) AS worst_gain
FROM pairs GROUP BY year, driver_id
""")

TRACK_POSITION_CHANGE_SQL = _season("""
SELECT m.circuit_key, count(DISTINCT (p.year, p.race_id)) AS races, count(*) AS pairs,
       avg(abs(p.positions_gained)) AS avg_abs_change,
       avg(CASE WHEN p.positions_gained > 0 THEN 1.0 ELSE 0.0 END) AS share_gained
FROM pairs p JOIN meet m ON m.year = p.year AND m.race_id = p.race_id GROUP BY m.circuit_key
""")

DEDUPE_POSITION_SAMPLES_SQL = """
SELECT min(seq) AS seq, session_key, meeting_key, driver_number, position, date, count(*) AS copies
FROM position_samples GROUP BY session_key, meeting_key, driver_number, position, date
"""

LATE_SAMPLES_SQL = """
SELECT seq, session_key, driver_number, date,
       CAST(epoch_us(latest_before) - epoch_us(date) AS BIGINT) AS lateness_us
FROM (SELECT *, max(date) OVER (PARTITION BY session_key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM position_samples)
WHERE latest_before > date
"""

POSITION_CLASHES_SQL = _season("""
, k AS (SELECT * FROM fin WHERE final IS NOT NULL AND final >= 1)
SELECT session_key, final AS position, arg_max(driver_number, first_seq) AS winner,
       list_sort(list(driver_number) FILTER (WHERE driver_number <> w)) AS losers, count(*) AS claimants
FROM (SELECT *, first_value(driver_number) OVER (PARTITION BY session_key, final ORDER BY first_seq DESC) AS w FROM k)
GROUP BY session_key, final HAVING count(*) >= 2
""")

CLASSIFICATION_GAPS_SQL = _season("""
SELECT session_key,
       CAST(coalesce(max(final) FILTER (WHERE final >= 1), 0) AS BIGINT) AS length,
       count(DISTINCT final) FILTER (WHERE final >= 1) AS filled,
       CAST(coalesce(max(final) FILTER (WHERE final >= 1), 0) AS BIGINT)
         - count(DISTINCT final) FILTER (WHERE final >= 1) AS gaps,
       count(*) FILTER (WHERE final IS NULL OR final < 1) AS dropped
FROM fin GROUP BY session_key
""")

DRIVER_TEAM_CHANGES_SQL = """
WITH t AS (SELECT year, driver_number, team_name, min(seq) AS first_seq FROM feed_drivers
           WHERE driver_number IS NOT NULL AND team_name IS NOT NULL AND team_name <> ''
           GROUP BY year, driver_number, team_name),
l AS (SELECT year, driver_number, list(team_name ORDER BY first_seq) AS teams FROM t
      GROUP BY year, driver_number HAVING count(*) >= 2),
s AS (SELECT year, driver_number, count(*) AS records,
             (array_agg(team_name ORDER BY seq DESC))[1] AS last_team
      FROM feed_drivers WHERE driver_number IS NOT NULL GROUP BY year, driver_number)
SELECT l.year, l.driver_number, l.teams, s.last_team, s.records
FROM l JOIN s ON s.year = l.year AND s.driver_number = l.driver_number
"""

INVALID_SAMPLES_SQL = """
WITH f AS (SELECT session_key, count(DISTINCT driver_number) AS field FROM position_samples GROUP BY session_key)
SELECT p.seq, p.session_key,
       CASE WHEN p.driver_number IS NULL THEN 'null_driver'
            WHEN p.position IS NULL THEN 'null_position'
            WHEN p.position < 1 THEN 'non_positive'
            WHEN p.position > f.field THEN 'above_field' END AS reason
FROM position_samples p JOIN f ON f.session_key = p.session_key
WHERE p.driver_number IS NULL OR p.position IS NULL OR p.position < 1 OR p.position > f.field
"""

HEAVY_HITTER_SESSIONS_SQL = """
SELECT session_key, count(*) AS rows_estimate,
       count(*) / (SELECT count(*) FROM position_samples) AS share_estimate
FROM position_samples GROUP BY session_key
HAVING count(*) >= 0.05 * (SELECT count(*) FROM position_samples)
"""

# --- sheets -------------------------------------------------------------------

# Season year from a sheet file name: four digits right after "Formula1_".
_YEAR = "CAST(nullif(regexp_extract({f}, 'Formula1_([0-9]{{4}})', 1), '') AS INTEGER)"

SHEET_CTES = """
rmap AS (
  SELECT 'track' AS kind, track_name AS name, unique_code AS code FROM
    (SELECT *, row_number() OVER (PARTITION BY track_name ORDER BY line_no DESC) AS rn FROM track_code_map
     WHERE track_name IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'driver', driver_name, unique_code FROM
    (SELECT *, row_number() OVER (PARTITION BY driver_name ORDER BY line_no DESC) AS rn FROM driver_code_map
     WHERE driver_name IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'team', constructor_name, unique_code FROM
    (SELECT *, row_number() OVER (PARTITION BY constructor_name ORDER BY line_no DESC) AS rn FROM team_code_map
     WHERE constructor_name IS NOT NULL) WHERE rn = 1
),
ok_code AS (SELECT kind, name, CASE WHEN code IS NULL OR code = '' THEN 'UNKNOWN' ELSE code END AS code FROM rmap),
nq AS (
  SELECT q.file_name, q.line_no, """ + _YEAR.format(f="q.file_name") + """ AS year,
         coalesce(t.code, 'UNKNOWN') AS track_code, coalesce(d.code, 'UNKNOWN') AS driver_code,
         coalesce(c.code, 'UNKNOWN') AS constructor_code, q.position
  FROM quali_sheet_rows q
  LEFT JOIN ok_code t ON t.kind = 'track' AND t.name = q.track
  LEFT JOIN ok_code d ON d.kind = 'driver' AND d.name = q.driver
  LEFT JOIN ok_code c ON c.kind = 'team' AND c.name = q.team
),
nr AS (
  SELECT r.file_name, r.line_no, """ + _YEAR.format(f="r.file_name") + """ AS year,
         coalesce(t.code, 'UNKNOWN') AS track_code, coalesce(d.code, 'UNKNOWN') AS driver_code,
         coalesce(c.code, 'UNKNOWN') AS constructor_code, r.position,
         CASE WHEN regexp_full_match(r.starting_grid, '[+-]?[0-9]+') THEN TRY_CAST(r.starting_grid AS INTEGER) END
           AS starting_grid,
         r.starting_grid IS NULL OR regexp_full_match(r.starting_grid, '[+-]?[0-9]+') AS grid_valid,
         r.points
  FROM race_sheet_rows r
  LEFT JOIN ok_code t ON t.kind = 'track' AND t.name = r.track
  LEFT JOIN ok_code d ON d.kind = 'driver' AND d.name = r.driver
  LEFT JOIN ok_code c ON c.kind = 'team' AND c.name = r.team
),
race_f AS (SELECT * FROM nr WHERE grid_valid),
place_q AS (SELECT *, CASE WHEN regexp_full_match(position, '[0-9]+') AND TRY_CAST(position AS BIGINT) >= 1
                           THEN TRY_CAST(position AS BIGINT) END AS place FROM nq),
place_r AS (SELECT *, CASE WHEN regexp_full_match(position, '[0-9]+') AND TRY_CAST(position AS BIGINT) >= 1
                           THEN TRY_CAST(position AS BIGINT) END AS place FROM race_f),
sheet_slots AS (
  SELECT year, race_id, session, driver_id,
         arg_min(constructor_id, (position, constructor_id IS NULL, constructor_id)) AS constructor_id,
         min(position) AS position
  FROM (SELECT year, track_code AS race_id, 'qualifying' AS session, driver_code AS driver_id, place AS position,
               CASE WHEN constructor_code <> 'UNKNOWN' THEN constructor_code END AS constructor_id FROM place_q
        UNION ALL
        SELECT year, track_code, 'race', driver_code, place,
               CASE WHEN constructor_code <> 'UNKNOWN' THEN constructor_code END FROM place_r)
  WHERE position IS NOT NULL AND year IS NOT NULL AND race_id <> 'UNKNOWN' AND driver_id <> 'UNKNOWN'
  GROUP BY year, race_id, session, driver_id
)
"""


def _sheets(select: str) -> str:
    return "WITH " + SHEET_CTES + select


SEASON_SHEET_ROWS_SQL = f"""
SELECT 'qualifying' AS sheet, file_name, line_no, {_YEAR.format(f='file_name')} AS year, track, position, driver,
       team, CAST(NULL AS VARCHAR) AS starting_grid, CAST(NULL AS VARCHAR) AS fastest_lap_time
FROM quali_sheet_rows
UNION ALL
SELECT 'race', file_name, line_no, {_YEAR.format(f='file_name')}, track, position, driver, team, starting_grid,
       coalesce(fastest_lap, fastest_lap_time)
FROM race_sheet_rows
"""

YEAR_FROM_FILE_NAME_SQL = f"""
SELECT file_name, {_YEAR.format(f='file_name')} AS year, count(*) AS rows
FROM (SELECT file_name FROM quali_sheet_rows UNION ALL SELECT file_name FROM race_sheet_rows)
GROUP BY file_name
"""

RESOLVE_CODE_MAPS_SQL = """
SELECT 'constructors' AS map, constructor_name AS name,
       (array_agg(unique_code ORDER BY line_no DESC))[1] AS code, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM team_code_map WHERE constructor_name IS NOT NULL GROUP BY constructor_name
UNION ALL
SELECT 'drivers', driver_name, (array_agg(unique_code ORDER BY line_no DESC))[1], min(line_no), max(line_no)
FROM driver_code_map WHERE driver_name IS NOT NULL GROUP BY driver_name
UNION ALL
SELECT 'tracks', track_name, (array_agg(unique_code ORDER BY line_no DESC))[1], min(line_no), max(line_no)
FROM track_code_map WHERE track_name IS NOT NULL GROUP BY track_name
"""

CODE_LOOKUP_OR_UNKNOWN_SQL = _sheets("""
, cells AS (
  SELECT 'track' AS kind, track AS name FROM quali_sheet_rows UNION ALL SELECT 'driver', driver FROM quali_sheet_rows
  UNION ALL SELECT 'team', team FROM quali_sheet_rows UNION ALL SELECT 'track', track FROM race_sheet_rows
  UNION ALL SELECT 'driver', driver FROM race_sheet_rows UNION ALL SELECT 'team', team FROM race_sheet_rows)
SELECT c.kind, c.name, coalesce(o.code, 'UNKNOWN') AS code, count(*) AS rows
FROM cells c LEFT JOIN ok_code o ON o.kind = c.kind AND o.name = c.name
WHERE c.name IS NOT NULL GROUP BY c.kind, c.name, o.code
""")

NORMALIZE_QUALIFYING_SQL = _sheets("SELECT * FROM nq")

NORMALIZE_RACE_SQL = _sheets(
    "SELECT file_name, line_no, year, track_code, driver_code, constructor_code, position, starting_grid, "
    "grid_valid FROM nr")

REJECT_INVALID_ROWS_SQL = """
WITH last_team AS (SELECT constructor_name AS name, arg_max(line_no, line_no) AS line_no FROM team_code_map
                   GROUP BY constructor_name),
lt AS (SELECT m.line_no, m.unique_code, m.constructor_name AS name FROM team_code_map m
       JOIN last_team l ON l.line_no = m.line_no),
last_driver AS (SELECT driver_name AS name, max(line_no) AS line_no FROM driver_code_map GROUP BY driver_name),
ld AS (SELECT m.line_no, m.unique_code, m.driver_name AS name FROM driver_code_map m
       JOIN last_driver l ON l.line_no = m.line_no),
last_track AS (SELECT track_name AS name, max(line_no) AS line_no FROM track_code_map GROUP BY track_name),
ltr AS (SELECT m.line_no, m.unique_code, m.track_name AS name FROM track_code_map m
        JOIN last_track l ON l.line_no = m.line_no),
maps AS (SELECT 'team_code_map' AS source, * FROM lt UNION ALL SELECT 'driver_code_map', * FROM ld
         UNION ALL SELECT 'track_code_map', * FROM ltr)
SELECT 'race_sheet_rows' AS source, file_name, CAST(line_no AS BIGINT) AS line_no, 'starting_grid' AS reason,
       starting_grid AS value
FROM race_sheet_rows WHERE starting_grid IS NOT NULL AND NOT regexp_full_match(starting_grid, '[+-]?[0-9]+')
UNION ALL
SELECT source, CAST(NULL AS VARCHAR), line_no,
       CASE WHEN unique_code IS NULL OR unique_code = '' THEN 'null_key' ELSE 'null_name' END,
       CASE WHEN unique_code IS NULL OR unique_code = '' THEN unique_code ELSE name END
FROM maps WHERE unique_code IS NULL OR unique_code = '' OR name IS NULL
"""

APPEND_FACTS_WITH_IDS_SQL = _sheets("""
, numbered AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS rn, count(*) OVER () AS n FROM nq)
SELECT CAST(rn AS BIGINT) AS id, 1 AS load, file_name, line_no, year, track_code, driver_code, constructor_code,
       position FROM numbered
UNION ALL
SELECT CAST(rn + n AS BIGINT), 2, file_name, line_no, year, track_code, driver_code, constructor_code, position
FROM numbered
""")

LOAD_DIMENSIONS_SQL = """
WITH r AS (
  SELECT 'constructors' AS dimension, constructor_name AS name, arg_max(unique_code, line_no) AS code,
         min(line_no) AS first_line FROM team_code_map WHERE constructor_name IS NOT NULL GROUP BY constructor_name
  UNION ALL
  SELECT 'drivers', driver_name, arg_max(unique_code, line_no), min(line_no) FROM driver_code_map
  WHERE driver_name IS NOT NULL GROUP BY driver_name
  UNION ALL
  SELECT 'tracks', track_name, arg_max(unique_code, line_no), min(line_no) FROM track_code_map
  WHERE track_name IS NOT NULL GROUP BY track_name)
SELECT dimension, code AS id, arg_min(name, first_line) AS name FROM r
WHERE code IS NOT NULL AND code <> '' GROUP BY dimension, code
"""

CODE_MAP_CONFLICTS_SQL = """
WITH m AS (SELECT 'constructors' AS map, line_no, unique_code AS code, constructor_name AS name FROM team_code_map
           UNION ALL SELECT 'drivers', line_no, unique_code, driver_name FROM driver_code_map
           UNION ALL SELECT 'tracks', line_no, unique_code, track_name FROM track_code_map),
last AS (SELECT map, name, code FROM
         (SELECT *, row_number() OVER (PARTITION BY map, name ORDER BY line_no DESC) AS rn FROM m
          WHERE name IS NOT NULL) WHERE rn = 1)
SELECT map, 'shared_code' AS kind, code AS value, list_sort(list(DISTINCT name)) AS members,
       CAST(count(DISTINCT name) AS BIGINT) AS n
FROM last WHERE code IS NOT NULL AND code <> '' GROUP BY map, code HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT map, 'rebound_name', name, list_sort(list(DISTINCT code)), CAST(count(DISTINCT code) AS BIGINT)
FROM m WHERE name IS NOT NULL AND code IS NOT NULL GROUP BY map, name HAVING count(DISTINCT code) >= 2
"""

DUPLICATE_SHEET_FILES_SQL = """
WITH l AS (SELECT 'qualifying' AS sheet, file_name, line_no, count(*) AS n FROM quali_sheet_rows
           GROUP BY file_name, line_no
           UNION ALL SELECT 'race', file_name, line_no, count(*) FROM race_sheet_rows GROUP BY file_name, line_no)
SELECT sheet, file_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_lines, max(n) AS landings
FROM l GROUP BY sheet, file_name HAVING max(n) > 1
"""

SHEET_RACE_COVERAGE_SQL = f"""
WITH q AS (SELECT {_YEAR.format(f='file_name')} AS year, track, driver FROM quali_sheet_rows),
r AS (SELECT {_YEAR.format(f='file_name')} AS year, track, driver FROM race_sheet_rows),
races AS (SELECT DISTINCT year, track FROM (SELECT * FROM q UNION ALL SELECT * FROM r)
          WHERE year IS NOT NULL AND track IS NOT NULL),
qd AS (SELECT DISTINCT year, track, driver FROM q WHERE driver IS NOT NULL),
rd AS (SELECT DISTINCT year, track, driver FROM r WHERE driver IS NOT NULL)
SELECT x.year, x.track,
       (SELECT count(*) FROM qd WHERE qd.year = x.year AND qd.track = x.track) AS quali_drivers,
       (SELECT count(*) FROM rd WHERE rd.year = x.year AND rd.track = x.track) AS race_drivers,
       (SELECT count(*) FROM qd JOIN rd ON rd.year = qd.year AND rd.track = qd.track AND rd.driver = qd.driver
        WHERE qd.year = x.year AND qd.track = x.track) AS common,
       (SELECT count(*) FROM rd WHERE rd.year = x.year AND rd.track = x.track AND NOT EXISTS
          (SELECT 1 FROM qd WHERE qd.year = rd.year AND qd.track = rd.track AND qd.driver = rd.driver)) AS only_race
FROM races x
"""

GRID_VS_FINISH_SQL = _sheets("""
SELECT year, driver_code, count(*) AS races, CAST(sum(starting_grid - place) AS BIGINT) AS places_gained,
       sum(starting_grid - place) / count(*) AS avg_places_gained
FROM place_r WHERE year IS NOT NULL AND place IS NOT NULL AND starting_grid IS NOT NULL GROUP BY year, driver_code
""")

OFFICIAL_POINTS_AUDIT_SQL = _sheets(f"""
SELECT year, driver_code,
       CAST(sum(CASE WHEN regexp_full_match(points, '[0-9]+') THEN coalesce(TRY_CAST(points AS BIGINT), 0) ELSE 0 END)
            AS BIGINT) AS official_points,
       CAST(sum({_points('place')}) AS BIGINT) AS table_points,
       CAST(sum(CASE WHEN regexp_full_match(points, '[0-9]+') THEN coalesce(TRY_CAST(points AS BIGINT), 0) ELSE 0 END)
            - sum({_points('place')}) AS BIGINT) AS difference
FROM place_r WHERE year IS NOT NULL GROUP BY year, driver_code
""")

RETIREMENT_COUNTS_SQL = _sheets("""
SELECT year, driver_code, count(*) AS starts, count(place) AS classified,
       count(*) FILTER (WHERE position = 'NC') AS not_classified,
       count(*) FILTER (WHERE position = 'DQ') AS disqualified
FROM place_r WHERE year IS NOT NULL GROUP BY year, driver_code
""")

BUILD_ENTRIES_FROM_SHEETS_SQL = _sheets(
    "SELECT year, race_id, session, driver_id, constructor_id, position FROM sheet_slots")

SHEET_DRIVER_STANDINGS_SQL = _sheets(f"""
SELECT year, driver_id, constructor_id, CAST(sum({_points('position')}) AS BIGINT) AS total_points,
       count(*) AS races
FROM sheet_slots WHERE session = 'race' GROUP BY year, driver_id, constructor_id
""")

REPLACE_SEASON_RESULTS_SQL = _sheets("""
, both_ AS (
  SELECT 'qualifying' AS session, year, track_code, driver_code, constructor_code, position,
         CAST(NULL AS INTEGER) AS starting_grid, file_name, line_no FROM nq
  UNION ALL
  SELECT 'race', year, track_code, driver_code, constructor_code, position, starting_grid, file_name, line_no
  FROM race_f)
SELECT DISTINCT * FROM both_ WHERE year = 2024
""")

# Seconds of a lap time "m:ss.SSS" / "mm:ss.S"; anything else is null.
_LAP_SECONDS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{2}}(\\.[0-9]+)?') "
                "THEN CAST(split_part({c}, ':', 1) AS DOUBLE) * 60 + CAST(split_part({c}, ':', 2) AS DOUBLE) END")


def _lap(col: str) -> str:
    return _LAP_SECONDS.format(c=col)


_SHEET_LINES = """
, qlines AS (SELECT file_name, line_no, any_value(track) AS track, any_value(driver) AS driver,
                    any_value(position) AS position, any_value(q1) AS q1, any_value(q2) AS q2, any_value(q3) AS q3
             FROM quali_sheet_rows GROUP BY file_name, line_no),
rlines AS (SELECT file_name, line_no, any_value(track) AS track, any_value(driver) AS driver,
                  any_value(position) AS position, any_value(starting_grid) AS starting_grid,
                  any_value(time_retired) AS time_retired, any_value(points) AS points,
                  any_value(plus_one_pt) AS plus_one_pt, any_value(set_fastest_lap) AS set_fastest_lap,
                  any_value(fastest_lap) AS fastest_lap, any_value(fastest_lap_time) AS fastest_lap_time
           FROM race_sheet_rows
           WHERE starting_grid IS NULL OR regexp_full_match(starting_grid, '[+-]?[0-9]+')
           GROUP BY file_name, line_no),
qcoded AS (SELECT l.*, """ + _YEAR.format(f="l.file_name") + """ AS year, coalesce(t.code, 'UNKNOWN') AS track_code,
                  coalesce(d.code, 'UNKNOWN') AS driver_code
           FROM qlines l LEFT JOIN ok_code t ON t.kind = 'track' AND t.name = l.track
           LEFT JOIN ok_code d ON d.kind = 'driver' AND d.name = l.driver),
rcoded AS (SELECT l.*, """ + _YEAR.format(f="l.file_name") + """ AS year, coalesce(t.code, 'UNKNOWN') AS track_code,
                  coalesce(d.code, 'UNKNOWN') AS driver_code
           FROM rlines l LEFT JOIN ok_code t ON t.kind = 'track' AND t.name = l.track
           LEFT JOIN ok_code d ON d.kind = 'driver' AND d.name = l.driver)
"""

QUALIFYING_SESSION_TIMES_SQL = _sheets(_SHEET_LINES + f"""
, timed AS (SELECT *, {_lap('q1')} AS q1_seconds, {_lap('q2')} AS q2_seconds, {_lap('q3')} AS q3_seconds FROM qcoded),
best AS (SELECT *, least(q1_seconds, q2_seconds, q3_seconds) AS best_seconds FROM timed),
pole AS (SELECT year, track_code, min(best_seconds) AS pole FROM best
         WHERE year IS NOT NULL AND track_code <> 'UNKNOWN' GROUP BY year, track_code)
SELECT b.year, b.track_code, b.driver_code, b.position, b.q1_seconds, b.q2_seconds, b.q3_seconds, b.best_seconds,
       b.best_seconds - p.pole AS gap_to_pole_seconds, b.file_name, b.line_no
FROM best b LEFT JOIN pole p ON p.year = b.year AND p.track_code = b.track_code
""")

RACE_TIME_GAPS_SQL = _sheets(_SHEET_LINES + """
, parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_retired, '[0-9]+:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
         THEN CAST(split_part(time_retired, ':', 1) AS DOUBLE) * 3600
              + CAST(split_part(time_retired, ':', 2) AS DOUBLE) * 60
              + CAST(split_part(time_retired, ':', 3) AS DOUBLE) END AS total,
    CASE WHEN regexp_full_match(time_retired, '\\+[0-9]+(\\.[0-9]+)?')
         THEN CAST(substr(time_retired, 2) AS DOUBLE) END AS gap,
    CASE WHEN regexp_full_match(time_retired, '\\+[0-9]+ laps?')
         THEN CAST(regexp_extract(time_retired, '\\+([0-9]+)', 1) AS INTEGER) END AS laps_down
  FROM rcoded),
w AS (SELECT year, track_code, min(total) AS wt FROM parsed
      WHERE year IS NOT NULL AND track_code <> 'UNKNOWN' AND total IS NOT NULL GROUP BY year, track_code)
SELECT p.year, p.track_code, p.driver_code, p.position,
       CASE WHEN p.total IS NOT NULL THEN 'winner' WHEN p.gap IS NOT NULL THEN 'gap'
            WHEN p.laps_down IS NOT NULL THEN 'lapped' ELSE p.time_retired END AS status,
       CASE WHEN p.total IS NOT NULL THEN p.total - w.wt ELSE p.gap END AS gap_seconds,
       p.laps_down, coalesce(p.total, w.wt + p.gap) AS race_seconds, p.file_name, p.line_no
FROM parsed p LEFT JOIN w ON w.year = p.year AND w.track_code = p.track_code
""")

FASTEST_LAP_HOLDERS_SQL = _sheets(_SHEET_LINES + f"""
, f AS (SELECT *, coalesce(fastest_lap, fastest_lap_time) AS lap_time,
               CASE WHEN regexp_full_match(points, '[0-9]+') THEN coalesce(TRY_CAST(points AS BIGINT), 0) ELSE 0 END
                 AS official_points,
               CAST({_points("CASE WHEN regexp_full_match(position, '[0-9]+') AND TRY_CAST(position AS BIGINT) >= 1 THEN TRY_CAST(position AS BIGINT) END")} AS BIGINT) AS table_points
        FROM rcoded WHERE plus_one_pt = 'Yes' OR set_fastest_lap = 'Yes')
SELECT year, track_code, driver_code, position, lap_time, {_lap('lap_time')} AS lap_seconds, official_points,
       table_points, official_points - table_points AS bonus_points, file_name, line_no
FROM f
""")

CONSTRUCTOR_STANDINGS_AFTER_EACH_ROUND_SQL = _season(f"""
, ce AS (SELECT * FROM race_e WHERE constructor_id IS NOT NULL),
firsts AS (SELECT year, constructor_id, min(race_id) AS first_race FROM ce GROUP BY year, constructor_id),
rows_ AS (SELECT f.year, m.race_id, f.constructor_id FROM firsts f
          JOIN meet m ON m.year = f.year AND m.race_id >= f.first_race),
cum AS (SELECT r.year, r.race_id, r.constructor_id,
               CAST((SELECT coalesce(sum({_points('e.position')}), 0) FROM ce e
                     WHERE e.year = r.year AND e.constructor_id = r.constructor_id AND e.race_id <= r.race_id)
                    AS BIGINT) AS cumulative_points
        FROM rows_ r)
SELECT *, CAST(1 + (SELECT count(*) FROM cum o WHERE o.year = cum.year AND o.race_id = cum.race_id
                    AND o.cumulative_points > cum.cumulative_points) AS INT) AS rank FROM cum
""")

SPRINT_CLASSIFICATIONS_SQL = _season("""
, spicks AS (
  SELECT m.meeting_key,
         (SELECT arg_min(s.session_key, s.seq) FROM feed_sessions s
          WHERE s.meeting_key = m.meeting_key AND s.session_name = 'Sprint Qualifying') AS sq,
         (SELECT arg_min(s.session_key, s.seq) FROM feed_sessions s
          WHERE s.meeting_key = m.meeting_key AND s.session_name = 'Sprint') AS sp
  FROM (SELECT DISTINCT meeting_key FROM feed_meetings) m),
schosen AS (SELECT meeting_key, 'sprint_qualifying' AS kind, sq AS session_key FROM spicks
            UNION ALL SELECT meeting_key, 'sprint', sp FROM spicks),
sslots AS (
  SELECT year, race_id, kind, place, driver_id, constructor_id FROM (
    SELECT m.year, m.race_id, c.kind, f.final AS place, f.driver_number AS driver_id, dc.constructor_id,
           row_number() OVER (PARTITION BY m.year, m.race_id, c.kind, f.final ORDER BY f.first_seq DESC) AS rn
    FROM fin f JOIN schosen c ON c.session_key = f.session_key
    JOIN meet m ON m.meeting_key = c.meeting_key
    LEFT JOIN dcons dc ON dc.year = m.year AND dc.driver_number = f.driver_number
    WHERE f.final IS NOT NULL AND f.final >= 1) WHERE rn = 1),
slens AS (SELECT year, race_id, kind, max(place) AS n FROM sslots GROUP BY year, race_id, kind),
scells AS (SELECT year, race_id, kind, unnest(generate_series(1, n)) AS i FROM slens),
sarr AS (
  SELECT c.year, c.race_id, c.kind,
         '[' || string_agg(CASE WHEN s.driver_id IS NULL THEN 'null'
                                ELSE '{"driver_id":' || CAST(s.driver_id AS VARCHAR)
                                     || coalesce(',"constructor_id":' || CAST(s.constructor_id AS VARCHAR), '')
                                     || '}' END, ',' ORDER BY c.i) || ']' AS js
  FROM scells c LEFT JOIN sslots s ON s.year = c.year AND s.race_id = c.race_id AND s.kind = c.kind
                                  AND s.place = c.i
  GROUP BY c.year, c.race_id, c.kind)
SELECT m.year, m.race_id, m.meeting_key, p.sq AS sprint_quali_session_key, p.sp AS sprint_session_key,
       coalesce(q.js, '[]') AS sprint_quali_positions, coalesce(r.js, '[]') AS sprint_positions
FROM meet m JOIN spicks p ON p.meeting_key = m.meeting_key
LEFT JOIN sarr q ON q.year = m.year AND q.race_id = m.race_id AND q.kind = 'sprint_qualifying'
LEFT JOIN sarr r ON r.year = m.year AND r.race_id = m.race_id AND r.kind = 'sprint'
WHERE p.sq IS NOT NULL OR p.sp IS NOT NULL
""")

# The facts a load stores, without their ids (ids are only required to be unique).
LOADED_FACTS_SQL = _sheets("""
SELECT 'qualifying' AS session, year, track_code, driver_code, constructor_code, position,
       CAST(NULL AS INTEGER) AS starting_grid, file_name, line_no FROM nq
UNION ALL
SELECT 'race', year, track_code, driver_code, constructor_code, position, starting_grid, file_name, line_no
FROM race_f
""")

QUALIFYING_STAGE_COUNTS_SQL = _sheets(_SHEET_LINES + f"""
SELECT year, driver_code, count(*) AS sessions,
       count(*) FILTER (WHERE q2 IS NOT NULL OR q3 IS NOT NULL) AS reached_q2,
       count(*) FILTER (WHERE q3 IS NOT NULL) AS reached_q3,
       count(*) FILTER (WHERE {_lap('q3')} IS NOT NULL) AS timed_q3
FROM qcoded WHERE year IS NOT NULL GROUP BY year, driver_code
""")

LAP_POSITIONS_SQL = """
WITH rec AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY seq DESC) AS rn
             FROM feed_laps),
kept AS (SELECT session_key, driver_number, lap_number, date_start FROM rec WHERE rn = 1 AND date_start IS NOT NULL),
ended AS (SELECT k.*, (SELECT min(o.date_start) FROM kept o WHERE o.session_key = k.session_key
                       AND o.driver_number = k.driver_number AND o.date_start > k.date_start) AS ends FROM kept k),
placed AS (
  SELECT e.session_key, e.driver_number, e.lap_number, arg_max(p.position, {'d': p.date, 's': p.seq}) AS position
  FROM ended e LEFT JOIN position_samples p ON p.session_key = e.session_key AND p.driver_number = e.driver_number
       AND p.position >= 1 AND (e.ends IS NULL OR p.date < e.ends)
  GROUP BY e.session_key, e.driver_number, e.lap_number)
SELECT *, lag(position) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) - position AS places_gained
FROM placed
"""

WEEKEND_PROGRESS_SQL = _season("""
, named AS (SELECT session_key, arg_min(meeting_key, seq) AS meeting_key,
                   arg_min({'n': session_name}, seq).n AS session_name FROM feed_sessions GROUP BY session_key),
started AS (SELECT session_key, arg_max(date_start, seq) AS starts FROM feed_session_times GROUP BY session_key),
held AS (SELECT n.*, row_number() OVER (PARTITION BY meeting_key ORDER BY starts, session_key) AS session_no
         FROM named n JOIN started USING (session_key))
SELECT meeting_key, session_no, session_key, session_name, driver_number, final AS position,
       lag(final) OVER (PARTITION BY meeting_key, driver_number ORDER BY session_no) - final AS places_gained
FROM held JOIN fin USING (session_key) WHERE final >= 1
""")

TITLE_DECIDED_SQL = _season(f"""
, starters AS (SELECT DISTINCT year, driver_id FROM race_e),
totals AS (
  SELECT m.year, m.race_id, s.driver_id,
         (SELECT coalesce(sum({_points('e.position')}), 0) FROM race_e e
          WHERE e.year = m.year AND e.driver_id = s.driver_id AND e.race_id <= m.race_id) AS points,
         (SELECT count(*) FROM meet o WHERE o.year = m.year AND o.race_id > m.race_id) AS rounds_left
  FROM meet m JOIN starters s ON s.year = m.year),
leads AS (
  SELECT t.*, points - coalesce((SELECT max(o.points) FROM totals o WHERE o.year = t.year AND o.race_id = t.race_id
                                 AND o.driver_id <> t.driver_id), 0) AS lead FROM totals t),
decided AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY race_id) AS rn FROM leads
            WHERE lead > 25 * rounds_left)
SELECT y.year, d.driver_id, d.race_id, d.rounds_left, CAST(d.lead AS BIGINT)
FROM (SELECT DISTINCT year FROM race_e) y LEFT JOIN decided d ON d.year = y.year AND d.rn = 1
""")

RECONCILE_SHEETS_WITH_FEEDS_SQL = _season(f"""
, sheet AS (
  SELECT {_YEAR.format(f='file_name')} AS year, lower(trim(track)) AS track, lower(trim(driver)) AS driver,
         min(CASE WHEN regexp_full_match(position, '[0-9]+') AND CAST(position AS HUGEINT) >= 1
                  THEN CAST(position AS BIGINT) END) AS sheet_position
  FROM race_sheet_rows
  WHERE {_YEAR.format(f='file_name')} IS NOT NULL AND trim(track) <> '' AND trim(driver) <> '' GROUP BY ALL),
located AS (
  SELECT m.year, m.race_id, lower(trim(f.circuit_short_name)) AS track
  FROM meet m JOIN feed_meetings f ON f.year = m.year AND f.meeting_key = m.meeting_key
  WHERE trim(f.circuit_short_name) <> ''
    AND f.seq = (SELECT min(seq) FROM feed_meetings g WHERE g.year = m.year AND g.meeting_key = m.meeting_key)
    AND EXISTS (SELECT 1 FROM race_e e WHERE e.year = m.year AND e.race_id = m.race_id)),
feed AS (
  SELECT l.year, l.track, lower(trim(d.driver_name)) AS driver, min(e.position) AS feed_position
  FROM located l JOIN race_e e ON e.year = l.year AND e.race_id = l.race_id
  JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id
  WHERE trim(d.driver_name) <> ''
    AND l.race_id = (SELECT min(o.race_id) FROM located o WHERE o.year = l.year AND o.track = l.track)
  GROUP BY ALL)
SELECT year, track, driver, sheet_position, feed_position,
       CASE WHEN feed_position IS NULL THEN 'sheet_only' WHEN s.year IS NULL THEN 'feed_only'
            WHEN sheet_position = feed_position THEN 'equal' ELSE 'different' END AS status
FROM sheet s FULL JOIN feed f USING (year, track, driver)
""")

RUNNING_NOSE_TO_TAIL_SQL = """
WITH valid AS (
  SELECT session_key, driver_number, date, arg_max(position, seq) AS position FROM position_samples
  WHERE driver_number IS NOT NULL AND position >= 1 GROUP BY ALL
), held AS (
  SELECT *, coalesce(lead(date) OVER (PARTITION BY session_key, driver_number ORDER BY date),
                     max(date) OVER (PARTITION BY session_key)) AS until FROM valid
)
SELECT a.session_key, a.driver_number AS driver_a, b.driver_number AS driver_b,
       CAST(sum(epoch_us(least(a.until, b.until)) - epoch_us(greatest(a.date, b.date))) AS BIGINT) AS adjacent_us
FROM held a JOIN held b ON a.session_key = b.session_key AND a.driver_number < b.driver_number
  AND abs(a.position - b.position) = 1 AND a.date < b.until AND b.date < a.until
WHERE least(a.until, b.until) > greatest(a.date, b.date) GROUP BY ALL
"""

POSITION_FEED_SILENCES_SQL = """
WITH gaps AS (
  SELECT session_key, date, epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY session_key ORDER BY date) AS gap
  FROM position_samples
), numbered AS (
  SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY session_key ORDER BY date) AS burst FROM gaps
), bursts AS (
  SELECT session_key, burst, min(date) AS burst_start, max(date) AS burst_end, count(*) AS samples
  FROM numbered GROUP BY ALL
)
SELECT session_key, burst_start, burst_end, samples,
       epoch_us(burst_start) - lag(epoch_us(burst_end)) OVER (PARTITION BY session_key ORDER BY burst) AS silence_us
FROM bursts
"""

SLOW_LAPS_SQL = """
WITH last AS (
  SELECT session_key, driver_number, lap_number, date_start FROM feed_laps
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY seq DESC) = 1
), timed AS (
  SELECT a.session_key, a.driver_number, a.lap_number, epoch_us(b.date_start) - epoch_us(a.date_start) AS lap_us
  FROM last a JOIN last b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
    AND b.lap_number = a.lap_number + 1 WHERE epoch_us(b.date_start) > epoch_us(a.date_start)
), lost AS (
  SELECT *, lap_us - median(lap_us) OVER (PARTITION BY session_key, driver_number) AS lost_us FROM timed
), spread AS (
  SELECT *, median(abs(lost_us)) OVER (PARTITION BY session_key, driver_number) AS deviation_us FROM lost
)
SELECT session_key, driver_number, lap_number, lap_us, lost_us, deviation_us FROM spread WHERE lost_us > 5 * deviation_us
"""

SCORING_STREAKS_SQL = _season("""
, marked AS (
  SELECT *, count(*) FILTER (position > 10) OVER (PARTITION BY driver_id ORDER BY year, race_id) AS before FROM race_e
), runs AS (
  SELECT driver_id, before, count(*) AS races, min((year, race_id)) AS first, max((year, race_id)) AS last
  FROM marked WHERE position <= 10 GROUP BY ALL
)
SELECT driver_id, races, first[1], first[2], last[1], last[2] FROM runs
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY races DESC, first) = 1
""")

POINTS_WITH_SUBTOTALS_SQL = _season(f"""
, scored AS (SELECT *, {_points("position")} AS points FROM race_e)
SELECT 'driver', year, constructor_id, driver_id, CAST(sum(points) AS BIGINT), count(DISTINCT (year, race_id))
FROM scored GROUP BY year, constructor_id, driver_id
UNION ALL SELECT 'constructor', year, constructor_id, NULL, CAST(sum(points) AS BIGINT), count(DISTINCT (year, race_id))
FROM scored GROUP BY year, constructor_id
UNION ALL SELECT 'season', year, NULL, NULL, CAST(sum(points) AS BIGINT), count(DISTINCT (year, race_id))
FROM scored GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, CAST(sum(points) AS BIGINT), count(DISTINCT (year, race_id))
FROM scored HAVING count(*) > 0
""")

SESSION_SAMPLES_SQL = """
SELECT seq, session_key, meeting_key, driver_number, position, date, count(*) OVER (PARTITION BY session_key) AS session_rows
FROM position_samples
QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY sha256('1:' || seq)) <= 100
"""

SUGGEST_CODES_SQL = """
WITH cells AS (
  SELECT DISTINCT unnest([{'kind': 'track', 'name': track}, {'kind': 'driver', 'name': driver}, {'kind': 'team', 'name': team}]) AS c
  FROM (SELECT track, driver, team FROM quali_sheet_rows UNION ALL SELECT track, driver, team FROM race_sheet_rows)
), maps AS (
  SELECT 'track' AS kind, track_name AS name, unique_code AS code, line_no FROM track_code_map
  UNION ALL SELECT 'driver', driver_name, unique_code, line_no FROM driver_code_map
  UNION ALL SELECT 'team', constructor_name, unique_code, line_no FROM team_code_map
), known AS (
  SELECT * FROM (SELECT kind, name, code FROM maps WHERE name IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY line_no DESC) = 1)
  WHERE code <> ''
), missed AS (
  SELECT c.kind AS kind, c.name AS name FROM cells WHERE c.name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = c.kind AND k.name = c.name)
), pairs AS (
  SELECT m.kind, m.name, k.name AS suggestion, k.code,
         levenshtein(lower(trim(m.name)), lower(trim(k.name))) AS distance
  FROM missed m JOIN known k USING (kind)
), best AS (SELECT *, min(distance) OVER (PARTITION BY kind, name) AS least FROM pairs)
SELECT m.kind, m.name, b.suggestion, b.code, CAST(b.distance AS INT)
FROM missed m LEFT JOIN (SELECT * FROM best WHERE distance = least AND distance <= 2) b USING (kind, name)
"""

# The same standings with finals by time of measurement.
_MEASURED_STANDINGS_SQL = SEASON_DRIVER_STANDINGS_SQL.replace(
    "PARTITION BY session_key, driver_number ORDER BY seq DESC", "PARTITION BY session_key, driver_number ORDER BY date DESC, seq DESC")

LATE_DATA_EFFECT_SQL = f"""
SELECT year, driver_id, a.points, a.rank, b.points AS measured_points, b.rank AS measured_rank
FROM ({SEASON_DRIVER_STANDINGS_SQL}) a FULL JOIN ({_MEASURED_STANDINGS_SQL}) b USING (year, driver_id)
"""

MERGE_RESULT_SOURCES_SQL = _season("," + SHEET_CTES + f"""
, lines AS (
  SELECT 'qualifying' AS session, file_name, track, driver, team, position FROM quali_sheet_rows
  UNION ALL SELECT 'race', file_name, track, driver, team, position FROM race_sheet_rows
), official AS (
  SELECT {_YEAR.format(f="file_name")} AS year, lower(trim(track)) AS track, session, lower(trim(driver)) AS driver, team,
         TRY_CAST(position AS BIGINT) AS position, 'sheets' AS source FROM lines
  WHERE regexp_full_match(position, '[0-9]+') AND TRY_CAST(position AS BIGINT) >= 1
    AND trim(track) <> '' AND trim(driver) <> '' AND {_YEAR.format(f="file_name")} IS NOT NULL
), circuits AS (
  SELECT year, race_id, (SELECT lower(trim(arg_min(f.circuit_short_name, f.seq) FILTER (TRUE))) FROM feed_meetings f
                         WHERE f.year = m.year AND f.meeting_key = m.meeting_key) AS track FROM meet m
), first AS (
  SELECT e.year, c.track, e.session, min(e.race_id) AS race_id FROM entries e JOIN circuits c USING (year, race_id)
  WHERE c.track <> '' GROUP BY ALL
), fed AS (
  SELECT e.year, f.track, e.session, lower(trim(d.driver_name)) AS driver, d.team_name AS team, e.position, 'feeds' AS source
  FROM entries e JOIN first f USING (year, race_id, session) JOIN sdrv d ON d.year = e.year AND d.driver_id = e.driver_id
  WHERE trim(d.driver_name) <> ''
    AND NOT EXISTS (SELECT 1 FROM official o WHERE o.year = e.year AND o.track = f.track AND o.session = e.session)
), results AS (
  SELECT r.*, coalesce(k.code, 'UNKNOWN') AS constructor_code FROM (SELECT * FROM official UNION ALL SELECT * FROM fed) r
  LEFT JOIN ok_code k ON k.kind = 'team' AND k.name = r.team
)
SELECT year, track, session, driver, constructor_code, position, source FROM results
QUALIFY row_number() OVER (PARTITION BY year, track, session, driver ORDER BY position, constructor_code) = 1
""")

ORACLE_SQL: dict[str, str] = {
    "season_drivers": SEASON_DRIVERS_SQL,
    "season_tracks": SEASON_TRACKS_SQL,
    "season_constructors": SEASON_CONSTRUCTORS_SQL,
    "pick_sessions": PICK_SESSIONS_SQL,
    "pack_position_arrays": PACK_POSITION_ARRAYS_SQL,
    "attach_constructor_ids": ATTACH_CONSTRUCTOR_IDS_SQL,
    "meeting_positions": MEETING_POSITIONS_SQL,
    "build_season": BUILD_SEASON_SQL,
    "build_entries_from_documents": BUILD_ENTRIES_FROM_DOCUMENTS_SQL,
    "list_constructors": LIST_CONSTRUCTORS_SQL,
    "drivers_with_teams": DRIVERS_WITH_TEAMS_SQL,
    "list_tracks": LIST_TRACKS_SQL,
    "race_calendar": RACE_CALENDAR_SQL,
    "quali_vs_race": QUALI_VS_RACE_SQL,
    "top_position_gainers": TOP_POSITION_GAINERS_SQL,
    "podium_counts": PODIUM_COUNTS_SQL,
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "best_finish": BEST_FINISH_SQL,
    "teammate_quali_h2h": TEAMMATE_QUALI_H2H_SQL,
    "align_quali_race": ALIGN_QUALI_RACE_SQL,
    "season_driver_standings": SEASON_DRIVER_STANDINGS_SQL,
    "season_constructor_standings": SEASON_CONSTRUCTOR_STANDINGS_SQL,
    "standings_after_each_round": STANDINGS_AFTER_EACH_ROUND_SQL,
    "teammate_race_h2h": TEAMMATE_RACE_H2H_SQL,
    "driver_season_summary": DRIVER_SEASON_SUMMARY_SQL,
    "positions_gained_by_driver": POSITIONS_GAINED_BY_DRIVER_SQL,
    "track_position_change": TRACK_POSITION_CHANGE_SQL,
    "dedupe_position_samples": DEDUPE_POSITION_SAMPLES_SQL,
    "late_samples": LATE_SAMPLES_SQL,
    "position_clashes": POSITION_CLASHES_SQL,
    "classification_gaps": CLASSIFICATION_GAPS_SQL,
    "driver_team_changes": DRIVER_TEAM_CHANGES_SQL,
    "invalid_samples": INVALID_SAMPLES_SQL,
    "heavy_hitter_sessions": HEAVY_HITTER_SESSIONS_SQL,
    "season_sheet_rows": SEASON_SHEET_ROWS_SQL,
    "year_from_file_name": YEAR_FROM_FILE_NAME_SQL,
    "resolve_code_maps": RESOLVE_CODE_MAPS_SQL,
    "code_lookup_or_unknown": CODE_LOOKUP_OR_UNKNOWN_SQL,
    "normalize_qualifying": NORMALIZE_QUALIFYING_SQL,
    "normalize_race": NORMALIZE_RACE_SQL,
    "reject_invalid_rows": REJECT_INVALID_ROWS_SQL,
    "append_facts_with_ids": APPEND_FACTS_WITH_IDS_SQL,
    "load_dimensions": LOAD_DIMENSIONS_SQL,
    "code_map_conflicts": CODE_MAP_CONFLICTS_SQL,
    "duplicate_sheet_files": DUPLICATE_SHEET_FILES_SQL,
    "sheet_race_coverage": SHEET_RACE_COVERAGE_SQL,
    "grid_vs_finish": GRID_VS_FINISH_SQL,
    "official_points_audit": OFFICIAL_POINTS_AUDIT_SQL,
    "retirement_counts": RETIREMENT_COUNTS_SQL,
    "build_entries_from_sheets": BUILD_ENTRIES_FROM_SHEETS_SQL,
    "sheet_driver_standings": SHEET_DRIVER_STANDINGS_SQL,
    "replace_season_results": REPLACE_SEASON_RESULTS_SQL,
    "qualifying_session_times": QUALIFYING_SESSION_TIMES_SQL,
    "race_time_gaps": RACE_TIME_GAPS_SQL,
    "fastest_lap_holders": FASTEST_LAP_HOLDERS_SQL,
    "constructor_standings_after_each_round": CONSTRUCTOR_STANDINGS_AFTER_EACH_ROUND_SQL,
    "sprint_classifications": SPRINT_CLASSIFICATIONS_SQL,
    "qualifying_stage_counts": QUALIFYING_STAGE_COUNTS_SQL,
    "lap_positions": LAP_POSITIONS_SQL,
    "weekend_progress": WEEKEND_PROGRESS_SQL,
    "title_decided": TITLE_DECIDED_SQL,
    "reconcile_sheets_with_feeds": RECONCILE_SHEETS_WITH_FEEDS_SQL,
    "running_nose_to_tail": RUNNING_NOSE_TO_TAIL_SQL,
    "position_feed_silences": POSITION_FEED_SILENCES_SQL,
    "slow_laps": SLOW_LAPS_SQL,
    "scoring_streaks": SCORING_STREAKS_SQL,
    "points_with_subtotals": POINTS_WITH_SUBTOTALS_SQL,
    "session_samples": SESSION_SAMPLES_SQL,
    "stream_lap_positions": LAP_POSITIONS_SQL,
    "suggest_codes": SUGGEST_CODES_SQL,
    "late_data_effect": LATE_DATA_EFFECT_SQL,
    "merge_result_sources": MERGE_RESULT_SOURCES_SQL,
}
