"""Equivalent DuckDB SQL for the jobs whose result plain SQL can state, used to test them.

Each constant is one SELECT over the source tables registered as views under their own
names. Text rules that need Unicode compatibility decomposition have no SQL equivalent and
no constant here; they are tested against Python's ``unicodedata`` instead.
"""

from __future__ import annotations

# Unicode whitespace as Python's str.split() sees it, in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(e: str) -> str:
    return _trim(f"regexp_replace({e}, '{_WS}+', ' ', 'g')")


def _race_key(e: str) -> str:
    return _collapse(f"replace(lower({_trim(e)}), 'grand prix', 'gp')")


def _rnd(e: str, d: int) -> str:
    """Half-to-even rounding of the value's shortest decimal form."""
    return f"CAST(round_even(CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,18)), {d}) AS DOUBLE)"


def _compose(f: str, s: str) -> str:
    joined = "concat_ws(' ', " + _trim(f) + ", " + _trim(s) + ")"
    return f"CASE WHEN {f} IS NULL AND {s} IS NULL THEN NULL ELSE {_trim(joined)} END"


_DURATION = r"^(?:([0-9]+):)?([0-9]+)(?:\.([0-9]+))?$"


def _duration(e: str) -> str:
    t = _trim(e)
    return (
        f"CASE WHEN regexp_matches({t}, '{_DURATION}') THEN "
        f"coalesce(TRY_CAST(NULLIF(regexp_extract({t}, '{_DURATION}', 1), '') AS DOUBLE), 0) * 60 "
        f"+ CAST(regexp_extract({t}, '{_DURATION}', 2) AS DOUBLE) "
        f"+ coalesce(TRY_CAST('0.' || NULLIF(regexp_extract({t}, '{_DURATION}', 3), '') AS DOUBLE), 0) END"
    )


def _positive_duration(e: str) -> str:
    d = _duration(e)
    return f"CASE WHEN {d} > 0 THEN {d} END"


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _text_number(e: str) -> str:
    return f"CASE WHEN regexp_matches(trim({e}), '{_NUMBER}') THEN TRY_CAST(trim({e}) AS DOUBLE) END"


def _label(e: str) -> str:
    return (
        f"CASE WHEN {e} = 0 THEN 'NoStop' WHEN {e} = 1 THEN '1-stop' WHEN {e} = 2 THEN '2-stop' "
        f"WHEN {e} = 3 THEN '3-stop' ELSE '3+-stop' END"
    )


TELEMETRY_COLUMNS = (
    "season, race_name, date, time_of_race, location, country, driver, abbreviation, constructor, laps, position, "
    "reported_pit_stops, avg_pit_stop_time, air_temp_c, track_temp_c, humidity_pct, wind_speed_kmh, "
    "lap_time_variation, total_pit_stops, tire_usage_aggression, fast_lap_attempts, position_changes, "
    "driver_aggression_score, stint, tire_compound, stint_length, pit_lap, pit_time, recorded_at"
)

COLLAPSE_NAME_WHITESPACE_SQL = f"""
SELECT driverId, {_collapse('forename')} AS forename, {_collapse('surname')} AS surname FROM drivers
"""

COMPOSE_DRIVER_NAMES_SQL = f"""
SELECT driverId, {_compose('forename', 'surname')} AS Driver, upper(code) AS driver_code FROM drivers
"""

PARSE_PIT_DURATIONS_SQL = f"""
SELECT raceId, driverId, stop, recorded_at, duration, {_duration('duration')} AS duration_seconds FROM pit_stops
"""

OUTCOME_FLAGS_SQL = f"""
SELECT resultId,
       CASE WHEN {_text_number('position')} <= 3 THEN 1 ELSE 0 END::BIGINT AS is_podium,
       CASE WHEN points > 0 THEN 1 ELSE 0 END::BIGINT AS is_points_finish
FROM results
"""

WEATHER_RISK_FLAGS_SQL = """
SELECT season, race_name, driver, stint, recorded_at,
       CASE WHEN NOT isnan(track_temp_c) AND track_temp_c > 35 THEN 1 ELSE 0 END::BIGINT AS HotRaceFlag,
       CASE WHEN NOT isnan(humidity_pct) AND humidity_pct >= 70 THEN 1 ELSE 0 END::BIGINT AS RainRiskFlag
FROM stint_telemetry
"""

LABEL_STRATEGY_TYPE_SQL = f"""
SELECT raceId, driverId, max(stop) AS num_stops, {_label('max(stop)')} AS strategy_type
FROM pit_stops GROUP BY raceId, driverId
"""

FILTER_TEAM_CONSTRUCTORS_SQL = "SELECT * FROM constructors WHERE lower(constructorRef) = 'ferrari'"

FILTER_SEASON_RANGE_SQL = "SELECT * FROM races WHERE year BETWEEN 2018 AND 2024"

_PLAUSIBLE = """(stop IS NULL OR stop BETWEEN 1 AND 8) AND (lap IS NULL OR lap >= 1)
  AND (duration_seconds IS NULL OR duration_seconds BETWEEN 1 AND 60)"""

FILTER_PLAUSIBLE_PIT_STOPS_SQL = f"""
SELECT * FROM (SELECT *, {_positive_duration('duration')} AS duration_seconds FROM pit_stops) WHERE {_PLAUSIBLE}
"""

VALIDATE_PIT_STOP_ROWS_SQL = f"""
SELECT raceId, driverId, stop, lap, duration, recorded_at, duration_seconds,
  CASE WHEN stop IS NOT NULL AND NOT (stop BETWEEN 1 AND 8) THEN 'stop_out_of_range'
       WHEN lap IS NOT NULL AND lap < 1 THEN 'lap_out_of_range'
       WHEN duration_seconds IS NOT NULL AND NOT (duration_seconds BETWEEN 1 AND 60) THEN 'duration_out_of_range' END AS reject_reason
FROM (SELECT *, {_positive_duration('duration')} AS duration_seconds FROM pit_stops)
"""

NULL_OUT_OF_RANGE_RESULTS_SQL = f"""
SELECT resultId,
       CASE WHEN {_text_number('position')} BETWEEN 1 AND 20 THEN {_text_number('position')} END AS finish_position,
       CASE WHEN points BETWEEN 0 AND 30 THEN points END AS points,
       grid
FROM results
"""

DROP_ZERO_STINTS_SQL = "SELECT * FROM stint_telemetry WHERE stint_length IS NULL OR stint_length <> 0"

DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM stint_telemetry WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in {
        "laps", "position", "avg_pit_stop_time", "air_temp_c", "track_temp_c", "humidity_pct", "wind_speed_kmh",
        "lap_time_variation", "total_pit_stops", "tire_usage_aggression", "fast_lap_attempts", "position_changes",
        "driver_aggression_score", "stint_length", "pit_lap", "pit_time"} else "")
    for c in TELEMETRY_COLUMNS.replace(" ", "").split(",")
)

DISTINCT_TELEMETRY_ROWS_SQL = "SELECT DISTINCT * FROM stint_telemetry"

FIRST_DELIVERY_PER_STINT_SQL = """
SELECT DISTINCT * EXCLUDE (first_at) FROM (
  SELECT *, min(recorded_at) OVER (PARTITION BY season, race_name, driver, stint) AS first_at FROM stint_telemetry
) WHERE recorded_at = first_at
"""

STREAM_LATEST_STINT_TELEMETRY_SQL = """
SELECT DISTINCT * EXCLUDE (last_at) FROM (
  SELECT *, max(recorded_at) OVER (PARTITION BY season, race_name, driver, stint) AS last_at FROM stint_telemetry
) WHERE recorded_at = last_at
"""

UPSERT_PIT_STOPS_SQL = """
SELECT DISTINCT * EXCLUDE (last_at) FROM (
  SELECT *, max(recorded_at) OVER (PARTITION BY raceId, driverId, stop) AS last_at FROM pit_stops
) WHERE recorded_at = last_at
"""

_WEATHER = ("air_temp_c", "track_temp_c", "humidity_pct", "wind_speed_kmh")

IMPUTE_SEASON_MEDIAN_SQL = f"""
WITH s AS (
  SELECT season, {', '.join(f'median({c}) AS m_{c}' for c in _WEATHER)} FROM stint_telemetry
  WHERE season IS NOT NULL GROUP BY season
), f AS (
  SELECT t.season, t.race_name, t.driver, t.stint, t.recorded_at,
         {', '.join(f'CASE WHEN t.season IS NOT NULL THEN coalesce(t.{c}, s.m_{c}) END AS {c}' for c in _WEATHER)}
  FROM stint_telemetry t LEFT JOIN s ON t.season = s.season
), g AS (SELECT {', '.join(f'median({c}) AS g_{c}' for c in _WEATHER)} FROM f)
SELECT season, race_name, driver, stint, recorded_at, {', '.join(f'coalesce({c}, g_{c}) AS {c}' for c in _WEATHER)}
FROM f, g
"""

_MODE_COLS = ("tire_compound", "driver", "abbreviation", "location", "country")

IMPUTE_CATEGORY_MODE_SQL = "WITH " + ", ".join(
    f"m_{c} AS (SELECT {c} AS v FROM stint_telemetry WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in _MODE_COLS
) + " SELECT season, race_name, stint, recorded_at, " + ", ".join(
    f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" for c in _MODE_COLS
) + " FROM stint_telemetry"

RESTRICT_RESULTS_TO_TEAM_SQL = """
SELECT * FROM results WHERE constructorId IN (SELECT constructorId FROM constructors WHERE lower(constructorRef) = 'ferrari')
"""

ENRICH_RESULTS_STAR_SQL = """
SELECT r.resultId, r.raceId, r.driverId, d.forename, d.surname, d.code, ra.year, ra.name AS race_name, ra.circuitId,
       ra.date, c.name AS circuit_name, c.location, c.country, s.status, r.grid, r.position, r.points
FROM results r LEFT JOIN drivers d ON r.driverId = d.driverId LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN circuits c ON ra.circuitId = c.circuitId LEFT JOIN finish_status s ON r.statusId = s.statusId
"""

EXPAND_RESULTS_TO_STOPS_SQL = """
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.points, p.stop, p.lap, p.duration, p.recorded_at
FROM results r JOIN pit_stops p ON r.raceId = p.raceId AND r.driverId = p.driverId
"""

ENTITY_STOP_STATS_SQL = """
SELECT raceId, driverId, max(stop) AS NumStops, min(lap) AS FirstPitLap, count(*) AS stop_rows FROM pit_stops GROUP BY 1, 2
"""

STOP_RELATIVE_PIT_LOSS_SQL = f"""
SELECT raceId, driverId, stop, recorded_at, d AS duration_seconds, d - median(d) OVER (PARTITION BY raceId) AS StopRelativePitLossSeconds
FROM (SELECT *, {_positive_duration('duration')} AS d FROM pit_stops)
"""

DRIVER_AVG_RELATIVE_PIT_LOSS_SQL = f"""
WITH p AS (SELECT raceId, driverId, {_positive_duration('duration')} AS d FROM pit_stops),
race AS (SELECT raceId, avg(d) AS race_mean FROM p GROUP BY raceId)
SELECT p.raceId, p.driverId, avg(d) AS DriverAvgPitSeconds, avg(d) - any_value(race.race_mean) AS DriverAvgRelativePitLossSeconds
FROM p JOIN race ON p.raceId = race.raceId GROUP BY p.raceId, p.driverId
"""

SECOND_PIT_LAP_SQL = """
WITH e AS (SELECT DISTINCT raceId, driverId FROM pit_stops),
r AS (SELECT raceId, driverId, lap, row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap) AS rn FROM pit_stops WHERE lap IS NOT NULL)
SELECT e.raceId, e.driverId,
  coalesce(max(CASE WHEN rn = 1 THEN lap END), 0) AS FirstPitLap, coalesce(max(CASE WHEN rn = 2 THEN lap END), 0) AS SecondPitLap
FROM e LEFT JOIN r ON e.raceId = r.raceId AND e.driverId = r.driverId GROUP BY e.raceId, e.driverId
"""

_ENTITY_OK = "season IS NOT NULL AND race_name IS NOT NULL AND driver IS NOT NULL"

PIVOT_STINT_LENGTHS_SQL = f"""
WITH t AS (SELECT *, recorded_at = min(recorded_at) OVER (PARTITION BY season, race_name, driver, stint) AS first
           FROM stint_telemetry WHERE {_ENTITY_OK})
SELECT season, race_name, driver,
  {', '.join(f"coalesce(CAST({_rnd(f'min(CASE WHEN first AND stint = {n} THEN stint_length END)', 0)} AS BIGINT), 0) AS Stint{n}Length" for n in (1, 2, 3))},
  {_rnd('avg(stint_length)', 1)} AS AvgStintLength
FROM t GROUP BY season, race_name, driver
"""

UNPIVOT_STINT_LENGTHS_SQL = f"""
SELECT season, race_name, driver, stint, Length FROM (
  {' UNION ALL '.join(f'SELECT season, race_name, driver, {n}::BIGINT AS stint, Stint{n}Length AS Length FROM ({PIVOT_STINT_LENGTHS_SQL})' for n in (1, 2, 3))}
) WHERE Length IS NOT NULL
"""

SELECT_PRESENT_COLUMNS_SQL = """
SELECT season, driver, constructor, laps, position, reported_pit_stops, avg_pit_stop_time, date, time_of_race, location,
       country, air_temp_c, track_temp_c, humidity_pct, wind_speed_kmh, lap_time_variation, total_pit_stops,
       tire_usage_aggression, fast_lap_attempts, position_changes, driver_aggression_score, abbreviation, stint,
       tire_compound, stint_length, pit_lap, pit_time
FROM stint_telemetry
"""

KEYED_TELEMETRY_SCAN_SQL = f"SELECT *, {_race_key('race_name')} AS race_key FROM stint_telemetry"

ROUND_AND_CAST_FEATURES_SQL = f"""
SELECT season, race_name, driver, recorded_at,
  {_rnd('air_temp_c', 1)} AS AirTemp, {_rnd('track_temp_c', 1)} AS TrackTemp, {_rnd('wind_speed_kmh', 1)} AS WindSpeedKMH,
  {_rnd('avg_pit_stop_time', 3)} AS AvgPitStopTime, {_rnd('lap_time_variation', 3)} AS LapTimeVariation,
  coalesce(CAST({_rnd('humidity_pct', 0)} AS BIGINT), 0) AS HumidityPct,
  coalesce(CAST({_rnd('stint', 0)} AS BIGINT), 0) AS Stint,
  coalesce(CAST({_rnd('stint_length', 0)} AS BIGINT), 0) AS StintLength,
  coalesce(CAST({_rnd('reported_pit_stops', 0)} AS BIGINT), 0) AS TotalPitStops
FROM stint_telemetry
"""

COERCE_RESULT_TYPES_SQL = f"""
SELECT r.resultId, {_text_number('r.position')} AS finish_position, CASE WHEN NOT isnan(r.points) THEN r.points END AS points,
  CASE WHEN regexp_matches(ra.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(ra.date AS DATE) END AS race_date
FROM results r LEFT JOIN races ra ON r.raceId = ra.raceId
"""

_GRID_SCORE = """(21 - CASE WHEN grid IS NULL OR grid = 0 THEN 21 ELSE grid END) / 20.0"""
_PODIUM = f"CASE WHEN {_text_number('position')} <= 3 THEN 1 ELSE 0 END"

THRESHOLD_PODIUM_PREDICTIONS_SQL = f"""
SELECT resultId, {_PODIUM}::BIGINT AS is_podium, {_GRID_SCORE} AS score,
       CASE WHEN {_GRID_SCORE} >= 0.5 THEN 1 ELSE 0 END::BIGINT AS predicted
FROM results
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH p AS ({THRESHOLD_PODIUM_PREDICTIONS_SQL}),
c AS (SELECT count(*) AS rows, count_if(is_podium = 1 AND predicted = 1) AS tp, count_if(is_podium = 0 AND predicted = 1) AS fp,
             count_if(is_podium = 0 AND predicted = 0) AS tn, count_if(is_podium = 1 AND predicted = 0) AS fn FROM p),
m AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS prec, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS rec,
             coalesce((tp + tn) / NULLIF(rows, 0), 0.0) AS acc FROM c)
SELECT rows, tp, fp, tn, fn, {_rnd('acc', 3)} AS accuracy, {_rnd('prec', 3)} AS precision, {_rnd('rec', 3)} AS recall,
       {_rnd('coalesce(2 * prec * rec / NULLIF(prec + rec, 0), 0.0)', 3)} AS f1
FROM m
"""

PODIUM_ROC_AUC_SQL = f"""
WITH s AS (SELECT {_PODIUM} AS y, {_GRID_SCORE} AS score FROM results),
c AS (SELECT score, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM s GROUP BY score),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_neg FROM c)
SELECT sum(pos + neg)::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (before_neg + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r
"""

PODIUM_ROC_CURVE_SQL = f"""
WITH s AS (SELECT {_PODIUM} AS y, {_GRID_SCORE} AS score FROM results),
t AS (SELECT count_if(y = 1) AS P, count_if(y <> 1) AS N FROM s),
c AS (SELECT score, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM s GROUP BY score),
r AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS up_pos, sum(neg) OVER (ORDER BY score DESC) AS up_neg FROM c)
SELECT score AS threshold, CASE WHEN N > 0 THEN up_neg / N END AS fpr, CASE WHEN P > 0 THEN up_pos / P END AS tpr FROM r, t
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS (
  SELECT points AS y, CASE WHEN grid BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][grid] ELSE 0 END::DOUBLE AS p
  FROM results WHERE points IS NOT NULL
)
SELECT count(*)::BIGINT AS rows, {_rnd('sqrt(avg((y - p) * (y - p)))', 3)} AS rmse, {_rnd('avg(abs(y - p))', 3)} AS mae,
  {_rnd('CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(y)) END', 3)} AS r2
FROM s
"""

_MERGED = f"""
WITH team AS (SELECT * FROM results WHERE constructorId IN (SELECT constructorId FROM constructors WHERE lower(constructorRef) = 'ferrari')),
e AS (
  SELECT ra.year, ra.name AS race_name, ra.date, c.name AS circuit_name, c.location, c.country,
         {_compose('d.forename', 'd.surname')} AS Driver, d.code AS driver_code, t.position AS finish_position,
         t.points AS race_points, s.status, p.stop, p.lap AS pit_lap, p.time AS pit_time, p.duration AS pit_duration
  FROM team t LEFT JOIN drivers d ON t.driverId = d.driverId LEFT JOIN races ra ON t.raceId = ra.raceId
  LEFT JOIN circuits c ON ra.circuitId = c.circuitId LEFT JOIN finish_status s ON t.statusId = s.statusId
  JOIN pit_stops p ON t.raceId = p.raceId AND t.driverId = p.driverId
  WHERE ra.year BETWEEN 2018 AND 2024
),
tl AS (SELECT *, {_race_key('race_name')} AS race_key FROM stint_telemetry)
SELECT e.*, tl.tire_compound, tl.stint_length, tl.stint, tl.air_temp_c, tl.track_temp_c, tl.humidity_pct, tl.wind_speed_kmh,
       tl.reported_pit_stops, tl.avg_pit_stop_time, tl.lap_time_variation, tl.total_pit_stops, tl.tire_usage_aggression,
       tl.fast_lap_attempts, tl.position_changes, tl.driver_aggression_score
FROM e LEFT JOIN tl ON e.year IS NOT DISTINCT FROM tl.season AND e.Driver IS NOT DISTINCT FROM tl.driver
   AND {_race_key('e.race_name')} IS NOT DISTINCT FROM tl.race_key
"""

MERGE_TEAM_RACE_EVENTS_SQL = _MERGED

DATASET_COUNTS_SQL = f"""
SELECT count(*) AS rows, 30::BIGINT AS columns,
       count(DISTINCT CASE WHEN year IS NOT NULL AND race_name IS NOT NULL THEN (year, race_name) END) AS races,
       count(DISTINCT Driver) AS drivers
FROM ({_MERGED})
"""

FILL_STINT_FROM_STOP_SQL = f"SELECT year, race_name, Driver, stop, coalesce(stint, stop) AS stint, year AS season FROM ({_MERGED})"

SORT_MERGED_ROWS_SQL = f"""
SELECT *, rank() OVER (ORDER BY year ASC NULLS LAST, race_name COLLATE "C" ASC NULLS LAST, Driver COLLATE "C" ASC NULLS LAST, stop ASC NULLS LAST) AS sort_rank
FROM ({_MERGED})
"""

MATCH_TELEMETRY_TO_RESULTS_SQL = f"""
WITH e AS (
  SELECT r.resultId, ra.year, {_compose('d.forename', 'd.surname')} AS Driver, {_race_key('ra.name')} AS race_key
  FROM results r LEFT JOIN drivers d ON r.driverId = d.driverId LEFT JOIN races ra ON r.raceId = ra.raceId
), tl AS (SELECT *, {_race_key('race_name')} AS rk FROM stint_telemetry)
SELECT e.resultId, tl.stint, tl.tire_compound, tl.stint_length, tl.recorded_at
FROM e LEFT JOIN tl ON e.year IS NOT DISTINCT FROM tl.season AND e.Driver IS NOT DISTINCT FROM tl.driver
   AND e.race_key IS NOT DISTINCT FROM tl.rk
"""

MEAN_POINTS_BY_STRATEGY_SQL = f"""
WITH k AS (
  SELECT r.raceId, r.driverId, r.points, p.stop FROM results r JOIN (
    SELECT *, {_positive_duration('duration')} AS duration_seconds FROM pit_stops) p
  ON r.raceId = p.raceId AND r.driverId = p.driverId WHERE {_PLAUSIBLE}
), l AS (SELECT *, {_label('max(stop) OVER (PARTITION BY raceId, driverId)')} AS strategy_type FROM k),
a AS (SELECT strategy_type, count(*) AS rows, {_rnd('avg(points)', 2)} AS mean_points FROM l GROUP BY strategy_type)
SELECT strategy_type, rows, mean_points, rank() OVER (ORDER BY mean_points DESC NULLS LAST) AS rank FROM a
"""

_TELEMETRY_NUMERIC = (
    "season", "laps", "position", "reported_pit_stops", "avg_pit_stop_time", "air_temp_c", "track_temp_c",
    "humidity_pct", "wind_speed_kmh", "lap_time_variation", "total_pit_stops", "tire_usage_aggression",
    "fast_lap_attempts", "position_changes", "driver_aggression_score", "stint", "stint_length", "pit_lap", "pit_time",
)
_TELEMETRY_TEXT = ("race_name", "date", "time_of_race", "location", "country", "driver", "abbreviation", "constructor", "tire_compound")


def _v(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"


DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_v(c)}) AS count, {_rnd(f'avg({_v(c)})', 3)} AS mean, "
    f"{_rnd(f'median({_v(c)})', 3)} AS median, {_rnd(f'stddev_samp({_v(c)})', 3)} AS stddev, "
    f"{_rnd(f'min({_v(c)})', 3)} AS min, {_rnd(f'max({_v(c)})', 3)} AS max FROM stint_telemetry"
    for c in _TELEMETRY_NUMERIC
)

DESCRIBE_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM stint_telemetry) AS count,
        (SELECT count(DISTINCT {c}) FROM stint_telemetry) AS distinct_values,
        (SELECT {c} FROM stint_telemetry WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS top,
        (SELECT count(*) FROM stint_telemetry WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq"""
    for c in _TELEMETRY_TEXT
)


def _corr(a: str, b: str) -> str:
    va, vb = _v(a), _v(b)
    r = (f"CASE WHEN regr_count({vb}, {va}) >= 2 AND regr_sxx({vb}, {va}) > 0 AND regr_syy({vb}, {va}) > 0 "
         f"THEN least(greatest(regr_sxy({vb}, {va}) / sqrt(regr_sxx({vb}, {va}) * regr_syy({vb}, {va})), -1), 1) END")
    return f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({vb}, {va})::BIGINT AS pairs, {_rnd(r, 2)} AS r FROM stint_telemetry"


NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    _corr(a, b) for i, a in enumerate(_TELEMETRY_NUMERIC) for b in _TELEMETRY_NUMERIC[i + 1:]
)

_PIT_LOSS = f"SELECT StopRelativePitLossSeconds AS v FROM ({STOP_RELATIVE_PIT_LOSS_SQL}) WHERE StopRelativePitLossSeconds IS NOT NULL"


def _box(values_sql: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    join = f"USING ({group})" if group else "ON TRUE"
    return f"""
WITH v AS ({values_sql}),
q AS (SELECT {g}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v {by}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {g}n::BIGINT AS values, q1, median, q3,
  min(CASE WHEN v.v >= lo THEN v.v END) AS lower_whisker, max(CASE WHEN v.v <= hi THEN v.v END) AS upper_whisker,
  sum(CASE WHEN v.v >= lo AND v.v <= hi THEN 0 ELSE 1 END)::BIGINT AS outliers
FROM f LEFT JOIN v {join} GROUP BY {g}n, q1, median, q3
"""


PIT_LOSS_BOX_STATS_SQL = _box(_PIT_LOSS, None)

STINT_LENGTH_BOX_STATS_SQL = _box(f"SELECT stint, Length::DOUBLE AS v FROM ({UNPIVOT_STINT_LENGTHS_SQL})", "stint")

PIT_LOSS_HISTOGRAM_SQL = f"""
WITH v AS ({_PIT_LOSS}), s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40 AS w FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN least(floor((v.v - s.lo) / s.w) + 1, 40) ELSE 1 END::BIGINT AS bin FROM v, s),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin),
g AS (SELECT range::BIGINT AS bin FROM range(1, 41))
SELECT g.bin, CASE WHEN w > 0 THEN lo + (g.bin - 1) * w ELSE lo END AS lower, CASE WHEN w > 0 THEN lo + g.bin * w ELSE lo END AS upper,
       coalesce(c.rows, 0)::BIGINT AS rows
FROM g JOIN s ON s.lo IS NOT NULL AND (s.w > 0 OR g.bin = 1) LEFT JOIN c ON g.bin = c.bin
"""

NORMALIZE_TELEMETRY_HEADERS_SQL = """
SELECT column_index::BIGINT AS position, column_name AS source_name,
  CASE lower(regexp_replace(trim(column_name), '[\\s/]+', '_', 'g'))
    WHEN 'tyre_compound' THEN 'tire_compound' WHEN 'stint_len' THEN 'stint_length' WHEN 'total_pit_stops' THEN 'total_pitstops'
    WHEN 'avg_pitstoptime' THEN 'avg_pit_stop_time' WHEN 'avgpitstoptime' THEN 'avg_pit_stop_time'
    WHEN 'humidity_' THEN 'humidity_pct' WHEN 'humidity' THEN 'humidity_pct' WHEN 'humidity_%' THEN 'humidity_pct'
    ELSE lower(regexp_replace(trim(column_name), '[\\s/]+', '_', 'g')) END AS normalized_name
FROM duckdb_columns() WHERE table_name = 'stint_telemetry'
"""

PUBLISH_HEADERS_SQL = """
SELECT season AS Season, date AS Date, race_name AS RaceName, location AS Location, country AS Country, driver AS Driver,
  pit_lap AS PitLap, tire_compound AS TireCompound, stint AS Stint, stint_length AS StintLength, pit_time AS PitTime,
  air_temp_c AS AirTemp, track_temp_c AS TrackTemp, humidity_pct AS HumidityPct, wind_speed_kmh AS WindSpeedKMH,
  total_pit_stops AS TotalPitStops, avg_pit_stop_time AS AvgPitStopTime, lap_time_variation AS LapTimeVariation,
  tire_usage_aggression AS TireUsageAggression, fast_lap_attempts AS FastLapAttempts, position_changes AS PositionChanges,
  driver_aggression_score AS DriverAggressionScore, time_of_race AS TimeOfRace, abbreviation AS Abbreviation,
  constructor AS Constructor, laps AS Laps, position AS Position, reported_pit_stops AS ReportedPitStops, recorded_at AS RecordedAt
FROM stint_telemetry
"""

DROP_MERGE_ARTIFACTS_SQL = f"SELECT * EXCLUDE (FastLapAttempts, PositionChanges) FROM ({PUBLISH_HEADERS_SQL})"

COALESCE_DUPLICATE_COLUMNS_SQL = """
SELECT season, race_name, date, time_of_race, location, country, driver, abbreviation, constructor, laps, position,
  avg_pit_stop_time, air_temp_c, track_temp_c, humidity_pct, wind_speed_kmh, lap_time_variation, tire_usage_aggression,
  fast_lap_attempts, position_changes, driver_aggression_score, stint, tire_compound, stint_length, pit_lap, pit_time,
  recorded_at, coalesce(reported_pit_stops::DOUBLE, total_pit_stops) AS total_pitstops
FROM stint_telemetry
"""

APPROX_MEDIAN_STOPS_PER_SEASON_SQL = f"""
SELECT ra.year, count(*) AS stops FROM (SELECT raceId, {_duration('duration')} AS d FROM pit_stops) p
JOIN races ra ON p.raceId = ra.raceId WHERE p.d IS NOT NULL AND ra.year IS NOT NULL GROUP BY ra.year
"""

TEAM_SEASON_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT year, r.constructorId, any_value(c.name) AS team, count(*) AS entries, avg(n.finish_position) AS mean_finish_position,
         avg(is_podium) AS podium_rate, avg(is_points_finish) AS points_rate, coalesce(sum(n.points), 0)::DOUBLE AS total_points
  FROM results r JOIN races USING (raceId) JOIN ({NULL_OUT_OF_RANGE_RESULTS_SQL}) n USING (resultId)
  JOIN ({OUTCOME_FLAGS_SQL}) f USING (resultId) LEFT JOIN constructors c ON c.constructorId = r.constructorId
  GROUP BY year, r.constructorId
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY total_points DESC) AS standing FROM s
"""

PIT_LOSS_BY_TEAM_SEASON_SQL = f"""
WITH d AS (
  SELECT raceId, driverId, {_positive_duration('duration')} AS duration_seconds, stop, lap FROM ({UPSERT_PIT_STOPS_SQL})
), p AS (SELECT *, median(duration_seconds) OVER (PARTITION BY raceId) AS middle FROM d WHERE {_PLAUSIBLE} AND duration_seconds IS NOT NULL),
q AS (
  SELECT year, constructorId, count(*) AS stops, quantile_cont(duration_seconds - middle, [0.25, 0.5, 0.75]) AS q
  FROM p JOIN (SELECT DISTINCT raceId, driverId, constructorId FROM results) USING (raceId, driverId) JOIN races USING (raceId)
  GROUP BY year, constructorId
), s AS (
  SELECT year, constructorId, name AS team, stops, round(q[2], 6) AS median_loss, round(q[1], 6) AS q1_loss,
         round(q[3], 6) AS q3_loss, round(q[3] - q[1], 6) AS iqr_loss
  FROM q LEFT JOIN constructors USING (constructorId)
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY median_loss) AS rank FROM s
"""

TITLE_RACE_BY_ROUND_SQL = """
WITH r AS (
  SELECT year, round, driverId, sum(CASE WHEN points BETWEEN 0 AND 30 THEN points ELSE 0 END) AS round_points
  FROM results JOIN races USING (raceId) GROUP BY year, round, driverId
), s AS (
  SELECT *, sum(round_points) OVER (PARTITION BY year, driverId ORDER BY round) AS season_points FROM r
)
SELECT year, round, driverId, round(round_points, 3) AS round_points, round(season_points, 3) AS season_points,
       round(max(season_points) OVER (PARTITION BY year ORDER BY round), 3) AS leader_points,
       round(max(season_points) OVER (PARTITION BY year ORDER BY round) - season_points, 3) AS gap
FROM s
"""
