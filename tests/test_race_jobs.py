"""Title race, undercut duels, driver and car effects, telemetry ids and per-race recommendations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import numpy as np

from stintwise import sql
from stintwise.operators.effects import crossed_effects
from stintwise.plans import race_jobs, telemetry_jobs
from stintwise.sources.tables import schema_of
from tests.conftest import assert_same_rows


def table(spark, name, rows):
    """Rows of a source table from dicts; columns left out are null."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_title_race_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(race_jobs.title_race_by_round(spark, folder), folder, sql.TITLE_RACE_BY_ROUND_SQL)


def test_leader_who_skips_a_round_still_leads(spark):
    results = [
        {"resultId": 1, "raceId": 1, "driverId": 1, "points": 25.0}, {"resultId": 2, "raceId": 1, "driverId": 2, "points": 10.0},
        {"resultId": 3, "raceId": 2, "driverId": 2, "points": 99.0}, {"resultId": 4, "raceId": 3, "driverId": 2, "points": float("nan")},
        {"resultId": 5, "raceId": 3, "driverId": 2, "points": 18.0}, {"resultId": 6, "raceId": 9, "driverId": 2, "points": 5.0},
    ]
    races = [{"raceId": i, "year": 2020, "round": n} for i, n in ((1, 1), (2, 2), (3, 3))]
    found = race_jobs.title_race(table(spark, "results", results), table(spark, "races", races)).orderBy("round", "driverId").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 25, 25, 25, 0), (1, 2, 10, 10, 25, 15), (2, 2, 0, 10, 25, 15), (3, 2, 18, 28, 28, 0)]


def test_duels_equal_brute_force(spark):
    rng, results, stops = random.Random(3), [], []
    for race in range(6):
        for driver in range(12):
            for _ in range(rng.choice((1, 1, 2))):
                results.append({"resultId": len(results), "raceId": race, "driverId": driver,
                                "grid": rng.choice((None, 0, 1, 2, 2, 3, 5)), "positionOrder": rng.randint(1, 6)})
            for stop in (1, 2):
                for day in (1, 2):  # the second delivery corrects the first
                    stops.append({"raceId": race, "driverId": driver, "stop": stop, "lap": rng.choice((None, 0, 9, 15, 30)),
                                  "duration": rng.choice(("22.5", "99.0", None)), "recorded_at": datetime(2020, 1, day)})
    first = {}
    for s in stops:
        counts = s["recorded_at"].day == 2 and s["duration"] != "99.0" and s["lap"]
        if counts:
            key = s["raceId"], s["driverId"]
            first[key] = min(first.get(key, 99), s["lap"])
    cars = {}
    for r in results:
        key = r["raceId"], r["driverId"]
        if r["grid"] and key in first:
            cars.setdefault(key, r)
    expected = Counter(
        (a, first[a, d] - first[b, e], c["positionOrder"] < ahead["positionOrder"])
        for (a, d), ahead in cars.items() for (b, e), c in cars.items() if a == b and c["grid"] == ahead["grid"] + 1
    )
    found = race_jobs.first_stop_duels(table(spark, "results", results), table(spark, "pit_stops", stops))
    assert expected and Counter(tuple(r) for r in found.collect()) == expected


def test_undercut_rates_cover_every_duel(spark, odd):
    rows = race_jobs.measure_undercut_success(spark, odd).collect()
    assert len({(r["track_type"], r["laps_earlier"]) for r in rows}) == len(rows)
    assert all(0 <= r["won"] <= r["duels"] and r["success_rate"] == r["won"] / r["duels"] for r in rows)


def test_effects_equal_penalised_least_squares(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 8), rng.choice("abcd"), float(rng.randint(1, 20))) for _ in range(120)] + [(99, "z", 3.0)]
    mean, many, few = crossed_effects(spark.createDataFrame(rows, "driver long, car string, place double"), "driver", "car", "place")
    drivers, cars = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[r[0] == d for d in drivers] + [r[1] == c for c in cars] for r in rows], float)
    values = np.array([r[2] for r in rows])
    expected = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (values - values.mean()))
    effects = {r[0]: (r["rows"], r["effect"]) for r in many.collect() + few.collect()}
    assert np.isclose(mean, values.mean())
    for level, column, effect in zip(drivers + cars, design.T, expected):
        assert effects[level][0] == column.sum() and np.isclose(effects[level][1], effect)


def test_effects_of_an_empty_table(spark):
    mean, many, few = crossed_effects(spark.createDataFrame([], "driver long, car string, place double"), "driver", "car", "place")
    assert (mean, many.count(), few.count()) == (0.0, 0, 0)


def test_entries_find_their_ids(spark):
    races = table(spark, "races", [{"raceId": 1, "year": 2020, "name": "Grand  Prix of Éza"}, {"raceId": 2, "year": 2021, "name": "Eza Grand Prix"}])
    drivers = table(spark, "drivers", [{"driverId": i, "forename": f, "surname": s} for i, f, s in
                                       ((1, "José", " Fonda"), (2, "Ann", "Lee"), (3, "Ann", "LEE"), (4, "Max", "Orr"))])
    teams = table(spark, "constructors", [{"constructorId": 1, "name": "Vélo "}, {"constructorId": 2, "name": "Torro"}])
    entered = [(1, 1, 50, "1"), (2, 1, 49, "2"), (3, 2, 49, "2"), (4, 2, 12, "\\N"), (4, 2, 12, "\\N")]
    results = table(spark, "results", [{"resultId": i, "raceId": 1, "driverId": d, "constructorId": c, "laps": n, "position": p}
                                       for i, (d, c, n, p) in enumerate(entered)])
    race, nan = "GRAND PRIX of  Eza", float("nan")
    entries = [
        (2020, race, "jose  fonda", None, None, None), (2020, race, "Ann Lee", "velo", 49.0, 2.0), (2020, race, "Ann Lee", "Torro", None, 2.0),
        (2020, race, None, "torro", 12.0, nan), (2020, race, None, "torro", 12.0, None), (2021, race, "José Fonda", "Vélo", 50.0, 1.0),
        (None, race, "Max Orr", "Torro", 12.0, None),
    ]
    telemetry = table(spark, "stint_telemetry", [dict(zip(telemetry_jobs.ENTRY, e)) for e in entries + entries])
    found = telemetry_jobs.resolve_entries(telemetry, results, races, drivers, teams).collect()
    by_entry = {tuple(r)[:6]: tuple(r)[6:] for r in found}
    assert len(found) == 6
    answers = [("name", 1, 1), ("result", 1, 2), ("none", None, None), None, ("result", 1, 4), ("none", None, None), ("none", None, None)]
    assert all(by_entry[e] == a for e, a in zip(entries, answers) if a)
