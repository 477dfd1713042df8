"""Members, places and histories on small rows made for the tests, against plain computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir, sql_rows
from venuemart.operators import reviewers
from venuemart.operators.network import member_influence
from venuemart.operators.places import FINEST, distance_km, first_side, nearest_places
from venuemart.operators.visits import checkins_outside_hours, monthly_visitors, visitor_sketches, visitors_between
from venuemart.plans.history import HISTORY, apply_load, as_of
from venuemart.queries import insights
from venuemart.runtime import new_run_folder
from venuemart.schemas import HOURS_FIELDS, TABLES
from venuemart.sources.tables import FolderTables
from venuemart.streaming.jobs import start_running_counts, stream_table
from venuemart.streaming.sessions import read_sessions, session_updates


def exact_influence(friends: dict[str, str | None]) -> dict[str, float]:
    ids = sorted(friends)
    links = np.zeros((len(ids), len(ids)))
    for user, text in friends.items():
        for piece in (text or "").split(","):
            if piece.strip() in friends and piece.strip() != user:
                links[ids.index(piece.strip()), ids.index(user)] = 1
    out = links.sum(axis=0)
    step = np.where(out > 0, links / np.maximum(out, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids))), strict=True))


@pytest.mark.parametrize("kind", ["random", "circle with a hot member", "nobody links"])
def test_influence_is_the_exact_solution(spark, kind):
    rng, ids = random.Random(5), [f"m{i}" for i in range(60)]
    if kind == "random":
        friends = {i: ", ".join(rng.choices([*ids, "None", "unknown", i], k=rng.randint(0, 8))) for i in ids} | {"m7": None, "m8": ""}
    elif kind == "nobody links":
        friends = dict.fromkeys(ids, "None")
    else:
        friends = {i: f"m{(n + 1) % 60}, m0, m0" for n, i in enumerate(ids)}
    found = member_influence(spark.createDataFrame(list(friends.items()), "user_id string, friends string")).collect()
    exact = exact_influence(friends)
    assert len(found) == 60 and math.isclose(sum(r["score"] for r in found), 1)
    assert all(abs(r["score"] / exact[r["user_id"]] - 1) < 0.001 for r in found)


def test_nearest_places_in_a_crowded_street(spark):
    """Many places in one cube are told apart by smaller cubes, not by ranking all pairs."""
    places = spark.range(900).selectExpr("concat('b', id) AS business_id", "40 + id % 30 * 1e-5 AS latitude", "-75 + id * 1e-6 AS longitude")
    assert first_side(places) < FINEST
    found = nearest_places(places, places, 3).select("business_id", "rank", "restaurant_id").collect()
    other = places.toDF("restaurant_id", "lat", "lon")
    pairs = places.join(other, F.col("business_id") != F.col("restaurant_id"))
    pairs = pairs.withColumn("km", distance_km(*map(F.col, ("latitude", "longitude", "lat", "lon"))))
    order = Window.partitionBy("business_id").orderBy("km", "restaurant_id")
    exact = pairs.withColumn("rank", F.row_number().over(order)).where("rank <= 3").select("business_id", "rank", "restaurant_id")
    assert sorted(found) == sorted(exact.collect()) and len(found) == 2700


def test_nearest_places_across_the_date_line_and_at_the_poles(spark):
    rng = random.Random(2)
    where = [(89.9, 10), (89.9, -170), (-90, 0), (-90, 77), (0, 179.999), (0, -179.999), (0, 180), (0, -180), (91, 0), (None, 3), (5, None)]
    where += [(40 + rng.gauss(0, 0.01), -75 + rng.gauss(0, 0.01)) for _ in range(60)] + [(40.0, -75.0)] * 12
    rows = [(f"b{i:03}", *(None if v is None else float(v) for v in p)) for i, p in enumerate(where)]
    places = spark.createDataFrame([*rows, rows[0]], "business_id string, latitude double, longitude double")
    usable = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90]
    offered = [r for r in usable if int(r[0][1:]) % 3]

    def apart(a, b):
        la, lo, ma, mo = map(math.radians, (*a[1:], *b[1:]))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((ma - la) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((mo - lo) / 2) ** 2)))

    found = defaultdict(list)
    for r in nearest_places(places, places.where("CAST(substr(business_id, 2) AS INT) % 3 <> 0"), 4).orderBy("rank").collect():
        found[r["business_id"]].append(round(r["distance_km"], 6))
    assert found == {a[0]: [round(d, 6) for d in sorted(apart(a, b) for b in offered if a[0] != b[0])[:4]] for a in usable}


def test_opening_hours_past_midnight_and_unreadable_ones(spark):
    hours = lambda **days: tuple(days.get(d) for d in HOURS_FIELDS)
    kind = ", ".join(f"{d}: string" for d in HOURS_FIELDS)
    listings = [("night", hours(Sunday="22:0-2:0")), ("always", hours(Monday="0:0-0:0")), ("junk", hours(Monday="25:0-26:0")), ("none", None)]
    businesses = spark.createDataFrame([*listings, listings[0]], f"business_id string, hours struct<{kind}>")
    # 2024-01-07 is a Sunday
    times = "2024-01-07 21:59:59, 2024-01-07 22:00:00,2024-01-08 01:59:59 , 2024-01-08 02:00:00, 2024-02-30 01:00:00, junk"
    checkins = spark.createDataFrame([(b, times) for b, _ in listings] + [("night", "2024-01-07 23:00:00")], "business_id string, date string")
    found = {r["business_id"]: tuple(r)[1:] for r in checkins_outside_hours(businesses, checkins).collect()}
    assert found == {"night": (5, 2, 0.4), "always": (4, 2, 0.5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visitors_come_close_to_the_exact_numbers(spark, duck, folder):
    import duckdb

    con = duckdb.connect()
    for t in ("reviews", "tips"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    found = {(r[0], r[1]): r[2:] for r in insights.distinct_visitors(spark, data_dir(folder)).collect()}
    exact = {r[:2]: r[2:] for r in sql_rows(con, insights.EXACT_VISITORS_SQL, ["business_id", "month", "visitors", "visitors_12m"])}
    assert found.keys() == exact.keys()
    assert all(abs(a / b - 1) < 0.1 for key, row in exact.items() for a, b in zip(found[key], row, strict=True))


def test_any_range_of_months_follows_from_the_sketches(spark):
    visits = [(f"u{i % 3000}", "b", f"2024-{1 + i % 12:02}-05") for i in range(9000)]
    reviews = spark.createDataFrame(visits, "user_id string, business_id string, date string")
    sketches = visitor_sketches(reviews, reviews.where("false"))
    exact = len({u for u, _, day in visits if "2024-03" <= day[:7] <= "2024-05"})
    assert abs(visitors_between(sketches, "2024-03-01", "2024-05-01").first()["visitors"] / exact - 1) < 0.1
    assert monthly_visitors(sketches).count() == 12


def test_history_keeps_every_day_and_repeats_change_nothing(spark):
    tables = FolderTables(spark, new_run_folder(spark, "history"))
    load = lambda *rows: spark.createDataFrame(rows, "business_id string, name string, city string, state string, is_open int")
    a, b, moved, c = ("a", "A", "x", None, 1), ("b", "B", "x", "s", 1), ("b", "B", "y", "s", 1), ("c", "C", None, "s", 0)
    days = {"2026-01-01": [a, b, b], "2026-02-01": [a, moved, c], "2026-03-01": [b, c]}
    for day, rows in days.items():
        apply_load(tables, load(*rows), day)
    before = sorted(map(tuple, tables.read(HISTORY).collect()), key=str)
    assert sorted(map(tuple, apply_load(tables, load(b, c), "2026-03-01").collect()), key=str) == before
    jan, feb, mar = (date(2026, month, 1) for month in (1, 2, 3))
    assert before == sorted([(*a, jan, mar), (*b, jan, feb), (*moved, feb, mar), (*b, mar, None), (*c, feb, None)], key=str)
    for day, rows in days.items():
        assert set(map(tuple, as_of(tables.read(HISTORY), day).collect())) == set(rows)
    with pytest.raises(ValueError, match="after"):
        apply_load(tables, load(a), "2026-02-15")


@pytest.mark.parametrize("active", [2, 200])
def test_shared_reviewers_equal_all_pairs(spark, monkeypatch, active):
    monkeypatch.setattr(reviewers, "ACTIVE", active)
    rng = random.Random(4)
    rows = [(f"u{rng.randint(0, 40)}", f"b{rng.randint(0, 30)}") for _ in range(150)] + [(u, f"b{i}") for u in ("hot", "hotter") for i in range(25)]
    rows += [("u1", None), *rows[:20]]
    seen = defaultdict(set)
    for user, business in rows:
        if business:
            seen[business].add(user)
    pairs = {(a, b): (len(seen[a] & seen[b]), len(seen[a] & seen[b]) / len(seen[a] | seen[b])) for a in seen for b in seen if a < b}
    found = reviewers.shared_reviewers(spark.createDataFrame(rows, "user_id string, business_id string")).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {pair: n for pair, n in pairs.items() if n[0] > 1}


def test_sessions_survive_a_restart_and_late_rows(spark):
    """Entries that arrive late close the gap between two sessions; a stop in between loses nothing."""
    run, start = new_run_folder(spark, "sessions"), datetime(2024, 3, 1, 12)
    said = lambda days: str(start + timedelta(days=days))

    def arrive(number: int, reviews: list, tips: list) -> None:
        for name, rows in (("reviews", reviews), ("tips", tips)):
            filled = [{f.name: r.get(f.name) for f in TABLES[name]} for r in rows]
            spark.createDataFrame(filled, TABLES[name]).coalesce(1).write.parquet(f"{run}/in/{name}-{number}.parquet")
        updates = session_updates(stream_table(spark, f"{run}/in", "reviews"), stream_table(spark, f"{run}/in", "tips"))
        start_running_counts(updates, f"{run}/out", f"{run}/progress").awaitTermination()

    review = lambda i, days: {"review_id": i, "user_id": "u", "date": said(days)}
    arrive(1, [review("r1", 0), review("r2", 14)], [{"user_id": "v", "date": "2024-03-01"}, {"user_id": "v", "date": "junk"}])
    assert len(read_sessions(spark, f"{run}/out").collect()) == 3
    arrive(2, [review("r1", 0)], [{"user_id": "u", "date": said(7)}])
    found = sorted(map(tuple, read_sessions(spark, f"{run}/out").collect()))
    assert found == [("u", said(0), said(14), 2, 1), ("v", "2024-03-01 00:00:00", "2024-03-01 00:00:00", 0, 1)]


def test_recommendations_follow_taste_rather_than_fame(spark):
    """Half of the made-up members like even restaurants and the others odd ones; everybody reviews both kinds."""
    rng, rows, liked = random.Random(4), [], {}
    for user in range(120):
        for place in rng.sample(range(24), 12):
            rows.append((f"r{len(rows)}", f"u{user}", f"b{place:02}", 5.0 if place % 2 == user % 2 else 1.0))
            liked.setdefault(f"u{user}", set()).add(f"b{place:02}")
    odd = [rows[0], ("x1", None, "b01", 5.0), ("x2", "u1", None, 5.0), ("x3", "u1", "b01", None), ("x4", "u1", "shop", 5.0), ("x5", "alone", "b99", 4.0)]
    table = spark.createDataFrame(rows + odd, "review_id string, user_id string, business_id string, stars double")
    places = spark.createDataFrame([(f"b{n:02}",) for n in [*range(24), 99, 3]], "business_id string")
    found = reviewers.recommended_restaurants(table, places, k=3).collect()
    assert {r["user_id"] for r in found} == set(liked)
    assert all(r["business_id"] not in liked[r["user_id"]] and 1 <= r["rank"] <= 3 for r in found)
    fitting = sum(int(r["business_id"][1:]) % 2 == int(r["user_id"][1:]) % 2 for r in found)
    assert fitting > 0.95 * len(found)
    assert reviewers.recommended_restaurants(table.where("false"), places).count() == 0
