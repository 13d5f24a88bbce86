"""Nearby buildings, the invented register and clients by period, on small rows made here."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.plans import clients, nearby_houses, synthetic_houses
from ledgerlake.plans.housing_jobs import build_marts
from ledgerlake.plans.housing_updates import add_delivery
from ledgerlake.plans.housing import RAW_HOUSES_SCHEMA, clean_houses, read_raw_houses, type_houses
from tests.sqlcheck import normalise, spark_rows


def _metres(a, b):
    la, lb, d = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_nearby_houses_match_all_pairs(spark):
    draw = random.Random(4)
    middles = [(50.0, 10.0), (0.0, 180.0), (89.9999, 30.0), (-33.0, -70.0)]
    rows = []
    for i in range(300):
        lat, lon = draw.choice(middles)
        lon += draw.uniform(-9e-4, 9e-4) / math.cos(math.radians(lat))
        lon = (lon + 180) % 360 - 180
        rows.append((i % 280, min(lat + draw.uniform(-9e-4, 9e-4), 90.0), lon,
                     draw.choice(["A  1", "a 1", "b 2", None])))
    rows += [(900, None, 10.0, "a 1"), (901, float("nan"), 10.0, "a 1"), (902, 95.0, 10.0, "a 1"),
             rows[0], rows[1]]
    raw = spark.createDataFrame(
        [(i, lat, lon, None, None, None, None, None, a, None) for i, lat, lon, a in rows],
        RAW_HOUSES_SCHEMA)
    places, names = defaultdict(set), defaultdict(set)
    for i, lat, lon, a in rows:
        if a:
            names[i].add(a.lower().replace(" ", ""))
        if lat is not None and -90 <= lat <= 90:
            places[i].add((lat, lon))
    expected = {}
    for i in places:
        near = {j: min(_metres(a, b) for a in places[i] for b in places[j])
                for j in places if j != i}
        near = {j: d for j, d in near.items() if d <= 50}
        if near:
            least = min(near.values())
            expected[i] = (len(near), min(j for j, d in near.items() if d <= least + 0.001),
                           round(least, 3), any(names[i] & names[j] for j in near))
    got = {r[0]: (r[1], r[2], round(r[3], 3), r[4]) for r in nearby_houses.nearby_houses(raw).collect()}
    assert got == expected and len(got) > 100


def test_nearby_houses_are_shuffled_once_for_both_sides(spark, capsys):
    rows = [(i, 50.0 + i % 7 / 10_000, 10.0, None, None, None, None, None, f"a {i % 3}", None)
            for i in range(20)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = nearby_houses.nearby_houses(spark.createDataFrame(rows, RAW_HOUSES_SCHEMA))
        assert found.count() == 20
        found.collect()
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    final = capsys.readouterr().out.split("Initial Plan")[0].splitlines()
    by_cube = [line for line in final if "Exchange hashpartitioning(x#" in line]
    assert len(by_cube) == 2
    assert sum("ReusedExchange" not in line for line in by_cube) == 1


def test_invented_register_resembles_the_real_one(spark, tables_dir):
    raw = read_raw_houses(spark, tables_dir)
    clean = clean_houses(type_houses(raw)).cache()
    n = 20_000
    made = synthetic_houses.run_synthetic_houses(spark, tables_dir, seed=3, n=n).cache()
    assert made.count() == clean_houses(made).count() == n
    assert made.agg(F.min("house_id"), F.max("house_id"), F.count_distinct("house_id")).first() == (1, n, n)
    assert made.where("abs(latitude) > 90 OR abs(longitude) > 180").count() == 0
    towns = ["region", "locality_name"]
    assert made.join(clean, towns, "left_anti").count() == 0
    assert made.join(raw, ["latitude", "longitude"], "left_semi").count() == 0
    for text in ("address", "description"):
        same = F.lower(F.trim(made[text])) == F.lower(F.trim(raw[text]))
        assert made.join(raw, same, "left_semi").count() == 0

    def shares(df, column):
        total, upto, out = df.count(), 0, {}
        for value, k in df.groupBy(column).count().orderBy(column).collect():
            upto += k
            out[value] = (k / total, upto / total)
        return out

    real, own = shares(clean, "region"), shares(made, "region")
    assert all(abs(real[r][0] - own.get(r, (0,))[0]) <= 0.02 for r in real)
    for column in synthetic_houses.MEASURES:
        real, own, last = shares(clean, column), shares(made, column), 0
        for value in sorted(real):
            last = own.get(value, (0, last))[1]
            assert abs(real[value][1] - last) <= 0.03, column

    again = synthetic_houses.synthetic_houses(clean.repartition(5), seed=3, n=n)
    assert again.exceptAll(made).count() == 0
    other = synthetic_houses.synthetic_houses(clean, seed=4, n=100)
    assert other.join(made, made.columns, "left_semi").count() == 0
    assert synthetic_houses.synthetic_houses(clean.limit(0), n=10).count() == 0
    clean.unpersist()
    made.unpersist()


def test_clients_of_spans_with_late_and_repeated_rows(spark, tmp_path):
    draw = random.Random(2)
    start = dt.datetime(2024, 2, 20)
    rows = [(f"10.0.{draw.randint(0, 9)}.{draw.randint(0, 250)}",
             start + dt.timedelta(days=day, minutes=draw.randint(0, 1439)))
            for day in [*range(12), 15, 50] for _ in range(300)]
    schema = "ip string, timestamp timestamp_ntz"
    path = str(tmp_path / "days")
    for part in (rows[::2], rows[1::2], rows[:100]):
        records = clients.add_daily_clients(spark.createDataFrame(part, schema), path)
    seen = defaultdict(set)
    for ip, at in rows:
        seen[at.date()].add(ip)
    got = clients.clients_by_period(records).collect()
    assert {r.date for r in got} == set(seen)
    for r in got:
        for n, estimate in zip(clients.SPANS, r[1:], strict=True):
            true = len(set().union(*(ips for day, ips in seen.items() if 0 <= (r.date - day).days < n)))
            assert abs(estimate - true) <= max(1, 0.05 * true)


def test_summaries_follow_deliveries(spark, tmp_path):
    draw = random.Random(6)
    schema = ("house_id long, region string, locality_name string, maintenance_year int, "
              "square double, description string, at int")
    rows = [(draw.randint(1, 150), draw.choice("abc"), draw.choice("xyz"), draw.randint(1900, 2020),
             float(draw.randint(20, 90) * (draw.random() < 0.95) + 10), "d", i) for i in range(400)]
    latest = {r[0]: r for r in rows}
    want = build_marts(spark.createDataFrame(list(latest.values()), schema), str(tmp_path / "all"))
    for case, cuts in enumerate(([0, 400], [0, 90, 91, 300, 400], [0, 200, 200, 400])):
        base = str(tmp_path / f"case-{case}")
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            got = add_delivery(spark.createDataFrame(rows[a:b], schema), base, ["at"])
        assert normalise(spark_rows(got)) == normalise(spark_rows(want))
    # The last delivery once more, after a stop left an unfinished state behind.
    (tmp_path / "case-1" / "state-5" / "houses").mkdir(parents=True)
    again = add_delivery(spark.createDataFrame(rows[300:], schema), str(tmp_path / "case-1"), ["at"])
    assert normalise(spark_rows(again)) == normalise(spark_rows(want))
