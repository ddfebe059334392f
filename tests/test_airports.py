"""Airport clusters against a union-find over the same rows; nearest neighbours on
invented points with ties, repeats and a lone point."""

from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators.spatial import nearest_neighbors
from starforge.plans.airports import LINK_COLUMNS, airport_code_clusters


def union_find_clusters(rows):
    parent = {r["ident"]: r["ident"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_holder = {}
    for r in rows:
        for c in LINK_COLUMNS:
            v = r[c]
            if v is None:
                continue
            other = first_holder.setdefault((c, v), r["ident"])
            a, b = find(other), find(r["ident"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for ident in parent:
        members.setdefault(find(ident), []).append(ident)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for ident in group:
            out[ident] = (smallest, len(group))
    return out


def test_clusters_match_union_find(spark, sf001):
    rows = pq.read_table(f"{sf001}/airport_codes.parquet").to_pylist()
    expected = union_find_clusters(rows)
    got = {r[0]: (r[1], r[2]) for r in airport_code_clusters(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_clusters_on_odd_rows(spark, odd):
    rows = pq.read_table(f"{odd}/airport_codes.parquet").to_pylist()
    got = {r[0]: (r[1], r[2]) for r in airport_code_clusters(spark, odd).collect()}
    assert got == union_find_clusters(rows)


def test_nearest_neighbors_invented_points(spark):
    # Made-up coordinates: two points on one spot, a tie, and a far point.
    pts = [("a", 10.0, 10.0), ("b", 10.0, 10.0), ("c", 10.0, 11.0), ("d", 10.0, 9.0),
           ("e", -60.0, 170.0), ("f", None, 1.0)]
    df = spark.createDataFrame(pts, "id string, lat double, long double")
    got = {r[0]: (r[1], round(r[2], 3)) for r in nearest_neighbors(df).collect()}
    assert got["a"] == ("b", 0.0)
    assert got["b"] == ("a", 0.0)
    assert got["c"][0] == "a" and got["d"][0] == "a"
    assert got["e"][0] == "c"
    assert "f" not in got


def test_many_points_on_one_spot(spark):
    # Made-up coordinates: fifty points stacked on one spot and one point nearby.
    pts = [(f"p{i:02d}", 5.0, 5.0) for i in range(50)] + [("q", 5.001, 5.0)]
    df = spark.createDataFrame(pts, "id string, lat double, long double")
    got = {r[0]: (r[1], r[2]) for r in nearest_neighbors(df).collect()}
    assert got["p00"] == ("p01", 0.0)
    assert all(got[f"p{i:02d}"] == ("p00", 0.0) for i in range(1, 50))
    assert got["q"][0] == "p00" and 0.1 < got["q"][1] < 0.2


def test_single_point_has_no_neighbor(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0)], "id string, lat double, long double")
    assert nearest_neighbors(df).count() == 0


def brute_nearest(points):
    import math

    def dist(p, q):
        p1, p2 = math.radians(p[1]), math.radians(q[1])
        dp, dl = p2 - p1, math.radians(q[2]) - math.radians(p[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    out = {}
    for p in points:
        others = [(dist(p, q), q[0]) for q in points if q[0] != p[0]]
        if others:
            d, n = min(others)
            out[p[0]] = (n, round(d, 6))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-60, 60), st.integers(-170, 170), st.integers(0, 3)),
                min_size=2, max_size=25))
def test_nearest_neighbors_match_all_pairs(spark, raw):
    # Made-up points for the test: coarse grid positions, some stacked on one spot.
    points = [(f"p{i:02d}", lat + 0.001 * jitter, float(lon)) for i, (lat, lon, jitter)
              in enumerate(raw)]
    df = spark.createDataFrame(points, "id string, lat double, long double")
    got = {r[0]: (r[1], round(r[2], 6)) for r in nearest_neighbors(df).collect()}
    assert got == brute_nearest(points)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.sampled_from("abcdef"))] * 3),
                min_size=1, max_size=20))
def test_clusters_match_union_find_on_generated_codes(spark, codes):
    # Made-up airport rows for the test: a few shared code values per column.
    rows = [{"ident": f"K{i:02d}", "gps_code": g, "local_code": l, "iata_code": a}
            for i, (g, l, a) in enumerate(codes)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows],
                               "ident string, gps_code string, local_code string, iata_code string")
    from starforge.plans.airports import code_clusters

    got = {r[0]: (r[1], r[2]) for r in code_clusters(df).collect()}
    assert got == union_find_clusters(rows)
