"""Exact nearest neighbours on a sphere, by grid search that widens only where needed.

Points become unit vectors, and each point is put in a cube cell of side s.
A point is compared only with the points in the 27 cells around its own.
Any point outside those cells is at least s away (chord length), so a nearest
candidate closer than s is certain. Points that are not yet certain are
searched again with cells eight times larger. The final level has cells that
cover the whole sphere, so every point is settled. Dense areas settle at the
finest level, so no cell's points are ever paired wholesale; only unsettled
points probe at the coarser levels.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage

EARTH_RADIUS_KM = 6371.0
# Chord length of the finest cell: about a hundred metres on the earth's surface.
FINEST_CELL = 0.1 / EARTH_RADIUS_KM
GROWTH = 8.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _unit_vector(df: DataFrame, lat: str, lon: str) -> DataFrame:
    p, l = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.select("*", (F.cos(p) * F.cos(l)).alias("_x"), (F.cos(p) * F.sin(l)).alias("_y"),
                     F.sin(p).alias("_z"))


def _cell(side: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(side)).cast("long").alias(f"_c{c[-1]}")
            for c in ("_x", "_y", "_z")]


def _shared_spots(pts: DataFrame, key: str, lat: str, lon: str,
                  neighbor: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Points sharing their exact spot with another point, settled here at distance 0 (the
    smallest other key at the spot); one row per spot (its smallest key); and the points
    alone at their spot, which still need a search.

    Both come from aggregations per spot, so a spot holding many points never
    pairs them up.
    """
    spots = pts.groupBy(lat, lon).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
    with_first = pts.join(spots, [lat, lon])
    second = (with_first.where(F.col(key) != F.col("_first"))
              .groupBy(lat, lon).agg(F.min(key).alias("_second")))
    shared = (with_first.where(F.col("_n") > 1).join(second, [lat, lon])
              .select(key, F.when(F.col(key) == F.col("_first"), F.col("_second"))
                      .otherwise(F.col("_first")).alias(neighbor),
                      F.lit(0.0).alias("distance_km")))
    single = with_first.where(F.col("_n") == 1).select(key, lat, lon)
    return shared, spots.select(F.col("_first").alias(key), lat, lon), single


def nearest_neighbors(points: DataFrame, key: str = "id", lat: str = "lat", lon: str = "long",
                      finest: float = FINEST_CELL, growth: float = GROWTH) -> DataFrame:
    """key, neighbor_key, distance_km: each point's nearest other point (ties to the smaller key).

    Points at the same spot are at distance 0. A point with no other point gets no row.
    Candidates are distinct spots, each standing for its smallest key, so a
    probe meets every spot once however many points share it.
    """
    neighbor = f"neighbor_{key}"
    valid = points.select(key, lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    shared, spots, single = _shared_spots(valid, key, lat, lon, neighbor)
    spots = cut_lineage(_unit_vector(spots, lat, lon))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in itertools.product((-1, 0, 1), repeat=3)])
    pending = cut_lineage(_unit_vector(single, lat, lon))
    settled = [shared]
    side = finest
    while True:
        final = side >= 2.0
        cells = spots.select(F.col(key).alias("_other"), F.col(lat).alias("_olat"),
                             F.col(lon).alias("_olon"), "_x", "_y", "_z", *_cell(side))
        cells = cells.select("_other", "_olat", "_olon", "_cx", "_cy", "_cz",
                             F.col("_x").alias("_ox"), F.col("_y").alias("_oy"),
                             F.col("_z").alias("_oz"))
        probes = pending.select(key, lat, lon, "_x", "_y", "_z", *_cell(side)).select(
            key, lat, lon, "_x", "_y", "_z", F.inline(offsets),
            "_cx", "_cy", "_cz").select(
            key, lat, lon, "_x", "_y", "_z",
            (F.col("_cx") + F.col("dx")).alias("_cx"), (F.col("_cy") + F.col("dy")).alias("_cy"),
            (F.col("_cz") + F.col("dz")).alias("_cz"))
        pairs = probes.join(cells, ["_cx", "_cy", "_cz"]).where(F.col("_other") != F.col(key))
        scored = pairs.select(
            key,
            haversine_km(F.col(lat), F.col(lon), F.col("_olat"), F.col("_olon")).alias("_d"),
            F.sqrt((F.col("_x") - F.col("_ox")) ** 2 + (F.col("_y") - F.col("_oy")) ** 2
                   + (F.col("_z") - F.col("_oz")) ** 2).alias("_chord"),
            "_other")
        best = scored.groupBy(key).agg(F.min(F.struct("_d", "_other", "_chord")).alias("_b"))
        best = cut_lineage(best.select(key, F.col("_b._other").alias(neighbor),
                                       F.col("_b._d").alias("distance_km"),
                                       F.col("_b._chord").alias("_chord")))
        certain = best if final else best.where(F.col("_chord") < F.lit(side))
        settled.append(certain.select(key, neighbor, "distance_km"))
        if final:
            break
        pending = cut_lineage(pending.join(certain.select(key), key, "left_anti"))
        if pending.limit(1).count() == 0:
            break
        side *= growth
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
