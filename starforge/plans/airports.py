"""Airport code clusters, nearest airports, and the airport behind each port of entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.operators.spatial import nearest_neighbors
from starforge.plans.labels import PORT_AIRPORT_MATCH_SQL, PORT_BLOCK, block_labels, match_ports_to_airports
from starforge.plans.warehouse import DIM_AIRPORTS_SQL, FACT_ARRIVALS_SQL, Warehouse, shape_airports
from starforge.sources import RawInputs

# Code columns through which airport rows are linked when they share a value.
LINK_COLUMNS = ["gps_code", "local_code", "iata_code"]

# What speaks for an airport, and its types, each from the most to the least convincing. Types not
# listed stand between small and closed airports.
EVIDENCE = ["both", "code", "city"]
TYPE_RANKS = {"large_airport": 0, "medium_airport": 1, "small_airport": 2, "closed": 4}
OTHER_TYPE_RANK = 3


def code_clusters(airports: DataFrame, key: str = "ident",
                  link_columns: list[str] | None = None) -> DataFrame:
    """key, cluster (smallest key linked to it), cluster_size."""
    cols = link_columns or LINK_COLUMNS
    groups = F.explode(F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in cols]))
    membership = (airports.select(key, groups.alias("_link")).where("_link IS NOT NULL")
                  .select(key, "_link"))
    comps = connected_components(airports.select(key), key, membership, "_link")
    return comps.select(key, F.col("component").alias("cluster"),
                        F.col("component_size").alias("cluster_size"))


def resolve_ports(traffic: DataFrame, airports: DataFrame, matched: DataFrame) -> DataFrame:
    """Choose one of `airports` for each port in `traffic` (arrive_port, arrivals).

    An airport qualifies by its local code, by the city and state of the port's label (`matched`, with the
    port's code and the airport's id), or by both. The strongest evidence decides, then the type, then the
    smallest id. Ports without any candidate stay, with nulls.
    """
    rank = F.coalesce(*[F.when(F.col("type") == t, r) for t, r in TYPE_RANKS.items()], F.lit(OTHER_TYPE_RANK))
    places = airports.select("id", "local_code", rank.alias("type_rank"))
    by_code = traffic.join(places, traffic.arrive_port == places.local_code).select(
        "arrive_port", "id", "type_rank", F.lit(1).alias("code"), F.lit(0).alias("city"))
    by_city = matched.select(F.col("code").alias("arrive_port"), "id").join(places, "id").select(
        "arrive_port", "id", "type_rank", F.lit(0).alias("code"), F.lit(1).alias("city"))
    candidates = (by_code.unionByName(by_city).groupBy("arrive_port", "id")
                  .agg(F.min("type_rank").alias("type_rank"), F.max("code").alias("code"), F.max("city").alias("city"))
                  .withColumn("evidence", F.when(F.col("code") + F.col("city") == 2, 0).when(F.col("code") == 1, 1).otherwise(2)))
    chosen = candidates.groupBy("arrive_port").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("evidence", "type_rank", "id")).alias("best"))
    names = F.array(*[F.lit(e) for e in EVIDENCE])
    return traffic.join(chosen, "arrive_port", "left").select(
        "arrive_port", "arrivals", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("best.id").alias("airport_id"), F.get(names, F.col("best.evidence")).alias("evidence"))


# Queries over a folder of raw inputs -------------------------------------------------------

def airport_code_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return code_clusters(RawInputs(spark, folder).airports)


def airport_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_neighbors(shape_airports(RawInputs(spark, folder).airports))


def resolve_port_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The one airport that each port of air arrivals stands for, and what speaks for it."""
    warehouse = Warehouse(spark, folder)
    traffic = (warehouse.fact_of("arrive_port", where=F.col("i94mode") == 1).where("arrive_port IS NOT NULL")
               .groupBy("arrive_port").agg(F.count(F.lit(1)).alias("arrivals")))
    matched = match_ports_to_airports(block_labels(spark, folder, PORT_BLOCK), warehouse.airports)
    return resolve_ports(traffic, warehouse.airports, matched)


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

AIRPORT_NEAREST_NEIGHBORS_SQL = f"""
WITH a AS (SELECT id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS lon
           FROM ({DIM_AIRPORTS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL),
p AS (SELECT a.id, b.id AS neighbor_id,
             2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM a JOIN a b ON a.id <> b.id)
SELECT id, arg_min(neighbor_id, (distance_km, neighbor_id)) AS neighbor_id,
       min(distance_km) AS distance_km
FROM p GROUP BY id
"""

RESOLVE_PORT_AIRPORTS_SQL = f"""
WITH t AS (SELECT arrive_port, count(*) AS arrivals FROM ({FACT_ARRIVALS_SQL})
           WHERE arrive_by = 'Air' AND arrive_port IS NOT NULL GROUP BY ALL),
a AS (SELECT DISTINCT id, type, local_code FROM ({DIM_AIRPORTS_SQL})),
m AS (SELECT DISTINCT code, id FROM ({PORT_AIRPORT_MATCH_SQL})),
c AS (SELECT t.arrive_port, a.id, list_position(['large_airport', 'medium_airport', 'small_airport', 'other', 'closed'],
             CASE WHEN a.type IN ('large_airport', 'medium_airport', 'small_airport', 'closed') THEN a.type ELSE 'other' END) AS r,
             coalesce(a.local_code = t.arrive_port, false) AS code,
             EXISTS (SELECT 1 FROM m WHERE m.code = t.arrive_port AND m.id = a.id) AS city FROM t, a),
k AS (SELECT *, CASE WHEN code AND city THEN 1 WHEN code THEN 2 ELSE 3 END AS e FROM c WHERE code OR city),
b AS (SELECT arrive_port, count(DISTINCT id) AS n, arg_min(id, (e, r, id)) AS id, min(e) AS e FROM k GROUP BY ALL)
SELECT t.arrive_port, arrivals, coalesce(n, 0) AS candidates, b.id AS airport_id, ['both', 'code', 'city'][b.e] AS evidence
FROM t LEFT JOIN b USING (arrive_port)
"""
