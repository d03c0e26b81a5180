"""SQL for the queries in :mod:`tierfold.queries.merging`."""

from tierfold.queries.inputs_sql import (
    RUN_CLUSTERS,
    nearest_cluster_sql,
    moments_sql,
    sigma,
    sums,
    vote_sql,
)

_CLUSTER_PAIRS = f"""{moments_sql(sums(RUN_CLUSTERS))} x JOIN {moments_sql(sums(RUN_CLUSTERS))} y
    ON x.dim = y.dim AND x.cluster_id < y.cluster_id"""

MERGE_CANDIDATES = f"""
SELECT x.cluster_id AS a, y.cluster_id AS b,
       bool_and(abs(x.centroid - y.centroid) <= 3 * x.sigma) AS by_a,
       bool_and(abs(x.centroid - y.centroid) <= 3 * y.sigma) AS by_b
FROM {_CLUSTER_PAIRS} GROUP BY 1, 2 HAVING by_a OR by_b
"""

LINKED_IDS = f"SELECT a, b FROM ({MERGE_CANDIDATES})"

POOLED_MERGE_CANDIDATES = f"""
SELECT x.cluster_id AS a, y.cluster_id AS b, x.n + y.n AS n,
       max({sigma("x.n + y.n", "x.sum_x + y.sum_x", "x.sum_sq + y.sum_sq")}) AS max_sigma
FROM {_CLUSTER_PAIRS} GROUP BY 1, 2, 3 HAVING max_sigma <= 20
"""

MAHALANOBIS_MERGE_CANDIDATES = f"""
SELECT x.cluster_id AS a, y.cluster_id AS b,
       sqrt(least(sum(pow((x.centroid - y.centroid) / x.sigma, 2)),
                  sum(pow((x.centroid - y.centroid) / y.sigma, 2)))) AS distance
FROM {_CLUSTER_PAIRS} GROUP BY 1, 2 HAVING distance < 2 * sqrt(8)
"""

MERGE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([a, b]) AS source, unnest([b, a]) AS target FROM ({LINKED_IDS})
),
reached(cluster_id, other) AS (
    SELECT cluster_id, cluster_id FROM {RUN_CLUSTERS}
    UNION SELECT cluster_id, target FROM reached JOIN links ON other = source
)
SELECT cluster_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY cluster_id
"""

MERGE_SUMMARIES = f"""
SELECT group_id AS cluster_id, dim, count(*) AS merged_from, sum(n)::BIGINT AS n,
       sum(sum_x) AS sum_x, sum(sum_sq) AS sum_sq
FROM {sums(RUN_CLUSTERS)} JOIN ({MERGE_GROUPS}) USING (cluster_id) GROUP BY group_id, dim
"""

_CENTROIDS = f"""(
    SELECT cluster_id AS point_id, n AS size, list_transform(sums, lambda s: s / n) AS features
    FROM {RUN_CLUSTERS}
)"""

ABSORB_MICRO = f"""
SELECT point_id AS cluster_id, size AS n, cluster_id AS primary_id, max_z, max_z <= 3 AS absorbed
FROM {vote_sql(_CENTROIDS)}
"""

ABSORB_MICRO_MAHALANOBIS = f"""
SELECT point_id AS cluster_id, size AS n, cluster_id AS primary_id, distance, accepted AS absorbed
FROM {nearest_cluster_sql(_CENTROIDS)} JOIN {_CENTROIDS} USING (point_id)
"""

CONSOLIDATE_INTO_PRIMARY = f"""
WITH merged AS ({MERGE_SUMMARIES}),
centroids AS (
    SELECT cluster_id AS point_id, list(sum_x / n ORDER BY dim) AS features FROM merged GROUP BY 1
),
parts AS (
    SELECT *, 0 AS taken FROM {sums("primary_clusters")}
    UNION ALL
    SELECT v.cluster_id, dim, n, sum_x, sum_sq, 1
    FROM merged JOIN {vote_sql("centroids")} v ON point_id = merged.cluster_id WHERE max_z <= 3
)
SELECT cluster_id, dim, sum(taken)::BIGINT AS absorbed_clusters,
       sum(taken * n)::BIGINT AS absorbed_points, sum(n)::BIGINT AS n,
       sum(sum_x) AS sum_x, sum(sum_sq) AS sum_sq
FROM parts GROUP BY ALL
"""
