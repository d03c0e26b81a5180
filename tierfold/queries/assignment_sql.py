"""Reference SQL for the queries in :mod:`tierfold.queries.assignment`."""

from tierfold.queries.inputs_sql import (
    ARRIVALS,
    EMBEDDINGS,
    MICRO,
    POINTS,
    RUN_CLUSTERS,
    assign_chunks_sql,
    nearest_cluster_sql,
    distances_sql,
    moments_sql,
    routed,
    sums,
    is_valid_vector_sql,
    values,
    vote_sql,
)
from tierfold.queries.summaries_sql import TOTALS

NEAREST_BY_VOTE = f"SELECT point_id, cluster_id, votes, max_z FROM {vote_sql(POINTS)}"

ASSIGN_PRIMARY = f"""
SELECT point_id, delivery_id, cluster_id, coalesce(max_z <= 2.8, false) AS accepted
FROM {vote_sql(ARRIVALS)}
"""

ASSIGN_MICRO = f"""
WITH rejected AS (SELECT point_id, features FROM {vote_sql(POINTS)} WHERE max_z > 2.8)
SELECT point_id, cluster_id, votes, max_z, coalesce(max_z <= 2, false) AS accepted
FROM {vote_sql("rejected", MICRO)}
"""

ROUTE_POINTS = f"SELECT point_id, tier, cluster_id FROM {routed(POINTS)}"

ASSIGN_MAHALANOBIS = f"SELECT point_id, cluster_id, distance, accepted FROM {nearest_cluster_sql(POINTS)}"

ROUTE_POINTS_MAHALANOBIS = f"""
WITH taken AS (SELECT * FROM {nearest_cluster_sql(POINTS)} WHERE accepted),
rejected AS (SELECT * FROM {POINTS} ANTI JOIN taken USING (point_id))
SELECT point_id, 'DS' AS tier, cluster_id, distance FROM taken
UNION ALL
SELECT point_id, CASE WHEN accepted THEN 'CS' ELSE 'RS' END, cluster_id, distance
FROM rejected LEFT JOIN (FROM {nearest_cluster_sql("rejected", MICRO)} WHERE accepted) USING (point_id)
"""

EMBEDDING_VOTE_BY_LABEL = f"""
WITH cut AS {assign_chunks_sql(EMBEDDINGS)},
classes AS (
    SELECT label::BIGINT AS cluster_id, dim, {TOTALS} FROM {values("cut")}
    WHERE chunk = 0 AND label IS NOT NULL GROUP BY ALL
),
later AS (SELECT * FROM cut WHERE chunk > 0)
SELECT point_id AS vec_id, cluster_id, votes, max_z, coalesce(max_z <= 2.8, false) AS accepted
FROM {vote_sql("later", moments_sql("classes"))}
"""

MATCH_RETAINED_TO_CLUSTERS = f"""
WITH pool AS (SELECT DISTINCT point_id, features FROM run_retained WHERE {is_valid_vector_sql("features")}),
near AS (SELECT * FROM {distances_sql("pool", moments_sql(sums(RUN_CLUSTERS)))} WHERE accepted)
SELECT point_id, count(cluster_id) AS matches,
       first(cluster_id ORDER BY distance, cluster_id) AS cluster_id, min(distance) AS distance
FROM pool LEFT JOIN near USING (point_id) GROUP BY point_id
"""

VOTE_AMONG_RUN_CLUSTERS = f"""
WITH pool AS (SELECT DISTINCT point_id, features FROM run_retained WHERE {is_valid_vector_sql("features")})
SELECT point_id, cluster_id, votes, max_z, coalesce(max_z <= 2, false) AS accepted
FROM {vote_sql("pool", moments_sql(sums(RUN_CLUSTERS)))}
"""

# Gaussian elimination, one dimension at a time, on the covariance matrix c and the residual r.
FULL_COVARIANCE_DISTANCES = f"""
WITH RECURSIVE voted AS (
    SELECT point_id, features, if(max_z <= 2.8, cluster_id, NULL) AS member_of FROM {vote_sql(ARRIVALS)}
),
entries AS (
    SELECT a.member_of AS cluster_id, a.dim AS i, b.dim AS j, avg(a.x) AS mean,
           covar_pop(a.x, b.x) + if(a.dim = b.dim, 1e-8, 0) AS entry
    FROM {values("voted")} a JOIN {values("voted")} b USING (point_id)
    WHERE a.member_of IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 8
),
shapes AS (
    SELECT cluster_id, list(mean ORDER BY i) AS means, list(line ORDER BY i) AS c
    FROM (SELECT cluster_id, i, min(mean) AS mean, list(entry ORDER BY j) AS line
          FROM entries GROUP BY ALL)
    GROUP BY ALL
),
steps AS (
    SELECT point_id, cluster_id, c, [x - means[i] FOR x, i IN features] AS r, 0::DOUBLE AS squared
    FROM voted, shapes
    UNION ALL
    SELECT point_id, cluster_id,
           [[x - line[1] * c[1][j + 1] / c[1][1] FOR x, j IN line[2:]] FOR line IN c[2:]],
           [x - r[1] * c[1][j + 1] / c[1][1] FOR x, j IN r[2:]],
           squared + r[1] * r[1] / c[1][1]
    FROM steps WHERE len(r) > 0
),
best AS (
    SELECT point_id, cluster_id, sqrt(squared) AS distance FROM steps WHERE len(r) = 0
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id) = 1
)
SELECT point_id, member_of, cluster_id, distance,
       coalesce(distance < 2 * sqrt(8), false) AS accepted
FROM voted LEFT JOIN best USING (point_id)
"""
