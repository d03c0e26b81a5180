"""SQL for the queries in :mod:`tierfold.queries.summaries`."""

from tierfold.queries.inputs_sql import (
    ARRIVALS,
    EMBEDDINGS,
    POINTS,
    RUN_CLUSTERS,
    moments_sql,
    predicted,
    routed,
    sums,
    is_valid_vector_sql,
    values,
)

TOTALS = "count(*) AS n, sum(x) AS sum_x, sum(x * x) AS sum_sq"

SUMMARIZE_BY_LABEL = f"SELECT label, dim, {TOTALS} FROM {values(POINTS)} GROUP BY ALL"

_BY_CLASS = f"(SELECT label, dim, {TOTALS} FROM {values(EMBEDDINGS)} GROUP BY ALL)"

SUMMARIZE_EMBEDDINGS = f"SELECT * FROM {moments_sql(_BY_CLASS)}"

CLUSTER_MOMENTS = (
    f"SELECT cluster_id, dim, n, centroid, sigma FROM {moments_sql(sums(RUN_CLUSTERS))}"
)

UPDATE_SUMMARIES = f"""
SELECT tier, cluster_id, dim, sum(added)::BIGINT AS added, sum(n)::BIGINT AS n,
       sum(sum_x) AS sum_x, sum(sum_sq) AS sum_sq
FROM (
    SELECT 'DS' AS tier, *, 0 AS added FROM {sums("primary_clusters")}
    UNION ALL SELECT 'CS', *, 0 FROM {sums("micro_clusters")}
    UNION ALL SELECT tier, cluster_id, dim, 1, x, x * x, 1 FROM {values(routed(ARRIVALS))}
)
WHERE tier != 'RS' GROUP BY ALL
"""

_UNROUNDED = f"(SELECT * FROM unrounded_points WHERE {is_valid_vector_sql('features')})"

SHIFTED_MOMENTS = f"""
WITH shifted AS (
    SELECT shift, cluster_id, dim, x + shift AS value,
           min(x + shift) OVER (PARTITION BY shift, cluster_id, dim) AS origin
    FROM {values(predicted(_UNROUNDED))}, (SELECT unnest([0, 1000000000])::BIGINT AS shift)
)
SELECT shift, cluster_id, dim, count(*) AS n, min(origin) + avg(value - origin) AS centroid,
       if(max(value) > min(value), stddev_pop(value - origin), 0.0001) AS sigma
FROM shifted GROUP BY ALL
"""
