"""Reference SQL for the queries in :mod:`tierfold.queries.evaluation`."""

from tierfold.queries.inputs_sql import (
    ARRIVALS,
    POINTS,
    PRIMARY,
    mutual_info_sql,
    nearest_cluster_sql,
    distances_sql,
    predicted,
    values,
    vote_sql,
    z_scores_sql,
)

NMI_SCORE = f"""
WITH assigned AS (SELECT *, 0 AS part FROM {predicted(POINTS)})
SELECT coalesce(max(points), 0) AS points, max(mutual_info) AS mutual_info, max(nmi) AS nmi,
       max(nmi_geometric) AS nmi_geometric
FROM {mutual_info_sql("assigned")}
"""

ADJUSTED_MUTUAL_INFO = f"""
WITH assigned AS (SELECT label, cluster_id FROM {predicted(POINTS)} WHERE label IS NOT NULL),
whole AS (SELECT count(*) AS n FROM assigned),
truths AS (SELECT label, count(*) AS a FROM assigned GROUP BY ALL),
clusters AS (SELECT cluster_id, count(*) AS b FROM assigned GROUP BY ALL),
cells AS (SELECT label, cluster_id, count(*) AS k FROM assigned GROUP BY ALL),
observed AS (
    SELECT sum(k / n * ln(n * k / (a * b))) AS mutual_info, bool_and(a = k AND b = k) AS alike,
           bool_or(n IN (a, b)) AS is_constant, sum(k / n * ln(n / a * n / b)) / 2 AS entropy
    FROM cells JOIN truths USING (label) JOIN clusters USING (cluster_id), whole
),
possible AS (
    SELECT *, unnest(generate_series(greatest(1, a + b - n), least(a, b))) AS k
    FROM truths, clusters, whole
),
expected AS (
    SELECT sum(k / n * ln(n * k / (a * b)) * exp(
        lgamma(a + 1) + lgamma(b + 1) + lgamma(n - a + 1) + lgamma(n - b + 1) - lgamma(n + 1)
        - lgamma(k + 1) - lgamma(a - k + 1) - lgamma(b - k + 1) - lgamma(n - a - b + k + 1)
    )) AS expected_info
    FROM possible
)
SELECT n AS points, mutual_info, expected_info,
       CASE WHEN alike THEN 1 WHEN is_constant THEN 0
            ELSE (mutual_info - expected_info) / (entropy - expected_info) END AS ami
FROM whole, observed, expected
"""

QUALITY_BY_SOURCE = f"""
WITH assigned AS (SELECT *, source_id AS part FROM {predicted(POINTS)})
SELECT source_id, count(*) AS points, count(*) FILTER (cluster_id = -1) AS outliers,
       outliers / count(*) AS outlier_share, count(label) AS labelled, max(nmi) AS nmi
FROM assigned a LEFT JOIN {mutual_info_sql("assigned")} s ON a.part IS NOT DISTINCT FROM s.part
GROUP BY source_id
"""

LABEL_CONTINGENCY = f"""
SELECT cluster_id, label, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share_of_cluster,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
       row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, label) = 1 AS is_majority
FROM {predicted(POINTS)} WHERE label IS NOT NULL GROUP BY 1, 2
"""

OUTLIER_LIMIT_SWEEP = f"""
SELECT limit_tenths, count(*) FILTER (max_z > limit_tenths / 10) AS rejected,
       count(*) FILTER (max_z > limit_tenths / 10 AND label = -1) AS noise_rejected,
       noise_rejected / nullif(rejected, 0) AS noise_precision,
       noise_rejected / nullif(count(*) FILTER (label = -1), 0) AS noise_recall
FROM (SELECT unnest([20, 24, 28, 30, 35, 40, 50]) AS limit_tenths)
LEFT JOIN {vote_sql(POINTS)} ON label IS NOT NULL GROUP BY limit_tenths
"""

VOTE_AGAINST_MAHALANOBIS = f"""
WITH fitting AS (
    SELECT point_id FROM {z_scores_sql(POINTS, PRIMARY)}
    GROUP BY point_id, cluster_id HAVING max(z) <= 2.8
)
SELECT v.cluster_id AS vote_id, CASE WHEN accepted THEN d.cluster_id ELSE -1 END AS distance_id,
       count(*) AS points,
       count(*) FILTER (v.cluster_id = -1 AND point_id IN (FROM fitting)) AS missed
FROM {predicted(POINTS)} v JOIN {nearest_cluster_sql(POINTS)} d USING (point_id) GROUP BY 1, 2
"""

REJECTIONS_BY_DIMENSION = f"""
WITH offsets AS (
    SELECT cluster_id, dim, (x - centroid) / sigma AS z,
           count(*) FILTER (abs(z) > 2.8) OVER (PARTITION BY point_id) AS failures
    FROM {PRIMARY} LEFT JOIN {values(vote_sql(POINTS))} USING (cluster_id, dim)
)
SELECT cluster_id, dim, count(*) FILTER (failures > 0) AS rejected,
       count(*) FILTER (z < -2.8) AS too_low, count(*) FILTER (z > 2.8) AS too_high,
       count(*) FILTER (abs(z) > 2.8 AND failures = 1) AS sole_cause
FROM offsets GROUP BY 1, 2
"""

CLUSTER_EXEMPLARS = f"""
WITH members AS (
    SELECT cluster_id, point_id, distance, unnest(['core', 'rim']) AS kind
    FROM {predicted(POINTS)} JOIN {distances_sql(POINTS)} USING (point_id, cluster_id)
)
SELECT cluster_id, kind,
       row_number() OVER (
           PARTITION BY cluster_id, kind ORDER BY if(kind = 'core', distance, -distance), point_id
       )::INT AS place,
       point_id, distance
FROM members QUALIFY place <= 5
"""

TOP_OUTLIERS_PER_SOURCE = f"""
SELECT point_id, source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY distance DESC, point_id)::INT AS place,
       cluster_id, distance
FROM {nearest_cluster_sql(POINTS)} JOIN points USING (point_id) WHERE NOT accepted QUALIFY place <= 10
"""

DAILY_CENTROID_DRIFT = f"""
WITH days AS (
    SELECT event_ts::DATE AS event_day, cluster_id, dim, count(*) AS won,
           count(*) FILTER (max_z <= 2.8) AS accepted, avg(x) FILTER (max_z <= 2.8) AS mean
    FROM {values(vote_sql(ARRIVALS))} WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT event_day, cluster_id, won, accepted, max(abs(mean - centroid) / sigma) AS shift
FROM days JOIN {PRIMARY} USING (cluster_id, dim) GROUP BY ALL
"""
