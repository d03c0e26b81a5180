"""Reference SQL for the deterministic queries in :mod:`tierfold.queries.clustering`."""

from tierfold.queries.inputs_sql import POINTS

LOCAL_OUTLIER_FACTORS = f"""
WITH named AS (
    SELECT point_id, features, min(point_id) OVER same AS id, count(*) OVER same AS copies
    FROM {POINTS} WINDOW same AS (PARTITION BY [if(x = 0, 0, x) FOR x IN features])
),
vectors AS (SELECT id, features::DOUBLE[8] AS vector FROM named WHERE id = point_id),
pairs AS (
    SELECT a.id, b.id AS other, array_distance(a.vector, b.vector) AS distance
    FROM vectors a, vectors b
),
radii AS (SELECT id, list_max(min(distance, 31)) AS k_distance FROM pairs GROUP BY id),
edges AS (
    SELECT a.id, b.id AS other, array_distance(a.vector, b.vector) AS distance
    FROM (FROM vectors JOIN radii USING (id)) a, vectors b
    WHERE distance <= k_distance AND a.id != b.id
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance, other) <= 30
),
densities AS (
    SELECT e.id, max(distance) AS k_distance, 1 / avg(greatest(distance, r.k_distance)) AS density
    FROM edges e JOIN radii r ON r.id = e.other GROUP BY e.id
),
around AS (
    SELECT e.id, avg(density) AS theirs
    FROM edges e JOIN densities d ON d.id = e.other GROUP BY e.id
)
SELECT point_id, copies, k_distance, theirs / density AS outlier_factor
FROM named LEFT JOIN densities USING (id) LEFT JOIN around USING (id)
"""
