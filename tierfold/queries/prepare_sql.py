"""SQL for the queries in :mod:`tierfold.queries.prepare`."""

from tierfold.queries.inputs_sql import POINTS, assign_chunks_sql, is_valid_vector_sql

VALIDATE_POINTS_BY_SOURCE = f"""
SELECT source_id, count(*) AS total,
       count(*) FILTER (features IS NULL) AS missing,
       count(*) FILTER (len(features) != 8) AS wrong_length,
       count(*) FILTER (len(features) = 8 AND NOT ok) AS not_finite,
       count(*) FILTER (ok) AS valid,
       count(*) FILTER (ok AND label IS NULL) AS unlabelled,
       count(DISTINCT features) FILTER (ok) AS distinct_vectors
FROM (SELECT *, {is_valid_vector_sql("features")} AS ok FROM points) GROUP BY source_id
"""

_SCALED = ", ".join(
    f"CASE WHEN min({x}) OVER () = max({x}) OVER () THEN 0 "
    f"ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END AS x{j}"
    for j, x in enumerate(f"features[{j + 1}]" for j in range(8))
)

STANDARDIZE_FEATURES = f"SELECT point_id, {_SCALED} FROM {POINTS}"

INDEX_POINTS = f"""
SELECT point_id, source_id, row_number() OVER (ORDER BY source_id NULLS LAST, point_id) - 1 AS pos
FROM {POINTS}
"""

SEED_SPLIT = f"SELECT point_id, chunk = 0 AS is_seed FROM {assign_chunks_sql(POINTS)}"

ORDERED_CHUNKS = f"SELECT point_id, pos, chunk FROM {assign_chunks_sql(POINTS)}"

SEED_LABEL_COVERAGE = f"""
SELECT label, count(*) AS points, count(*) FILTER (chunk = 0) AS seed_points,
       seed_points / count(*) AS seed_share, min(chunk) AS first_chunk,
       count(DISTINCT chunk)::INT AS chunks
FROM {assign_chunks_sql(POINTS)} GROUP BY label
"""
