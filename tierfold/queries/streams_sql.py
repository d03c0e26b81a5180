"""Batch SQL for the final results of :mod:`tierfold.queries.streams`."""

from tierfold.queries.inputs_sql import (
    ARRIVALS,
    mutual_info_sql,
    predicted,
    routed,
    is_valid_vector_sql,
    values,
)
from tierfold.queries.summaries_sql import TOTALS
from tierfold.queries.text_sql import LINE_POINTS

ROUTED_ARRIVALS = (
    f"SELECT point_id, delivery_id, tier, cluster_id FROM {routed(ARRIVALS)}"
)

ARRIVAL_CHUNKS = f"""
SELECT 1 + pos // 250 AS chunk, count(*) AS points,
       arg_min(point_id, pos) AS first_point_id, arg_max(point_id, pos) AS last_point_id,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (SELECT *, row_number() OVER (ORDER BY batch_no, delivery_id) - 1 AS pos FROM {ARRIVALS})
GROUP BY 1
"""

HOURLY_OUTLIERS = f"""
SELECT event_ts::DATE AS event_day, hour(event_ts)::INT AS event_hour, count(*) AS points,
       count(*) FILTER (cluster_id = -1) AS outliers, outliers / count(*) AS outlier_share,
       count(*) FILTER (arrived_ts > event_ts + INTERVAL 1 HOUR) AS late_points
FROM {predicted(ARRIVALS)} WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

RUNNING_NMI = f"""
WITH labelled AS (SELECT * FROM {predicted(ARRIVALS)} WHERE label IS NOT NULL),
so_far AS (
    SELECT part, label, cluster_id
    FROM (SELECT DISTINCT batch_no AS part FROM labelled) JOIN labelled ON batch_no <= part
)
SELECT part AS batch_no, points AS points_seen, nmi FROM {mutual_info_sql("so_far")}
"""

_READINGS = f"""(
    SELECT delivery_id AS point_id, point_id AS sender_id, batch_no, features
    FROM point_arrivals WHERE {is_valid_vector_sql("features")}
    QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
)"""

CORRECTED_SUMMARIES = f"""
WITH readings AS (SELECT * FROM {predicted(_READINGS)}),
batches AS (SELECT DISTINCT batch_no AS up_to FROM readings),
latest AS (
    SELECT up_to, sender_id, cluster_id, features FROM batches JOIN readings ON batch_no <= up_to
    QUALIFY row_number() OVER (
        PARTITION BY up_to, sender_id ORDER BY batch_no DESC, point_id DESC) = 1
),
moves AS (
    SELECT *, lag(cluster_id) OVER (PARTITION BY sender_id ORDER BY up_to) AS came_from FROM latest
    QUALIFY came_from IS DISTINCT FROM cluster_id
),
came AS (SELECT up_to, cluster_id, count(*) AS moved_in FROM moves GROUP BY ALL),
went AS (SELECT up_to, came_from AS cluster_id, count(*) AS moved_out FROM moves GROUP BY ALL),
totals AS (SELECT up_to, cluster_id, dim, {TOTALS} FROM {values("latest")} GROUP BY ALL),
clusters AS (SELECT cluster_id FROM primary_clusters UNION SELECT -1),
cells AS (SELECT up_to, cluster_id, dim::INT AS dim FROM batches, clusters, range(8) dims(dim))
SELECT up_to AS batch_no, cluster_id, dim, coalesce(n, 0) AS n,
       coalesce(sum_x, 0) AS sum_x, coalesce(sum_sq, 0) AS sum_sq,
       coalesce(moved_in, 0) AS moved_in, coalesce(moved_out, 0) AS moved_out
FROM cells LEFT JOIN totals USING (up_to, cluster_id, dim)
LEFT JOIN came USING (up_to, cluster_id) LEFT JOIN went USING (up_to, cluster_id)
"""

SLIDING_SUMMARIES = f"""
WITH usable AS (SELECT * FROM point_arrivals WHERE {is_valid_vector_sql("features")} AND event_ts <= arrived_ts),
cutoffs AS (
    SELECT batch_no, max(max(event_ts)) OVER (ORDER BY batch_no) - INTERVAL 6 HOUR AS cutoff
    FROM usable GROUP BY batch_no
),
counted AS (
    SELECT delivery_id AS point_id, event_ts, features FROM usable u
    WHERE NOT EXISTS (FROM cutoffs c WHERE c.batch_no < u.batch_no AND event_ts <= cutoff)
    QUALIFY row_number() OVER (PARTITION BY u.point_id, event_ts ORDER BY batch_no, delivery_id) = 1
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM {predicted("counted")}
)
SELECT opens::DATE AS start_day, hour(opens)::INT AS start_hour, * EXCLUDE (opens),
       (SELECT min(batch_no) FROM cutoffs WHERE cutoff >= opens + INTERVAL 24 HOUR) AS closed_batch
FROM (SELECT opens, cluster_id, dim, {TOTALS} FROM {values("windowed")} GROUP BY ALL)
"""

TEXT_SUMMARIES = f"""
SELECT cluster_id, dim, {TOTALS} FROM {values(predicted(LINE_POINTS))} GROUP BY ALL
"""
