"""SQL for the queries in :mod:`tierfold.queries.runs`."""

from tierfold.queries.inputs_sql import IS_VALID_SUMMARY
from tierfold.queries.merging_sql import ABSORB_MICRO

_VALID_MERGES = "(SELECT DISTINCT * FROM run_merges WHERE merged_into < cluster_id)"

ROUND_STATS = f"""
WITH rounds AS (SELECT DISTINCT round_no FROM run_members),
so_far AS (
    SELECT r.round_no, point_id, tier, cluster_id, m.round_no AS placed_in
    FROM rounds r JOIN run_members m ON m.round_no <= r.round_no
),
tiers AS (SELECT round_no, arg_max(tier, placed_in) AS tier FROM so_far GROUP BY 1, point_id),
live AS (
    SELECT s.round_no, count(DISTINCT s.cluster_id) AS clusters
    FROM so_far s ANTI JOIN {_VALID_MERGES} g ON g.cluster_id = s.cluster_id AND g.round_no <= s.round_no
    WHERE tier = 'CS' GROUP BY 1
)
SELECT round_no, count(*) FILTER (tier = 'DS') AS ds_points,
       coalesce(max(clusters), 0) AS cs_clusters,
       count(*) FILTER (tier = 'CS') AS cs_points, count(*) FILTER (tier = 'RS') AS rs_points
FROM tiers LEFT JOIN live USING (round_no) GROUP BY round_no
"""

RESOLVE_MERGE_CHAINS = f"""
WITH RECURSIVE chains(cluster_id, live_id, hops) AS (
    SELECT cluster_id, merged_into, 1 FROM {_VALID_MERGES}
    UNION ALL
    SELECT c.cluster_id, merged_into, hops + 1
    FROM chains c JOIN {_VALID_MERGES} r ON live_id = r.cluster_id
)
SELECT cluster_id, min(live_id) AS live_id, max(hops) AS hops FROM chains GROUP BY cluster_id
"""

_RESOLVED_MEMBERS = f"""(
    SELECT point_id, tier, cluster_id,
           CASE WHEN tier = 'CS' THEN coalesce(live_id, cluster_id) END AS micro_id
    FROM run_members LEFT JOIN ({RESOLVE_MERGE_CHAINS}) USING (cluster_id)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY round_no DESC) = 1
)"""

AUDIT_RUN_STATE = f"""
WITH counted AS (
    SELECT micro_id AS cluster_id, count(*) AS found FROM {_RESOLVED_MEMBERS}
    WHERE micro_id IS NOT NULL GROUP BY 1
)
SELECT cluster_id,
       CASE WHEN cluster_id IN (SELECT cluster_id FROM {_VALID_MERGES}) THEN 'retired'
            WHEN n IS NULL THEN 'no_summary'
            WHEN NOT {IS_VALID_SUMMARY} THEN 'unsound'
            WHEN n != coalesce(found, 0) THEN 'count_mismatch' END AS problem,
       n AS stored_n, coalesce(found, 0) AS members
FROM run_clusters FULL JOIN counted USING (cluster_id) WHERE problem IS NOT NULL
"""

DROP_COMPRESSED_POINTS = """
SELECT DISTINCT point_id, round_no FROM run_retained
WHERE point_id NOT IN (SELECT point_id FROM run_members WHERE tier IN ('CS', 'DS'))
"""

_LABELLED = f"""(
    SELECT point_id, tier, a.cluster_id AS absorbed_id,
           coalesce(CASE WHEN tier = 'DS' THEN p.cluster_id END, primary_id, -1) AS cluster_id
    FROM {_RESOLVED_MEMBERS} p LEFT JOIN (FROM ({ABSORB_MICRO}) WHERE absorbed) a ON micro_id = a.cluster_id
)"""

FINAL_LABELS = f"SELECT point_id, tier, cluster_id FROM {_LABELLED}"

FINISH_RUN_REPORT = f"""
WITH labelled AS {_LABELLED},
moved AS (SELECT count(absorbed_id) AS size, count(DISTINCT absorbed_id) AS clusters FROM labelled),
counts AS (SELECT *, (round_no = max(round_no) OVER ())::INT AS is_last FROM ({ROUND_STATS})),
report(section, place, line) AS (
    VALUES (0, 0, 'The intermediate results:'), (2, 0, ''), (2, 1, 'The clustering results:')
    UNION ALL
    SELECT 1, round_no,
           printf('Round %d: %d,%d,%d,%d', round_no, ds_points + is_last * size,
                  cs_clusters - is_last * clusters, cs_points - is_last * size, rs_points)
    FROM counts JOIN moved ON true
    UNION ALL
    SELECT 3, point_id, point_id || ',' || cluster_id FROM labelled
)
SELECT row_number() OVER (ORDER BY section, place) - 1 AS ordinal, line FROM report
"""
