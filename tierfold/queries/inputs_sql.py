"""Expressions and parenthesised subqueries shared by the DuckDB reference SQL.

The statements are deliberately brute force: they compare all pairs and sort whole tables, so that
they share no optimisations with the queries that are tested against them.
"""

from __future__ import annotations


def is_valid_vector_sql(vector: str, dims: int = 8) -> str:
    finite = f"list_filter({vector}, lambda v: isfinite(v))"
    return f"coalesce(len({vector}) = {dims} AND len({finite}) = {dims}, false)"


IS_VALID_SUMMARY = (
    f"(n > 0 AND {is_valid_vector_sql('sums')} AND {is_valid_vector_sql('sumsqs')})"
)

POINTS = f"(SELECT * FROM points WHERE {is_valid_vector_sql('features')})"

ARRIVALS = f"""(
    SELECT * FROM point_arrivals WHERE {is_valid_vector_sql("features")}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY batch_no, delivery_id) = 1
)"""

EMBEDDINGS = f"""(
    SELECT vec_id AS point_id, label, embedding::DOUBLE[] AS features
    FROM embeddings WHERE {is_valid_vector_sql("embedding", 64)}
)"""

RUN_CLUSTERS = f"(SELECT * FROM run_clusters WHERE {IS_VALID_SUMMARY})"


def sigma(n: str = "n", sum_x: str = "sum_x", sum_sq: str = "sum_sq") -> str:
    variance = f"({sum_sq}) / ({n}) - (({sum_x}) / ({n})) * (({sum_x}) / ({n}))"
    return f"CASE WHEN {variance} > 0 THEN sqrt({variance}) ELSE 0.0001::DOUBLE END"


def values(points: str) -> str:
    """Return SQL that explodes features into one row per point and ``dim``, with value ``x``."""
    return f"""(
        SELECT * EXCLUDE (features), unnest(range(len(features)))::INT AS dim, unnest(features) AS x
        FROM {points}
    )"""


def sums(summaries: str) -> str:
    """Return SQL that explodes summaries into one row per summary and ``dim``."""
    return f"""(
        SELECT cluster_id, unnest(range(len(sums)))::INT AS dim, n,
               unnest(sums) AS sum_x, unnest(sumsqs) AS sum_sq
        FROM {summaries}
    )"""


def moments_sql(sums_by_dim: str) -> str:
    return f"(SELECT *, sum_x / n AS centroid, {sigma()} AS sigma FROM {sums_by_dim})"


PRIMARY = moments_sql(sums("primary_clusters"))
MICRO = moments_sql(sums("micro_clusters"))


def z_scores_sql(points: str, clusters: str) -> str:
    return f"""(
        SELECT p.point_id, c.cluster_id, dim, abs(x - centroid) / sigma AS z
        FROM {values(points)} p JOIN {clusters} c USING (dim)
    )"""


def vote_sql(points: str, clusters: str = PRIMARY) -> str:
    """Return SQL that adds each point's top-voted ``cluster_id``, its ``votes`` and ``max_z``."""
    return f"""(
        WITH voters AS (SELECT * FROM {points}),
        z AS {z_scores_sql("voters", clusters)},
        ballots AS (
            SELECT point_id, min((z, cluster_id))[2] AS cluster_id FROM z GROUP BY point_id, dim
        ),
        winners AS (
            SELECT point_id, cluster_id, count(*)::INT AS votes FROM ballots GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY votes DESC, cluster_id) = 1
        ),
        worst AS (
            SELECT point_id, cluster_id, votes, max(z) AS max_z
            FROM winners JOIN z USING (point_id, cluster_id) GROUP BY ALL
        )
        SELECT * FROM voters LEFT JOIN worst USING (point_id)
    )"""


def predicted(points: str) -> str:
    return f"""(
        SELECT * REPLACE (CASE WHEN max_z <= 2.8 THEN cluster_id ELSE -1 END AS cluster_id)
        FROM {vote_sql(points)}
    )"""


def routed(points: str) -> str:
    """Return SQL that adds each point's ``tier`` and ``cluster_id``."""
    return f"""(
        WITH first_vote AS {vote_sql(points)},
        rejected AS (
            SELECT * EXCLUDE (cluster_id, votes, max_z) FROM first_vote
            WHERE NOT coalesce(max_z <= 2.8, false)
        )
        SELECT *, 'DS' AS tier FROM first_vote WHERE max_z <= 2.8
        UNION ALL
        SELECT * REPLACE (CASE WHEN max_z <= 2 THEN cluster_id END AS cluster_id),
               CASE WHEN max_z <= 2 THEN 'CS' ELSE 'RS' END
        FROM {vote_sql("rejected", MICRO)}
    )"""


def distances_sql(points: str, clusters: str = PRIMARY) -> str:
    return f"""(
        SELECT point_id, cluster_id, sqrt(sum(z * z ORDER BY dim)) AS distance,
               distance < 2 * sqrt(8) AS accepted
        FROM {z_scores_sql(points, clusters)} GROUP BY 1, 2
    )"""


def nearest_cluster_sql(points: str, clusters: str = PRIMARY) -> str:
    return f"""(
        SELECT * FROM {distances_sql(points, clusters)}
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id) = 1
    )"""


def assign_chunks_sql(points: str) -> str:
    """Return SQL that adds each point's ``pos`` and ``chunk``."""
    return f"""(
        SELECT *, CASE WHEN pos < seed THEN 0 ELSE 1 + (pos - seed) // step END::INT AS chunk
        FROM (
            SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos,
                   3 * count(*) OVER () // 10 AS seed, greatest(1, count(*) OVER () // 100) AS step
            FROM {points}
        )
    )"""


def mutual_info_sql(assigned: str) -> str:
    """Return SQL for the mutual information and NMI of ``label`` and ``cluster_id`` per ``part``."""
    return f"""(
        WITH cells AS (
            SELECT part, label, cluster_id, count(*) AS cell FROM {assigned}
            WHERE label IS NOT NULL GROUP BY ALL
        ),
        margins AS (
            SELECT *, sum(cell) OVER (PARTITION BY part) AS total,
                   sum(cell) OVER (PARTITION BY part, label) AS of_label,
                   sum(cell) OVER (PARTITION BY part, cluster_id) AS of_cluster
            FROM cells
        ),
        terms AS (
            SELECT part, sum(cell)::BIGINT AS points,
                   sum(cell / total * ln(cell * total / (of_label * of_cluster))) AS mutual_info,
                   -sum(cell / total * ln(of_label / total)) AS h1,
                   -sum(cell / total * ln(of_cluster / total)) AS h2
            FROM margins GROUP BY part
        )
        SELECT part, points, mutual_info,
               CASE WHEN h1 + h2 = 0 THEN 1 ELSE 2 * mutual_info / (h1 + h2) END AS nmi,
               CASE WHEN h1 + h2 = 0 THEN 1 WHEN h1 * h2 = 0 THEN 0
                    ELSE mutual_info / sqrt(h1 * h2) END AS nmi_geometric
        FROM terms
    )"""
