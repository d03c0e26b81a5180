"""SQL for the queries in :mod:`tierfold.queries.text`."""

from tierfold.queries.inputs_sql import predicted

_SPLIT_LINES = r"""(
    SELECT line_no, line,
           list_transform(string_split(line, ','), lambda f: trim(f, E' \t\r')) AS fields,
           list_transform(fields[3:], lambda f: coalesce(
               regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(f AS DOUBLE)), false)) AS is_number,
           CASE WHEN line IS NULL OR fields = [''] THEN 'blank'
                WHEN len(fields) != 10 THEN 'field_count'
                WHEN list_contains(is_number, false) THEN 'bad_number' END AS reason
    FROM point_lines
)"""

_PARSED_LINES = f"""(
    SELECT line_no,
           try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS point_id,
           try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS INT) AS label,
           try_cast(fields[3:] AS DOUBLE[]) AS features
    FROM {_SPLIT_LINES} WHERE reason IS NULL
)"""

LINE_POINTS = f"(SELECT line_no AS point_id, features FROM {_PARSED_LINES})"

_COORDINATES = ", ".join(f"features[{j + 1}] AS x{j}" for j in range(8))

PARSE_POINT_LINES = (
    f"SELECT line_no, point_id, label, {_COORDINATES} FROM {_PARSED_LINES}"
)

QUARANTINE_POINT_LINES = f"""
SELECT line_no, reason,
       CASE WHEN reason = 'blank' THEN 0 ELSE len(fields) END::INT AS field_count,
       CASE WHEN reason = 'bad_number' THEN 1 + list_position(is_number, false) END AS bad_field
FROM {_SPLIT_LINES} WHERE reason IS NOT NULL
"""

UPSERT_POINTS_FROM_LINES = f"""
SELECT point_id, line_no, label, {_COORDINATES} FROM {_PARSED_LINES} WHERE point_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY point_id)
"""

SCORE_TEXT_TO_LABELS = f"""
SELECT line_no,
       CASE WHEN cluster_id IS NULL THEN 'invalid' WHEN cluster_id = -1 THEN 'outlier'
            ELSE 'accepted' END AS status,
       cluster_id
FROM point_lines LEFT JOIN {predicted(LINE_POINTS)} ON point_id = line_no
"""
