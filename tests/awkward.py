"""Small synthetic test tables with many ties, duplicates, hot keys and corrupted rows."""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float64())
SUMMARY_COLUMNS = {"cluster_id": LONG, "n": LONG, "sums": VECTOR, "sumsqs": VECTOR}
POINT_COLUMNS = {"point_id": LONG, "source_id": LONG, "label": INT, "features": VECTOR}
SCHEMAS = {
    "points": POINT_COLUMNS,
    "unrounded_points": POINT_COLUMNS,
    "point_lines": {"line_no": LONG, "line": TEXT},
    "point_arrivals": {
        "delivery_id": LONG,
        "batch_no": INT,
        "point_id": LONG,
        "source_id": LONG,
        "event_ts": TIME,
        "arrived_ts": TIME,
        "label": INT,
        "features": VECTOR,
    },
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
    "primary_clusters": SUMMARY_COLUMNS,
    "micro_clusters": SUMMARY_COLUMNS,
    "run_clusters": SUMMARY_COLUMNS,
    "run_members": {
        "point_id": LONG,
        "tier": TEXT,
        "cluster_id": LONG,
        "round_no": INT,
    },
    "run_merges": {"cluster_id": LONG, "merged_into": LONG, "round_no": INT},
    "run_retained": {"point_id": LONG, "round_no": INT, "features": VECTOR},
}

# Primary clusters share coordinates in several dimensions to produce tied votes.
CENTRES = np.random.default_rng(7).integers(-2, 3, (10, 8)) * 400.0
SMALL_CENTRES = np.random.default_rng(8).integers(-900, 900, (6, 8)).astype(float)

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 7,
    [1.0] * 9,
    [None] * 8,
    *([1.0] * 7 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    [None, -math.inf] + [1.0] * 6,
]

EDGE_CASE_NUMBERS = [".5", "5.", "+3", "-0", "1E2", "1e-999", " 7\t", "4\r", "007"]
INVALID_NUMBERS = [
    "",
    ".",
    "1+1",
    "NaN",
    "Infinity",
    "1e999",
    "0x1F",
    "2.5d",
    "1e",
    "1 2",
    "--1",
]
INVALID_NUMBERS += [
    '"1"',
    "1_0",
    "\uff11",
    "\u22121",
    "\u00a01",
    "1\u2028",
    "\x0b1",
    "1.2.3",
]
EDGE_CASE_INTEGERS = [
    "",
    "p7",
    "3.0",
    "+5",
    " 0005 ",
    "-5",
    "2147483648",
    "9" * 20,
    "1e3",
]


def make_summary_row(cluster_id, n, centroid, sigma):
    centroid = np.broadcast_to(np.asarray(centroid, float), 8)
    return cluster_id, n, list(n * centroid), list(n * (centroid**2 + np.square(sigma)))


def _generate_labelled_vector(rng):
    draw, label = rng.random(), int(rng.integers(10))
    if draw < 0.04:
        return label, INVALID_VECTORS[rng.integers(len(INVALID_VECTORS))]
    if draw < 0.08:
        return -1, list(rng.integers(-2000, 2000, 8).astype(float))
    if draw < 0.10:
        return None, [float(rng.choice([0.0, -0.0]))] * 8
    if draw < 0.18:
        return 10 + label % 6, list(SMALL_CENTRES[label % 6] + rng.integers(-4, 5, 8))
    if draw < 0.51:
        return 3, list(CENTRES[3] + 1)
    vector = CENTRES[label] + rng.normal(0, 5.5, 8).round()
    return (None if rng.random() < 0.05 else label), list(vector)


def _generate_points(rng):
    ids = rng.choice(np.arange(-500, 5000), 700, replace=False)
    sources = [1] * 4 + [2, 3, 4, 5, None]
    rows = [
        (int(i), sources[rng.integers(9)], *_generate_labelled_vector(rng)) for i in ids
    ]
    return rows + [(2**62, 77, 0, list(CENTRES[0])), (-(2**62), 78, 0, None)]


def _generate_unrounded_points(rng):
    def perturb(vector):
        return vector and [x if x is None else x * (1 + math.pi / 1e5) for x in vector]

    return [(*row[:-1], perturb(row[-1])) for row in _generate_points(rng)]


def _generate_lines(rng):
    lines = [
        None,
        "",
        " \t\r",
        "id,label,x0,x1,x2,x3,x4,x5,x6,x7",
        "1;2;3",
        "," * 9,
        "1," * 4000,
    ]
    for _ in range(250):
        label, vector = _generate_labelled_vector(rng)
        lines.append(",".join(map(str, [rng.integers(200), label, *(vector or [])])))
    for position, text in enumerate(EDGE_CASE_NUMBERS + INVALID_NUMBERS):
        fields = [str(position), "1", *"12345678"]
        fields[2 + position % 8] = text
        lines += [",".join(fields), f"{position},1,1,2,3,4,5,6,7,{text}"]
    lines += [f"{text},{text},1,2,3,4,5,6,7,8" for text in EDGE_CASE_INTEGERS]
    lines = [lines[i] for i in rng.permutation(len(lines))]
    lines[100:100] = ["1,1,1,2,3,4,5,6,7,8\n", "1\n2,1,1,2,3,4,5,6,7,8"]
    return [(3 * i + 5, line) for i, line in enumerate(lines)]


def _generate_arrivals(rng):
    rows = []
    for delivery_id in rng.permutation(900).tolist():
        batch_no = int(rng.choice([1, 2, 5, 9]))
        arrived_ts = datetime(2025, 3, batch_no) + timedelta(
            minutes=int(rng.integers(1440))
        )
        delays = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
        delays += [timedelta(days=6), timedelta(hours=-3)]
        event_times = [arrived_ts - delay for delay in delays] + [
            None,
            datetime(1970, 1, 1),
        ]
        event_ts = event_times[rng.integers(len(event_times))]
        point_id = int(rng.integers(900))
        row = delivery_id, batch_no, 10_000 + point_id, 1, event_ts, arrived_ts
        rows.append((*row, *_generate_labelled_vector(rng)))
    invalid_batch_row = (5000, 7, 1, None, None, datetime(2025, 3, 7), None, None)
    return rows + rows[:30] + [invalid_batch_row]


def _generate_embeddings(rng):
    rows = [
        (7 * i, list(rng.normal(i % 4, 0.3, 64)), None if i % 11 == 0 else i % 4)
        for i in range(120)
    ]
    constant = [(1000 + i, [0.1] * 64, 9) for i in range(4)]
    return (
        rows
        + constant
        + [(2000, None, 1), (2001, [0.5] * 63, 1), (2002, [math.nan] * 64, 1)]
    )


def _generate_run_clusters(rng):
    ids = iter(rng.permutation(np.arange(100, 600)).tolist())
    step = np.eye(8)[0]
    rows = [make_summary_row(next(ids), 4, 3000 + 6 * i * step, 2) for i in range(60)]
    rows += [make_summary_row(next(ids), 2 + i % 3, 0, i % 2) for i in range(40)]
    rows += [
        make_summary_row(next(ids), 8, CENTRES[i % 10] + 5 * (i // 10), 1)
        for i in range(50)
    ]
    for _ in range(80):
        size = int(rng.choice([2, 3, 9, 70, 5000]))
        centroid = rng.integers(-40, 40, 8) - 3000
        rows.append(make_summary_row(next(ids), size, centroid, rng.integers(0, 25, 8)))
    rows += [
        make_summary_row(next(ids), 64, -3000, 300),
        make_summary_row(next(ids), 4, 5000, 1),
    ]
    rows += [
        make_summary_row(next(ids), 4, 5002, 0.5),
        (next(ids), 3, [30.0] * 8, [-9e6] * 8),
    ]
    rows += [
        (next(ids), 3, invalid_sums, [1.0] * 8) for invalid_sums in INVALID_VECTORS
    ]
    return rows + [
        (next(ids), 3, [1.0] * 8, None),
        make_summary_row(next(ids), 0, 1, 1),
    ]


def _generate_run_logs(rng, cluster_ids):
    chain = sorted(cluster_ids[:70] + list(range(700, 720)))
    merges = [(b, a, int(rng.integers(1, 12))) for a, b in zip(chain, chain[1:])]
    merges += [(720 + i, cluster_ids[100 + i % 50], 6) for i in range(70)]
    merges += [(cluster_ids[110], cluster_ids[110], 2), (cluster_ids[111], 999, 2)]
    cs_cluster_ids = (
        cluster_ids + list(range(700, 800)) + [None] + [cluster_ids[100]] * 150
    )
    members, retained = [], []
    for point_id in range(800):
        round_no = int(rng.choice([1, 2, 3, 5, 8]))
        tier = rng.choice(["DS", "CS", "RS", "x"])
        cs_cluster_id = cs_cluster_ids[rng.integers(len(cs_cluster_ids))]
        cluster_id = {
            "DS": None if point_id % 50 == 0 else point_id % 10,
            "CS": cs_cluster_id,
        }.get(tier)
        members.append((point_id, str(tier), cluster_id, round_no))
        if tier == "RS":
            nearby_vector = list(rng.integers(-30, 30, 8) - 3000.0)
            vector = (
                nearby_vector if point_id % 3 else _generate_labelled_vector(rng)[1]
            )
            retained.append((point_id, round_no, vector))
            if rng.random() < 0.5:
                members.append((point_id, "CS", cs_cluster_id, round_no + 1))
    retained.append((9999, 1, [0.0] * 8))
    return members + members[:40], merges + merges[:9], retained + retained[:9]


def write_table(folder, name, rows):
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{folder}/{name}.parquet")


def write_tables(folder, **overrides) -> str:
    """Write all test tables. Each keyword argument overrides the rows of the table it names."""
    rng = np.random.default_rng(1)
    run_clusters = _generate_run_clusters(rng)
    members, merges, retained = _generate_run_logs(
        rng, [row[0] for row in run_clusters]
    )
    micro = [make_summary_row(50 + i, 5, SMALL_CENTRES[i % 4], 2) for i in range(5)]
    tables = {
        "points": _generate_points(rng),
        "point_lines": _generate_lines(rng),
        "point_arrivals": _generate_arrivals(rng),
        "embeddings": _generate_embeddings(rng),
        "primary_clusters": [
            make_summary_row(3 * i % 10, 16, CENTRES[i], 5 * (i > 0)) for i in range(10)
        ],
        "micro_clusters": micro
        + [make_summary_row(60, 2, 0, 0), make_summary_row(61, 4, CENTRES[5] + 6, 6)],
        "run_clusters": run_clusters,
        "run_members": members,
        "run_merges": merges,
        "run_retained": retained,
        "unrounded_points": _generate_unrounded_points(rng),
    }
    for name, rows in {**tables, **overrides}.items():
        write_table(folder, name, rows)
    return str(folder)
