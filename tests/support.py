"""Comparison helpers and brute-force NumPy reference implementations."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import SCHEMAS
from tierfold.model import Clusters
from tierfold.sources import tables


class QueryOutcome(NamedTuple):
    table: pa.Table
    folder: str

    def frame(self, *order):
        return self.table.to_pandas().sort_values(list(order), ignore_index=True)

    def rows(self):
        return sorted((tuple(row.values()) for row in self.table.to_pylist()), key=repr)


def parametrize_queries(*queries, on=("awkward_dir", "medium_dir")):
    """Parametrize a test's ``outcome`` fixture over every query and dataset combination."""
    query_mark = pytest.mark.parametrize("query", queries)
    dataset_mark = pytest.mark.parametrize("data_dir", on, indirect=True)
    return lambda test: dataset_mark(query_mark(test))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in exact_columns
        if not pa.types.is_list(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in exact_columns:
            assert actual[name].equals(expected[name]), name
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-11, err_msg=name
            )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def frame(df, *order):
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def read_pandas_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def make_points_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, "int64")
    features = pa.array(
        [[float(x) for x in vector] for vector in vectors], pa.list_(pa.float64())
    )
    return spark.createDataFrame(pa.table({"point_id": ids, "features": features}))


def make_arrivals_df(spark, records):
    """Build one-dimensional arrivals from (delivery ID, batch, point ID, time, value) tuples."""
    schema = pa.schema(SCHEMAS["point_arrivals"])
    arrived_at = datetime(2030, 1, 1)
    arrival_rows = [
        (*ids, None, measured_at, arrived_at, None, [value])
        for *ids, measured_at, value in records
    ]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in arrival_rows], schema
    )
    return spark.createDataFrame(table, tables.SCHEMAS["point_arrivals"]).coalesce(1)


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read from the source."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_clusters(centroids, sigmas=1.0, n=4):
    centroids = np.array(centroids, float)
    num_clusters, dims = centroids.shape
    sumsqs = n * (centroids**2 + np.square(sigmas))
    return Clusters.of(
        range(num_clusters), [n] * num_clusters, n * centroids, sumsqs, dims
    )


def make_summaries_df(spark, groups):
    """Build one summary per list of one-dimensional points, with cluster IDs starting at 0."""
    summary_rows = [
        (cluster_id, len(xs), [float(sum(xs))], [float(sum(x * x for x in xs))])
        for cluster_id, xs in enumerate(groups)
    ]
    return spark.createDataFrame(summary_rows, tables.SUMMARY_SCHEMA)


def _is_valid(vector, dims):
    return (
        vector is not None and len(vector) == dims and bool(np.isfinite(vector).all())
    )


def read_valid_rows(
    data_dir, table_name="points", vector_col="features", order="point_id", dims=8
):
    table = read_pandas_table(data_dir, table_name)
    valid_rows = table[table[vector_col].map(lambda values: _is_valid(values, dims))]
    return valid_rows.sort_values(order, ignore_index=True)


def read_first_arrivals(data_dir):
    arrivals = read_valid_rows(
        data_dir, "point_arrivals", order=["batch_no", "delivery_id"]
    )
    return arrivals.drop_duplicates("point_id").sort_values(
        "point_id", ignore_index=True
    )


def column_to_matrix(column):
    return np.array(column.tolist(), float)


class Summary(NamedTuple):
    n: int
    sums: np.ndarray
    sumsqs: np.ndarray

    @classmethod
    def of(cls, vectors):
        return cls(
            len(vectors), np.sum(vectors, axis=0), np.square(vectors).sum(axis=0)
        )

    def plus(self, other):
        return Summary(
            self.n + other.n, self.sums + other.sums, self.sumsqs + other.sumsqs
        )

    @property
    def centroid(self):
        return self.sums / self.n

    @property
    def sigma(self):
        variance = self.sumsqs / self.n - self.centroid**2
        return np.sqrt(np.where(variance > 0, variance, 1e-8))


def read_saved_summaries(data_dir, table_name, dims=8):
    return {
        row.cluster_id: Summary(row.n, row.sums, row.sumsqs)
        for row in read_pandas_table(data_dir, table_name).itertuples()
        if row.n > 0 and _is_valid(row.sums, dims) and _is_valid(row.sumsqs, dims)
    }


def compute_summaries(vectors, cluster_ids):
    cluster_ids = np.asarray(cluster_ids)
    return {
        int(i): Summary.of(vectors[cluster_ids == i]) for i in np.unique(cluster_ids)
    }


def assert_same_summaries(actual, expected):
    assert {i: s.n for i, s in actual.items()} == {i: s.n for i, s in expected.items()}
    for cluster_id, summary in expected.items():
        np.testing.assert_allclose(actual[cluster_id][1:], summary[1:], 1e-10, 1e-10)


def assign_by_vote(vectors, summaries, max_z_score):
    """Return each vector's cluster ID by per-dimension vote, or -1 if beyond ``max_z_score``."""
    cluster_ids = sorted(summaries)
    if not cluster_ids:
        return np.full(len(vectors), -1)
    centroids = np.array([summaries[i].centroid for i in cluster_ids])
    sigmas = np.array([summaries[i].sigma for i in cluster_ids])
    labels = []
    for vector in vectors:
        z_scores = np.abs(vector - centroids) / sigmas
        votes = Counter(z_scores.argmin(axis=0).tolist())
        winner = min(votes, key=lambda index: (-votes[index], index))
        labels.append(
            cluster_ids[winner] if z_scores[winner].max() <= max_z_score else -1
        )
    return np.array(labels, np.int64)


def add_accepted_points(summaries, vectors, labels):
    return {i: s.plus(Summary.of(vectors[labels == i])) for i, s in summaries.items()}


def within_sigmas(a, b):
    abs_diff = np.abs(a.centroid - b.centroid)
    return (abs_diff <= 3 * a.sigma).all() or (abs_diff <= 3 * b.sigma).all()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in component_by_node.items()}


def merge_once(summaries, should_merge=within_sigmas):
    """Run one merge pass and return the merged summaries and the old-to-new ID mapping."""
    items = sorted(summaries.items())
    edges = [
        (a, b)
        for i, (a, x) in enumerate(items)
        for b, y in items[:i]
        if should_merge(x, y)
    ]
    id_mapping = components(summaries, edges)
    merged = {}
    for old_id, summary in items:
        new_id = id_mapping[old_id]
        merged[new_id] = merged[new_id].plus(summary) if new_id in merged else summary
    return merged, id_mapping


def pairwise_squared_distances(vectors, centres):
    return np.stack(
        [np.square(vectors - centre).sum(axis=1) for centre in centres], axis=1
    )


def assert_kmeans(vectors, labels, k, settled):
    """Assert that ``labels`` form a valid k-means clustering.

    There must be ``k`` non-empty clusters if possible, duplicates must share a cluster, and at
    least a ``settled`` fraction of the points must be assigned to their nearest centroid.
    """
    cluster_ids, indices = np.unique(np.asarray(labels), return_inverse=True)
    assert len(cluster_ids) == min(k, len(np.unique(vectors + 0.0, axis=0)))
    assert_duplicates_agree(vectors, indices)
    sq_distances = pairwise_squared_distances(
        vectors, [vectors[indices == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    assert (
        np.mean(
            sq_distances[np.arange(len(sq_distances)), indices]
            <= sq_distances.min(axis=1) + 1e-9
        )
        >= settled
    )


def assert_duplicates_agree(vectors, assignments, group_key=0):
    table = pd.DataFrame(vectors + 0.0).assign(
        within=group_key, outcome=np.asarray(assignments)
    )
    assert len(table.drop_duplicates()) == len(
        table.drop(columns="outcome").drop_duplicates()
    )


def nmi(labels_a, labels_b):
    def entropy(values):
        counts = Counter(values)
        return -sum(
            c / counts.total() * math.log(c / counts.total()) for c in counts.values()
        )

    entropy_sum = entropy(labels_a) + entropy(labels_b)
    return (
        2 * (entropy_sum - entropy(zip(labels_a, labels_b))) / entropy_sum
        if entropy_sum
        else 1.0
    )


def main_group_nmi(labels, cluster_ids):
    in_main_group = np.asarray(labels.between(0, 9))
    return nmi(labels[in_main_group], np.asarray(cluster_ids)[in_main_group])


def count_jobs(spark, action):
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
