import numpy as np
import pytest

from tests import support
from tests.support import (
    assert_same_table,
    make_clusters,
    rows,
    run_sql,
    parametrize_queries,
    make_summaries_df,
)
from tierfold import TightUnion, WithinDistance, WithinSigmas
from tierfold.model import Clusters
from tierfold.operators.components import connected_components
from tierfold.operators.merge import direct_group_ids, find_groups, find_linked_pairs
from tierfold.operators.run_logs import resolve_live_ids
from tierfold.queries import (
    assignment,
    assignment_sql,
    merging,
    merging_sql,
    runs,
    runs_sql,
)
from tierfold.sources.tables import SCHEMAS


def collect_linked_pairs(spark, clusters, link=WithinSigmas()):
    summaries = spark.createDataFrame(clusters.to_arrow())
    return sorted(
        pair[:2] for pair in find_linked_pairs(summaries, clusters.dims, link).collect()
    )


def test_link_requires_same_cluster_to_cover_every_dimension(spark):
    centroids = [[0, 0], [3, 3]]
    assert collect_linked_pairs(
        spark, make_clusters(centroids, [[1, 1], [0.5, 0.5]])
    ) == [(0, 1)]
    assert (
        collect_linked_pairs(spark, make_clusters(centroids, [[1, 0.5], [0.5, 1]]))
        == []
    )


def test_merges_transitively_linked_clusters(spark):
    summaries = make_summaries_df(spark, [[-1, 1], [2, 4], [5, 7], [19, 21]])
    assert rows(find_linked_pairs(summaries, 1)) == [
        (0, 1, True, True),
        (1, 2, True, True),
    ]
    groups = find_groups(summaries, 1)
    assert rows(groups.merge(summaries, 1)) == [
        (0, 3, 6, [18], [96]),
        (3, 1, 2, [40], [802]),
    ]
    assert rows(groups.retirements()) == [(1, 0), (2, 0)]


def test_tight_union_links_below_sigma_threshold_but_not_above(spark):
    near, far = (make_summaries_df(spark, [[-1, 1], [x, x + 2]]) for x in (37, 39))
    assert rows(find_linked_pairs(near, 1, TightUnion())) == [
        (0, 1, 4, pytest.approx(19.026298))
    ]
    assert (
        rows(find_linked_pairs(far, 1, TightUnion()))
        == rows(find_linked_pairs(near, 1))
        == []
    )


def test_tight_union_links_large_cluster_to_distant_small_cluster(spark):
    summaries = make_summaries_df(spark, [[900, 902], [-1, 1] * 2500])
    assert [row[:2] for row in rows(find_linked_pairs(summaries, 1, TightUnion()))] == [
        (0, 1)
    ]


def test_linking_handles_summary_overflow(spark):
    clusters = make_clusters([[0], [1], [500]]) + Clusters.of(
        [3], [2], [1e300], [1e300], dims=1
    )
    assert collect_linked_pairs(spark, clusters) == [(0, 1)]
    assert collect_linked_pairs(spark, clusters, TightUnion()) == [
        (0, 1),
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_few_large_clusters_do_not_add_search_boxes_for_small_clusters(spark):
    small_clusters = make_clusters([[1000.0 * i] for i in range(50)], n=2)
    # Three low-variance clusters of different sizes, and one whose variance is too high to link.
    n = np.array([100, 1000, 10000, 1000])
    variances = np.array([1, 1, 1, 900])
    clusters = small_clusters + Clusters.of(
        range(50, 54), n, 0 * n, n * variances, dims=1
    )
    boxes = TightUnion().grid(spark.createDataFrame(clusters.to_arrow()), 1).boxes
    assert boxes.where("a_id < 50").select("a_id", "band").distinct().count() == 50
    adjacency = np.triu(TightUnion().linked(clusters[:, None], clusters, 1), 1)
    assert collect_linked_pairs(spark, clusters, TightUnion()) == [
        *map(tuple, np.argwhere(adjacency).tolist())
    ]


def test_tight_union_join_condition_has_one_exact_predicate_and_no_centres(
    spark, capsys
):
    find_linked_pairs(
        make_summaries_df(spark, [[-1, 1], [2, 4]]), 1, TightUnion()
    ).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    (condition,) = (line for line in plan_lines if line.startswith("Join condition"))
    assert condition.count("transform(") == 1 and "centre" not in condition


@pytest.mark.parametrize(
    ("max_sigma", "expected"), [(0, []), (20, [(0, 1), (0, 2), (1, 2)])]
)
def test_identical_clusters_pair_once_and_null_ids_are_ignored(
    spark, max_sigma, expected
):
    records = [(cluster_id, 2, [2.0], [2.0]) for cluster_id in (0, 1, 2, None)]
    summaries = spark.createDataFrame(records, SCHEMAS["run_clusters"])
    assert (
        rows(find_linked_pairs(summaries, 1, TightUnion(max_sigma)).select("a", "b"))
        == expected
    )


@pytest.mark.parametrize("link", [WithinSigmas(), WithinDistance(), TightUnion(60)])
@pytest.mark.parametrize("dims", [2, 40])
def test_grid_join_matches_all_pairs_comparison(spark, link, dims):
    rng, size = np.random.default_rng(dims), 200
    n = rng.choice([1, 2, 9, 400], size)[:, None]
    centroids = rng.normal(0, 300, (size, 1)) + rng.normal(0, 1, (size, dims))
    sigmas = rng.lognormal(0, 2, (size, 1)) * rng.uniform(0.5, 2, (size, dims))
    sumsqs = n * (centroids**2 + sigmas**2)
    clusters = Clusters.of(range(size), n[:, 0], n * centroids, sumsqs, dims)
    adjacency = link.linked(clusters[:, None], clusters, dims)
    expected = [tuple(pair) for pair in np.argwhere(np.triu(adjacency, 1)).tolist()]
    assert len(expected) > 50
    assert collect_linked_pairs(spark, clusters, link) == expected
    groups = support.components(range(size), expected)
    assert list(direct_group_ids(clusters, link)) == list(groups.values())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (merging.merge_candidates, merging_sql.MERGE_CANDIDATES),
        (merging.pooled_merge_candidates, merging_sql.POOLED_MERGE_CANDIDATES),
        (merging.merge_groups, merging_sql.MERGE_GROUPS),
        (
            assignment.match_retained_to_clusters,
            assignment_sql.MATCH_RETAINED_TO_CLUSTERS,
        ),
        (runs.final_labels, runs_sql.FINAL_LABELS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_salted_queries_match_reference_sql(
    spark, awkward_dir, as_if_large, query, sql
):
    as_if_large()
    assert_same_table(query(spark, awkward_dir).toArrow(), run_sql(sql, awkward_dir))


def test_dense_regions_are_connected_by_few_edges(spark):
    rng, size = np.random.default_rng(0), 3000
    blob = rng.uniform(0, 1, (size, 2))
    centroids = np.vstack([blob, blob + [5, 0], np.full((size, 2), 70.0), [[900, 900]]])
    summaries = spark.createDataFrame(make_clusters(centroids).to_arrow())
    link = WithinSigmas()
    edges = link.grid(summaries, 2).connecting_edges(link.claims("a", "b", 2)).collect()
    assert len(edges) < 2 * len(centroids)
    groups = support.components(range(len(centroids)), edges)
    assert list(groups.values()) == [i // size * size for i in range(len(centroids))]


def test_connected_components_on_chain_star_and_random_graphs(spark, any_size):
    rng = np.random.default_rng(0)
    edges = [(i, i + 1) for i in range(300)] + [(1200, i) for i in range(1000, 1200)]
    edges += [tuple(pair) for pair in rng.integers(-300, -1, (130, 2)).tolist()]
    edges = [(a, b) for a, b in edges if a != b]
    components, max_nodes = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = support.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, components.collect())) == sorted(expected.items())
    assert len(expected) <= max_nodes


@parametrize_queries(merging.merge_until_stable)
def test_merge_until_stable_matches_brute_force(outcome, data_dir):
    output_dir = outcome.folder
    summaries = support.read_saved_summaries(data_dir, "run_clusters")
    final_ids, last_merge_pass, pass_no = {i: i for i in summaries}, {}, 0
    while True:
        merged, new_ids = support.merge_once(summaries)
        if len(merged) == len(summaries):
            break
        pass_no, summaries = pass_no + 1, merged
        last_merge_pass.update(
            {new_id: pass_no for old_id, new_id in new_ids.items() if old_id != new_id}
        )
        final_ids = {i: new_ids[current_id] for i, current_id in final_ids.items()}
    expected = [
        (i, final_id, summaries[final_id].n, last_merge_pass.get(final_id, 0))
        for i, final_id in final_ids.items()
    ]
    assert outcome.rows() == sorted(expected, key=repr)
    support.assert_same_summaries(
        support.read_saved_summaries(output_dir, "merged_clusters"), summaries
    )


@parametrize_queries(merging.merge_summaries, on=["awkward_dir"])
def test_merge_summaries_accounts_for_every_input_row(outcome, data_dir):
    output_dir = outcome.folder
    tables = [
        support.read_pandas_table(output_dir, name)
        for name in ("merged_clusters", "retired_ids", "quarantine")
    ]
    ids = sorted(i for table in tables for i in table.cluster_id)
    assert ids == sorted(support.read_pandas_table(data_dir, "run_clusters").cluster_id)


def test_resolves_long_merge_chain(spark):
    merges = spark.createDataFrame(
        [(i + 1, i, 1) for i in range(1500)], SCHEMAS["run_merges"]
    )
    assert sorted(map(tuple, resolve_live_ids(merges).collect())) == [
        (i, 0, i) for i in range(1, 1501)
    ]
