"""Tests for the pyspark.ml pipeline stages."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

import tierfold
from tests import support
from tests.support import column_to_matrix, rows, parametrize_queries
from tierfold.ml import Standardizer, TieredClustering
from tierfold.queries import fits


@parametrize_queries(fits.train_and_score_arrivals)
def test_arrivals_are_scaled_and_scored_by_saved_model(spark, outcome, data_dir):
    training = column_to_matrix(support.read_valid_rows(data_dir).features)
    arrivals = support.read_first_arrivals(data_dir)
    result = outcome.frame("point_id")
    assert result[["point_id", "delivery_id"]].equals(
        arrivals[["point_id", "delivery_id"]]
    )
    scaled = result[[f"x{dim}" for dim in range(8)]].to_numpy()
    expected = (
        column_to_matrix(arrivals.features) - training.mean(axis=0)
    ) / training.std(axis=0)
    np.testing.assert_allclose(scaled, expected, 1e-9, 1e-12)

    primary = PipelineModel.load(f"{outcome.folder}/model").stages[1].model.primary
    saved = dict(
        zip(primary.ids, map(support.Summary, primary.n, primary.sums, primary.sumsqs))
    )
    assert list(result.cluster_id) == list(support.assign_by_vote(scaled, saved, 2.8))
    assert list(result.cluster_id == -1) == list(result.max_z > 2.8)
    if len(training) >= 10_000:
        assert support.main_group_nmi(arrivals.label, result.cluster_id) >= 0.8
    quarantined = support.read_pandas_table(outcome.folder, "quarantined_points")
    assert len(quarantined) + len(training) == len(
        support.read_pandas_table(data_dir, "points")
    )


def test_reloaded_pipeline_matches_predict_on_ml_vectors(spark, out):
    feature_exprs = (
        "100 * (id % 3) + pmod(hash(id), 7) AS x",
        "pmod(xxhash64(id), 9) AS accepted",
    )
    df = spark.range(600).selectExpr("id", *feature_exprs, "0 AS z")
    clustering = TieredClustering(
        k=3, idCol="id", featuresCol="scaled", predictionCol="group"
    )
    assembler = VectorAssembler(inputCols=["x", "accepted", "z"], outputCol="features")
    Pipeline(stages=[assembler, Standardizer(), clustering]).save(f"{out}/untrained")
    untrained = Pipeline.load(f"{out}/untrained")
    stage = untrained.getStages()[-1]
    fitted = untrained.fit(
        df, {stage.chunkFraction: 0.35, stage.minGroupSize: 2, stage.limit: 1.5}
    )
    fitted.save(f"{out}/trained")
    scored = PipelineModel.load(f"{out}/trained").transform(df)
    assert scored.columns == [*df.columns, "features", "scaled", "group", "max_z"]
    assert rows(scored) == rows(fitted.transform(df))

    points = scored.select(
        scored.id.alias("point_id"), vector_to_array("scaled").alias("features")
    )
    rule = tierfold.Vote(1.5)
    chunking = tierfold.OrderedChunks(0.3, 0.35)
    params = tierfold.FitParams(3, chunking, min_group_size=2, primary_rule=rule)
    expected = tierfold.predict(
        points, tierfold.fit(points, params).model.primary, rule
    )
    assert rows(scored.select("id", "group")) == rows(expected.drop("features"))
    assert rows(scored.select("group").distinct()) == [(-1,), (0,), (1,), (2,)]


def test_invalid_vectors_are_excluded_from_fit_and_scored_as_null(spark):
    # The constant dimension always votes for the lowest id, so it takes two others to outvote it.
    valid = [Vectors.sparse(3, [0, 1], [4 * (i % 2)] * 2) for i in range(20)]
    edge_cases = [
        None,
        Vectors.dense(1),
        Vectors.dense(math.nan, 1, 1),
        Vectors.dense(6, 6, 7),
    ]
    df = spark.createDataFrame(
        [*enumerate(valid + edge_cases)], ["point_id", "features"]
    ).coalesce(1)
    stages = [
        Standardizer(outputCol="features"),
        TieredClustering(k=2, seedFraction=1.0),
    ]
    scored = Pipeline(stages=stages).fit(df.where("point_id < 23")).transform(df)
    *training, unseen = sorted(scored.collect())
    np.testing.assert_allclose(
        [list(row.features) for row in training[:2]], [[-1, -1, 0], [1, 1, 0]]
    )
    assert {row.cluster_id for row in training[:20]} == {0, 1}
    assert [row[1:] for row in training[20:]] == [(None, None, None)] * 3
    assert [*unseen.features, unseen.cluster_id] == pytest.approx([2, 2, 0, -1])


def test_upstream_udf_runs_once_per_row_per_scan(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def featurize(point_id):
        calls.add(1)
        return [float(point_id % 2), float(point_id % 5)]

    points = spark.range(100).select(
        F.col("id").alias("point_id"), featurize("id").alias("made")
    )
    stage = TieredClustering(
        k=2, dims=2, featuresCol="made", seedFraction=0.5, chunkFraction=0.5
    )
    assert len(stage.fit(points).model.primary) == 2 and calls.value == 2 * 100
