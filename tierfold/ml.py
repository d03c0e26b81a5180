"""``pyspark.ml`` stages for scaling and chunked clustering, to chain and save as one pipeline.

Every stage accepts a column of dense or sparse ML vectors, or of numeric arrays. Invalid vectors
are excluded from fitting and produce null output, so ``transform`` never drops a row.
"""

from __future__ import annotations

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfold.functions.scoring import Vote
from tierfold.functions.vectors import is_valid_vector
from tierfold.model import OUTLIER, Model
from tierfold.operators.assign import nearest
from tierfold.operators.chunks import OrderedChunks
from tierfold.operators.validation import (
    infer_vector_length,
    compute_feature_scales,
    valid_points,
)
from tierfold.plans.fit import fit
from tierfold.plans.params import FitParams
from tierfold.sources.files import scratch_scope
from tierfold.sources.models import load_model, save_model


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _is_ml_vector(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.select(col_name).schema[0].dataType, VectorUDT)


def _as_array(df: DataFrame, col_name: str) -> Column:
    if _is_ml_vector(df, col_name):
        return F.when(F.isnotnull(col_name), vector_to_array(F.col(col_name)))
    return F.col(col_name).cast("array<double>")


class _BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    dims = _param(
        "dims",
        "the length of a valid vector; 0 for the commonest",
        TypeConverters.toInt,
    )

    def _configure(self, defaults: dict, overrides: dict) -> None:
        self._setDefault(dims=0, **defaults)._set(**overrides)

    def _dims_of(self, points: DataFrame) -> int:
        return self.getOrDefault("dims") or infer_vector_length(points)


class _StandardizerParams(_BaseStage, HasInputCol, HasOutputCol):
    def __init__(self, **kwargs):
        super().__init__()
        self._configure({"inputCol": "features", "outputCol": "scaled"}, kwargs)


class Standardizer(_StandardizerParams, ml.Estimator):
    """Estimates each dimension's mean and population standard deviation.

    Params are passed as keyword arguments.
    """

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        points = dataset.select(
            _as_array(dataset, self.getInputCol()).alias("features")
        )
        dims = self._dims_of(points)
        stats = sorted(compute_feature_scales(valid_points(points, dims)).collect())
        _, means, stddevs = zip(*stats or [(0, 0.0, 0.0)] * dims)
        model = self._copyValues(StandardizerModel())
        return model._set(dims=dims, means=means, deviations=stddevs)


class StandardizerModel(_StandardizerParams, ml.Model):
    """Adds the standardised ML vector or array, matching the input. Constant dimensions map to 0."""

    means = _param(
        "means", "the training mean of every dimension", TypeConverters.toListFloat
    )
    deviations = _param(
        "deviations", "and its population deviation", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        stats = map(self.getOrDefault, ("means", "deviations"))
        z_scores = [
            (F.col(output_col)[dim] - mean) / stddev if stddev else F.lit(0.0)
            for dim, (mean, stddev) in enumerate(zip(*stats))
        ]
        scaled = F.array(*z_scores)
        scaled = (
            array_to_vector(scaled)
            if _is_ml_vector(dataset, self.getInputCol())
            else scaled
        )
        df = dataset.withColumn(output_col, _as_array(dataset, self.getInputCol()))
        return df.withColumn(
            output_col, F.when(is_valid_vector(output_col, len(z_scores)), scaled)
        )


class _ClusteringParams(_BaseStage, HasFeaturesCol, HasPredictionCol):
    k = _param("k", "the number of primary clusters", TypeConverters.toInt)
    idCol = _param(
        "idCol", "a unique integer that orders the points", TypeConverters.toString
    )
    scoreCol = _param(
        "scoreCol", "the largest z against the winner", TypeConverters.toString
    )
    limit = _param(
        "limit", "the largest z that a primary cluster accepts", TypeConverters.toFloat
    )
    seedFraction = _param(
        "seedFraction", "the points' share in the seed", TypeConverters.toFloat
    )
    chunkFraction = _param(
        "chunkFraction", "their share in a later chunk", TypeConverters.toFloat
    )
    minGroupSize = _param(
        "minGroupSize", "smaller seed groups are set aside", TypeConverters.toInt
    )

    def __init__(self, **kwargs):
        super().__init__()
        fit_defaults = FitParams()
        defaults = {
            "k": fit_defaults.k,
            "idCol": "point_id",
            "predictionCol": "cluster_id",
            "scoreCol": "max_z",
            "limit": fit_defaults.primary_rule.limit,
            "seedFraction": fit_defaults.chunking.seed_fraction,
            "chunkFraction": fit_defaults.chunking.chunk_fraction,
            "minGroupSize": fit_defaults.min_group_size,
        }
        self._configure(defaults, kwargs)


class TieredClustering(_ClusteringParams, ml.Estimator):
    """Wraps the chunked fit in :func:`tierfold.fit`. Params are passed as keyword arguments."""

    def _fit(self, dataset: DataFrame) -> TieredClusteringModel:
        get_param = self.getOrDefault
        # The generator blocks predicate pushdown, which would re-evaluate the upstream stages.
        points = dataset.select(
            F.col(get_param("idCol")).cast("long").alias("point_id"),
            F.explode(F.array(_as_array(dataset, self.getFeaturesCol()))).alias(
                "features"
            ),
        )
        params = FitParams(
            get_param("k"),
            OrderedChunks(get_param("seedFraction"), get_param("chunkFraction")),
            min_group_size=get_param("minGroupSize"),
            primary_rule=Vote(get_param("limit")),
        )
        fitted = self._copyValues(TieredClusteringModel())._set(
            dims=self._dims_of(points)
        )
        with scratch_scope(dataset.sparkSession):
            fitted.model = fit(points, params, fitted.getOrDefault("dims")).model
        return fitted


class TieredClusteringModel(_ClusteringParams, ml.Model):
    """Adds each point's primary cluster id (-1 for outliers) and score, without a shuffle.

    The three tiers in ``model`` are saved as tables that :func:`tierfold.load_model` can read.
    """

    model: Model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dims = self.model.dims
        vector = _as_array(dataset, self.getFeaturesCol())
        packed_df = dataset.select(F.struct("*").alias("row"), vector.alias("given"))
        is_valid = is_valid_vector("given", dims)
        imputed = F.when(is_valid, F.col("given")).otherwise(
            F.array_repeat(F.lit(0.0), dims)
        )
        rule = Vote(self.getOrDefault("limit"))
        matched_df = nearest(
            packed_df.withColumn("features", imputed), self.model.primary, rule
        )
        outputs = {
            self.getPredictionCol(): F.expr(f"if(accepted, cluster_id, {OUTLIER})"),
            self.getOrDefault("scoreCol"): F.col("max_z"),
        }
        input_cols = (
            F.col("row")[name].alias(name) for name in dataset.drop(*outputs).columns
        )
        output_cols = (
            F.when(is_valid, column).alias(name) for name, column in outputs.items()
        )
        return matched_df.select(*input_cols, *output_cols)

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> TieredClusteringModel:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, path, stage.getOrDefault("dims"))
        return stage
