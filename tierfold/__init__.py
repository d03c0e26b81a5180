"""Incremental clustering and outlier detection for large tables and streams of vectors."""

import sys

from pyspark import cloudpickle

from tierfold.functions.scoring import Mahalanobis, Vote
from tierfold.model import Clusters, Model
from tierfold.operators.assign import nearest, predict
from tierfold.operators.chunks import OrderedChunks, RandomChunks, SortedChunks
from tierfold.operators.kmeans import FixedStepKMeans, KMeans
from tierfold.operators.links import TightUnion, WithinDistance, WithinSigmas
from tierfold.operators.validation import valid_points
from tierfold.plans.discovery import Discovery, discover
from tierfold.plans.fit import ChunkedFit, FitResult, fit
from tierfold.plans.params import FitParams
from tierfold.sources.models import load_model, save_model

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ChunkedFit",
    "Clusters",
    "Discovery",
    "FitParams",
    "FitResult",
    "FixedStepKMeans",
    "KMeans",
    "Mahalanobis",
    "Model",
    "OrderedChunks",
    "RandomChunks",
    "SortedChunks",
    "TightUnion",
    "Vote",
    "WithinDistance",
    "WithinSigmas",
    "discover",
    "fit",
    "load_model",
    "nearest",
    "predict",
    "save_model",
    "valid_points",
]
