"""Serialize rounds to JSON values so an interrupted fit can resume exactly where it stopped."""

from __future__ import annotations

import numpy as np

from tierfold.model import Clusters, Model, PointBatch
from tierfold.plans.params import FitParams
from tierfold.plans.rounds import Round, SeedRouter


def _attrs_to_lists(obj, *names: str) -> dict[str, list]:
    return {name: getattr(obj, name).tolist() for name in names}


def serialize_model(model: Model) -> dict:
    return {
        "primary": _attrs_to_lists(model.primary, "ids", "n", "sums", "sumsqs"),
        "micro": _attrs_to_lists(model.micro, "ids", "n", "sums", "sumsqs"),
        "retained": _attrs_to_lists(model.retained, "ids", "vectors"),
    }


def deserialize_model(payload: dict, dims: int) -> Model:
    return Model(
        Clusters.of(**payload["primary"], dims=dims),
        Clusters.of(**payload["micro"], dims=dims),
        PointBatch.of(**payload["retained"], dims=dims),
    )


def serialize_round(result: Round) -> dict:
    payload = {
        **serialize_model(result.model),
        "moves": list(result.moves.items()),
        **_attrs_to_lists(result, "pool_centres", "pool_ids"),
    }
    if isinstance(result.gate, SeedRouter):
        payload.update(
            _attrs_to_lists(result.gate, "group_centres", "sparse", "primary_centres")
        )
    return payload


def deserialize_round(
    payload: dict, previous: Round | None, params: FitParams, dims: int
) -> Round:
    def read_centres(key: str) -> np.ndarray:
        return np.array(payload[key], float).reshape(-1, dims)

    model = deserialize_model(payload, dims)
    if previous is None:
        sparse_mask = np.array(payload["sparse"], bool)
        router = SeedRouter(
            read_centres("group_centres"), sparse_mask, read_centres("primary_centres")
        )
    else:
        router = params.router(previous.model)
    pool_ids = np.array(payload["pool_ids"], np.int64)
    return Round(
        model, router, read_centres("pool_centres"), pool_ids, dict(payload["moves"])
    )
