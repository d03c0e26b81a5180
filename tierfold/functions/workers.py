"""Python worker tuning for jobs with many short tasks."""

import gc
import os

# Set this variable on the executors, as spark.executorEnv.TIERFOLD_FREEZE_IMPORTS=1, to opt in.
FREEZE_ENV_VAR = "TIERFOLD_FREEZE_IMPORTS"

# Well below the number of objects created by importing NumPy, pandas and Arrow.
_FREEZE_COUNT_THRESHOLD = 10_000


def freeze_imports() -> None:
    """If enabled, exclude the worker's imports from garbage collection, once per process.

    PySpark runs a full collection after every task. With these libraries loaded it takes about
    0.1 s, which delays the next step of an iterative job. Workers are shared with the
    application's other UDFs, so this is off by default.
    """
    if (
        os.environ.get(FREEZE_ENV_VAR) == "1"
        and gc.get_freeze_count() < _FREEZE_COUNT_THRESHOLD
    ):
        gc.freeze()
