"""Send a model to the tasks once per executor."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame


def sent(df: DataFrame, value: Any) -> Callable[[], Any]:
    """A function that returns ``value`` inside the tasks of ``df``.

    The classes travel along, so executors need no installed copy of this package.
    """
    packed = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)
