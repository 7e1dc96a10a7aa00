"""Broadcast objects cached in each Python worker across tasks."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class CachedBroadcast:
    """Broadcasts an object of bounded size. Each worker keeps one instance, including its caches.

    Uses cloudpickle because a plain broadcast would require the object's class to be installed on
    the executors.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self):
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]
