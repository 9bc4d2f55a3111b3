"""Measure the shuffle write volume of Spark operations."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def traffic(spark):
    """Yield a metrics object whose `shuffled` is set on exit to the shuffle bytes written in the block."""
    metrics = SimpleNamespace()
    bytes_before = _get_total_shuffle_bytes(spark)
    yield metrics
    metrics.shuffled = _get_total_shuffle_bytes(spark) - bytes_before


def _get_total_shuffle_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
