"""Helpers for exercising large-table code paths with small test data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from funnelwright.operators import skew

_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable auto-broadcast joins and partition coalescing, and salt hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        for name, value in _SETTINGS.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in _SETTINGS:
                spark.conf.unset(name)
