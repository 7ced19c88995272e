"""Cases beyond the usual size or shape: few distinct vectors and damaged
commit logs."""

from __future__ import annotations

import pytest

from storeline.operators.clustering import kmeans
from storeline.operators.warehouse import current_version


@pytest.mark.parametrize("seed", [0])
def test_kmeans_with_as_many_clusters_as_vectors_allow(spark, seed):
    df = spark.createDataFrame([(float(i % 6), float(i % 6) ** 2) for i in range(30)], "x double, y double").cache()
    rows, centres = kmeans(df, ["x", "y"], 5, seed=seed)
    assert len(centres) == 5 and rows.select("cluster").distinct().count() == 5
