import os
import sys
from pathlib import Path

import pytest

from leadflow.sources.tables import read_table

sys.path.insert(0, str(Path(__file__).parents[2]))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_long_chains_of_links(spark):
    from leadflow.llm.components import connected_components

    edges = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges).groupBy("component").count().collect() == [(0, 3001)]
