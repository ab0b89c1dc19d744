import pyarrow as pa
import pytest

from leadflow.llm.common import ROWS_IN, map_batches
from leadflow.llm.quality import NeighbourModel, score_quality

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def batch_rows(spark):
    """Sets the session's batch size for one test."""
    before = spark.conf.get(BATCH_ROWS)
    yield lambda rows: spark.conf.set(BATCH_ROWS, rows)
    spark.conf.set(BATCH_ROWS, before)


def sizes(spark):
    def count(batch):
        return pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    return [r.n for r in map_batches(spark.range(0, 5000, 1, 1), count, "n long").collect()]


@pytest.mark.parametrize("setting, most", [(10_000, ROWS_IN), (0, ROWS_IN), (100, 100)])
def test_functions_get_all_rows_in_small_batches(spark, batch_rows, setting, most):
    batch_rows(setting)
    found = sizes(spark)
    assert sum(found) == 5000
    assert max(found) == most


def test_quality_scores_are_made_in_small_batches(spark, batch_rows, no_docs):
    batch_rows(10_000)
    score_quality(no_docs, NeighbourModel(None, None, None, []))
    assert int(spark.conf.get(BATCH_ROWS)) == ROWS_IN
