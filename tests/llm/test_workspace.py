from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from quoteloom.llm.batches import annotate, map_rows
from quoteloom.llm.workspace import Workspace, stored
from tests.support import collect_column


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(RuntimeError), Workspace(spark, "test") as workspace:
        temp_df = workspace.store(spark.range(5))
        persisted_df = stored(temp_df, "test")
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        raise RuntimeError("the step after failed")
    assert temp_files and not any(file.exists() for file in temp_files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in temp_files
    )
    assert persisted_df.count() == 5


def test_task_retry_writes_each_row_exactly_once(spark):
    def fail_first_attempt(rows):
        yield from rows
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    mapped_df = map_rows(
        spark.range(40_000, numPartitions=2), fail_first_attempt, "id long"
    )
    assert sorted(collect_column(stored(mapped_df, "test"))) == list(range(40_000))


def test_annotate_limits_batch_size_for_long_texts_and_replaces_invalid_utf8(spark):
    docs_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat('a', 500000 + id) || string(x'ff') AS text"
    )
    annotated_df = annotate(
        docs_df,
        lambda texts: ((len(texts), text[-1]) for text in texts),
        "batch int, last string",
    )
    assert annotated_df.selectExpr("max(batch) <= 5", "min(last)").first() == (
        True,
        "\ufffd",
    )
