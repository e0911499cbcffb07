"""Scoring parallelism must scale with the candidate count, even if the session has few shuffle partitions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.models import recommendations
from orderloom.schema import PERSON_ID
from tests.support import rows
from tests.task_sizes import labelled, measure

HISTORY_SIZE = 10_000


def recommend_twice(spark: SparkSession, _: Path) -> list[list[tuple]]:
    history = spark.range(HISTORY_SIZE).selectExpr(
        f"id DIV 10 AS {PERSON_ID}", "id % 50 AS product_id"
    )
    baseline = sorted(rows(recommendations.recommend(history)))
    recommendations._VOTES_PER_TASK = 4 * HISTORY_SIZE
    with labelled(spark, "divided"):
        return [baseline, sorted(rows(recommendations.recommend(history)))]


def test_partitioned_scoring_bounds_task_size_and_preserves_recommendations(tmp_path):
    measured = measure(recommend_twice, tmp_path, {"spark.sql.shuffle.partitions": "1"})
    baseline, partitioned = measured.result
    assert baseline == partitioned and len(baseline) == HISTORY_SIZE
    assert 0 < measured.largest_task["divided"] < 4 * HISTORY_SIZE
