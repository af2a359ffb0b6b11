"""Fault tolerance tests that simulate executor loss by repeatedly dropping shuffle output while operators run."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

import corpus_pipeline
from tests.llm.texts import random_text
from wickline.llm.prefix_forest import build_index, search
from wickline.session import materialize_scratch_table


@contextmanager
def losing_shuffle_output(spark):
    """Drop shuffle output in the background, at most once per job to stay below Spark's stage attempt limit."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_job_ids = set()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def inject_shuffle_loss():
        while not stop_event.wait(0.001):
            if (
                job_ids := status_tracker.getActiveJobsIds()
            ) and affected_job_ids.isdisjoint(job_ids):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.update(job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


def neighbours(spark, docs, _):
    coordinates = [F.hash("text", lit(dim)).cast("float") for dim in range(8)]
    vectors_df = docs.select(
        col("doc_id").alias("vec_id"), array(coordinates).alias("embedding")
    )
    return search(
        build_index(vectors_df, shard_rows=40), vectors_df.filter("vec_id % 10 = 0"), 5
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    texts = [
        rng.choice(
            [passage, f"{random_text(rng, 80)} {passage}", random_text(rng, 300)]
        )
        for _ in range(120)
    ]
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    return materialize_scratch_table(
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(
            2
        ),
        "docs",
    )


def test_shuffle_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    df = spark.range(100, numPartitions=1).mapInArrow(count_task_runs, "id long")
    for _ in range(5):
        df = (
            df.selectExpr("id + 1 AS id")
            .groupBy("id")
            .agg(F.max("id").alias("most"))
            .selectExpr("most AS id")
        )
        df = df.repartition(2, "id").mapInArrow(lambda batches: batches, "id long")
    with losing_shuffle_output(spark):
        assert len(df.collect()) == 100
    assert task_runs.value > 1


@pytest.mark.parametrize(
    "step", [*(stage for _, stage in corpus_pipeline.STAGES[1:]), neighbours]
)
def test_results_do_not_change_when_shuffle_output_is_lost(spark, docs, step):
    expected = sorted(step(spark, docs, None).collect())
    with losing_shuffle_output(spark):
        assert sorted(step(spark, docs, None).collect()) == expected
