"""Test that operators that write files or train models return the same rows when each of those tasks is retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from playledger.concurrency import run_concurrently
from playledger.llm.queries import (
    archived_pages,
    document_languages,
    packed_tokens,
    read_table,
)
from playledger.llm.vector_dedup import link_vectors
from playledger.session import build_session


def links_to_scaled_copies(spark, data_dir):
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return link_vectors(
        vectors.union(
            vectors.selectExpr("-1 - vec_id", "transform(embedding, x -> 3 * x)")
        )
    )


def results(spark, data_dir):
    jobs = {
        job.__name__: job
        for job in (
            archived_pages,
            packed_tokens,
            links_to_scaled_copies,
            document_languages,
        )
    }
    return run_concurrently(
        spark,
        lambda name: sorted(map(tuple, jobs[name](spark, data_dir).collect())),
        jobs,
    )


def results_despite_losses(data_dir, lost_dir):
    spark_conf = {
        "spark.python.daemon.module": "tests.llm.losing_daemon",
        "spark.executorEnv.LOST_TASKS_DIR": lost_dir,
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Use four cores and allow two attempts per task.
    with build_session("local[4,2]", spark_conf) as spark:
        return results(spark, data_dir)


def test_task_retries_do_not_change_results(spark, data_root, tmp_path):
    # A running session's retry limit cannot be changed, so inject the failures in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(
            results_despite_losses, f"{data_root}/sf0.001", str(tmp_path)
        )
        expected = results(spark, f"{data_root}/sf0.001")
        assert all(expected.values()) and retry_future.result() == expected
    assert len(list(tmp_path.iterdir())) >= 15
