"""Jobs return the same results after repeated loss of the executor's shuffle files and cached blocks."""

import random
import threading
from contextlib import contextmanager

import pytest

from shelfrank.operators import als
from shelfrank.queries import popularity
from shelfrank.sources.inputs import read_input
from tests.comparison import assert_same_rows

NUM_EXECUTOR_LOSSES = 12


@contextmanager
def losing_the_executor(spark):
    """Drop the single executor's shuffle outputs and cached RDDs at random intervals while the context is active."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    rng = random.Random(0)

    def inject_executor_losses():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(rng.uniform(0.2, 1.0)):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_executor_losses)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def fitted_products(spark, data_dir):
    return als.fit_explicit(
        read_input(spark, data_dir, "ratings"), als.AlsSettings(iterations=2)
    ).products


@pytest.mark.parametrize(
    "job", [popularity.ratings_with_counts, popularity.best_rated, fitted_products]
)
def test_job_recovers_from_executor_loss(strained, odd_dir, job):
    with losing_the_executor(strained):
        recovered_result = job(strained, odd_dir).toArrow()
    assert_same_rows(job(strained, odd_dir), recovered_result)
