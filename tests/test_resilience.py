"""Test recovery from lost shuffle output, as happens when an executor fails."""

import threading
from contextlib import contextmanager

from pyspark.sql.functions import expr
from starloom.sources.tables import read_table
from starloom.trips.jobs import trips_etl


def lose_shuffle_output(spark):
    """Unregister all shuffle map outputs on Spark's only executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_shuffle_output(spark, every_seconds=1.0, times=20):
    stop_event = threading.Event()

    def inject_shuffle_loss():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                lose_shuffle_output(spark)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_lost_shuffle_output_triggers_recomputation(spark):
    timestamp_df = (
        spark.range(1)
        .select(expr("reflect('java.lang.System', 'nanoTime')"))
        .repartition(2)
    )
    initial_rows = timestamp_df.collect()
    assert timestamp_df.collect() == initial_rows
    lose_shuffle_output(spark)
    assert timestamp_df.collect() != initial_rows
