"""Tests for recovery from executor loss: failed tasks and lost cached data."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shopwatch.plans.payments import sql as payments
from shopwatch.plans.payments.jobs import payment_match_job, payment_matches
from shopwatch.sources.feeds import read_stream, read_table
from shopwatch.streaming.microbatches import StreamStep
from tests.support import assert_matches_sql


@pytest.mark.parametrize("read", [read_table, read_stream], ids=["batch", "stream"])
def test_task_retries_do_not_change_results(spark, data_dirs, tmp_path, read):
    @F.udf("bigint")
    def fail_first_attempt(seq):
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise RuntimeError("made-up loss of an executor")
        return seq

    orders, receipts = (
        read(spark, data_dirs["odd"], feed)
        for feed in ("order_events", "receipt_events")
    )
    job = payment_matches(orders.withColumn("seq", fail_first_attempt("seq")), receipts)
    assert_matches_sql(
        job.run(f"{tmp_path}/out", finish=True).read(),
        payments.ONE_TO_ONE,
        data_dirs["odd"],
    )
    assert (tmp_path / "failed").exists()


def test_micro_batch_is_recomputed_after_cache_loss(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(StreamStep, "cache", lambda step, df: df)
    assert_matches_sql(
        payment_match_job(spark, data_dirs["odd"]),
        payments.ONE_TO_ONE,
        data_dirs["odd"],
    )
