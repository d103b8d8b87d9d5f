"""The silver stream gives batch results whatever the micro-batches, restarts and replays, and may start with nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, TRANSACTIONS
from payrisk.operators import silver
from payrisk.operators.integrity import split_outcomes
from payrisk.operators.monitoring import rule_trend
from payrisk.plans.events import log_batch_rule_counts, log_daily_rule_counts
from payrisk.sources.feeds import feed_schema
from payrisk.streaming import silver as silver_stream
from payrisk.streaming.silver import read_first_arrivals, read_silver, start_silver_stream
from tests.conftest import feed
from tests.test_rules import TXN_OK

T = dt.datetime(2026, 6, 1)


def _rows():
    rows = []
    for i in range(30):
        key = f"TXN-20260601-{i % 12:05d}"
        amount = "abc" if i % 7 == 3 else f"{i + 1}.00"
        rows.append({**TXN_OK, "transaction_id": key if i % 11 else None, "amount": amount,
                     "landed_at": T + dt.timedelta(hours=i // 3), "file_row": i + 1})
    rows.append(dict(rows[5]))
    return rows


def run_stream(spark, scratch, rows, on_batch=None):
    """Let ``rows`` land as one more file, and run the stream until it has caught up."""
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(feed_schema(TRANSACTIONS)).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    start_silver_stream(stream, TRANSACTIONS, f"{scratch}/out", f"{scratch}/checkpoint", on_batch=on_batch).awaitTermination()


def same(a, b):
    a, b = (df.drop("_ingestion_timestamp", "gold_processing_timestamp") for df in (a, b))
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_any_batch_split_equals_batch_silver(spark, scratch):
    df = feed(spark, TRANSACTIONS, _rows())
    log = f"{scratch}/events"
    for lo, hi in [(0, 4), (4, 5), (5, 11)]:
        run_stream(spark, scratch, df.where((F.hour("landed_at") >= lo) & (F.hour("landed_at") < hi)),
                   log_batch_rule_counts(TRANSACTIONS, log))
    assert same(read_silver(spark, f"{scratch}/out", TRANSACTIONS), silver.silver_transactions(df))
    log_daily_rule_counts({TRANSACTIONS: df}, f"{scratch}/daily")
    assert same(rule_trend(spark.read.parquet(log)), rule_trend(spark.read.parquet(f"{scratch}/daily")))


@pytest.mark.parametrize("fails_after", ["the batch has been written", "its rule counts have been logged"])
def test_a_batch_that_failed_late_is_run_again_without_repeats(spark, scratch, fails_after):
    df = feed(spark, TRANSACTIONS, _rows())
    log = log_batch_rule_counts(TRANSACTIONS, f"{scratch}/events")

    def fail(firsts, batch_id):
        if "logged" in fails_after:
            log(firsts, batch_id)
        raise RuntimeError("made up for the test")

    run_stream(spark, scratch, df.where(F.hour("landed_at") < 4), log)
    with pytest.raises(Exception, match="made up for the test"):
        run_stream(spark, scratch, df.where(F.hour("landed_at") == 4), fail)
    run_stream(spark, scratch, df.where(F.hour("landed_at") > 4), log)
    assert same(read_silver(spark, f"{scratch}/out", TRANSACTIONS), silver.silver_transactions(df))
    log_daily_rule_counts({TRANSACTIONS: df}, f"{scratch}/daily")
    assert same(rule_trend(spark.read.parquet(f"{scratch}/events")), rule_trend(spark.read.parquet(f"{scratch}/daily")))


def test_split_outcomes_with_copies(spark, scratch):
    base = {**TXN_OK, "landed_at": T}
    rows = [dict(base, file_row=1) for _ in range(5)]                                # five copies of one record
    rows += [dict(base, file_row=2, amount="7.00", landed_at=T + dt.timedelta(hours=1))]   # a later repeat
    rows += [dict(base, file_row=3, transaction_id="TXN-20260601-00009", amount="abc")]    # rejected
    df = feed(spark, TRANSACTIONS, rows)
    run_stream(spark, scratch, df)
    out = split_outcomes(df, read_first_arrivals(spark, f"{scratch}/out", TRANSACTIONS), TRANSACTIONS)
    got = sorted((r.file_row, r.outcome) for r in out.collect())
    assert got == [(1, "accepted")] + [(1, "dropped_repeat")] * 4 + [(2, "dropped_repeat"), (3, "rejected")]


def test_silver_is_empty_while_no_row_is_valid(spark, scratch):
    assert read_silver(spark, f"{scratch}/out", TRANSACTIONS).count() == 0
    run_stream(spark, scratch, feed(spark, TRANSACTIONS, []))
    run_stream(spark, scratch, feed(spark, TRANSACTIONS, [{**TXN_OK, "amount": "abc"}]))
    assert read_silver(spark, f"{scratch}/out", TRANSACTIONS).count() == 0
    run_stream(spark, scratch, feed(spark, TRANSACTIONS, [{**TXN_OK, "transaction_id": "TXN-20260601-00077"}]))
    assert read_silver(spark, f"{scratch}/out", TRANSACTIONS).count() == 1


def test_the_state_of_a_stream_does_not_count_its_keys(spark, scratch):
    run_stream(spark, scratch, feed(spark, TRANSACTIONS, _rows()))
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
    assert read_first_arrivals(spark, f"{scratch}/out", TRANSACTIONS).count() == 13


def test_a_large_batch_is_spread_over_more_of_the_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver_stream, "ROWS_PER_PARTITION", 5)
    usual, df = spark.conf.get("spark.sql.shuffle.partitions"), feed(spark, TRANSACTIONS, _rows())
    parts = []
    for name in ("first", "second"):  # the second run goes on with the state of the first
        df.where((F.hour("landed_at") < 5) == (name == "first")).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(feed_schema(TRANSACTIONS)).parquet(f"{scratch}/landing")
        start_silver_stream(stream, TRANSACTIONS, f"{scratch}/out", f"{scratch}/checkpoint",
                            largest_batch=31 if name == "first" else 500).awaitTermination()
        parts.append(len([p for p in os.listdir(f"{scratch}/checkpoint/state/0") if p.isdigit()]))
    assert parts == [7, 7] and spark.conf.get("spark.sql.shuffle.partitions") == usual == "4"
    assert same(read_silver(spark, f"{scratch}/out", TRANSACTIONS), silver.silver_transactions(df))
