"""Streams run with availableNow over several files equal the batch results."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from badgeworks.streaming import  rate_limit
from tests.events_fixture import raw_rows
from badgeworks.tables import RAW_EVENT_SCHEMA


def _write_files(spark, rows, parts: int) -> str:
    d = tempfile.mkdtemp(prefix="feed-")
    rows = sorted(rows, key=lambda r: r[-1])  # arrival (ingested_at) order
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(d, f"part{i}"))
    return d


@pytest.fixture(scope="module")
def feed(spark):
    rows = raw_rows(500, seed=3)
    return rows, _write_files(spark, rows, 4)


def _event_stream(spark, ev, parts: int, shuffle: bool = False):
    """The canonical events as time-ordered files (optionally each file shuffled), streamed one file per batch."""
    d = tempfile.mkdtemp(prefix="events-")
    rows = sorted(ev.collect(), key=lambda r: (r["timestamp"], r["event_id"]))
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        if shuffle:
            chunk = chunk[::-1]
        spark.createDataFrame(chunk, ev.schema).coalesce(1).write.parquet(os.path.join(d, f"part{i}"))
    return spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 1).parquet(d + "/*")


def _replay(reqs, n, window):
    """Brute-force limiter: the rules applied request by request."""
    out, state = {}, {}
    for rid, ip, ts in sorted(reqs, key=lambda r: (r[1], r[2], r[0])):
        acc, block = state.get(ip, ([], None))
        t = ts.timestamp()
        if block is not None and t < block:
            out[rid] = (False, "blocked")
        elif sum(1 for a in acc if t - window <= a <= t) >= n:
            out[rid] = (False, "rate")
            block = t + 2 * window
        else:
            acc = acc + [t]
            out[rid] = (True, None)
        state[ip] = (acc, block)
    return out


def test_rate_limit_batch_and_stream(spark):
    import datetime as dt
    import random
    rnd = random.Random(1)
    t0 = dt.datetime(2024, 4, 1)
    reqs = []
    for i in range(900):
        ip = "10.20.0.1" if i % 3 else rnd.choice(["10.0.0.2", "10.0.0.3"])
        reqs.append((i, ip, t0 + dt.timedelta(milliseconds=300 * i + rnd.randint(0, 200))))
    df = spark.createDataFrame(reqs, "request_id bigint, client_ip string, timestamp timestamp_ntz")
    want = _replay(reqs, 20, 10)
    got = {r["request_id"]: (r["allowed"], r["reason"]) for r in rate_limit.rate_limit_flags(df, 20, 10).collect()}
    assert got == want
    d = tempfile.mkdtemp(prefix="req-")
    for k in range(3):
        spark.createDataFrame(reqs[k * 300:(k + 1) * 300], df.schema).coalesce(1).write.parquet(f"{d}/p{k}")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(d + "/*")
    q = rate_limit.rate_limit_stream(stream, 20, 10).writeStream.format("memory").queryName("rl_test") \
        .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-")).outputMode("append") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    sgot = {r["request_id"]: (r["allowed"], r["reason"]) for r in spark.table("rl_test").collect()}
    assert sgot == want


def test_rate_limit_cuts_a_client_at_pauses_and_survives_a_restart(spark):
    rnd, at, reqs = random.Random(4), dt.datetime(2024, 4, 1), []
    for i in range(1200):
        # Bursts with pauses a little under, at and over twice the window of 10 s.
        at += dt.timedelta(seconds=rnd.choice([19.999, 20, 20.001, 35]) if i % 60 == 59 else rnd.choice([0, 0.1, 0.3]))
        reqs.append((i, "10.20.0.1" if i % 7 else None, at))
    df = spark.createDataFrame(reqs, "request_id bigint, client_ip string, timestamp timestamp_ntz")
    want = _replay([(i, ip or "", ts) for i, ip, ts in reqs], 20, 10)
    assert {r["request_id"]: (r["allowed"], r["reason"]) for r in rate_limit.rate_limit_flags(df, 20, 10).collect()} == want
    feed, out, ckpt = tempfile.mkdtemp(prefix="req-"), os.path.join(tempfile.mkdtemp(prefix="out-"), "flags"), tempfile.mkdtemp(prefix="ckpt-")
    for k in range(3):  # a new query from the same checkpoint for each file
        spark.createDataFrame(reqs[k * 400:(k + 1) * 400], df.schema).coalesce(1).write.parquet(f"{feed}/p{k}")
        stream = spark.readStream.schema(df.schema).parquet(feed + "/*")
        rate_limit.rate_limit_stream(stream, 20, 10).writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
            .trigger(availableNow=True).start().awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == len(reqs) and {r["request_id"]: (r["allowed"], r["reason"]) for r in rows} == want


def test_rate_limit_scans_many_short_pieces_in_one_task(spark):
    rnd, t0 = random.Random(9), dt.datetime(2024, 4, 1)
    reqs = [(i, f"10.0.0.{rnd.randint(1, 9)}" if i % 3 else "10.20.0.1", t0 + dt.timedelta(seconds=rnd.randint(0, 4000))) for i in range(3000)]
    df = spark.createDataFrame(reqs, "request_id bigint, client_ip string, timestamp timestamp_ntz")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # pieces go on from batch to batch
    try:
        flags = rate_limit.rate_limit_flags(df, 3, 10)
        got = {r["request_id"]: (r["allowed"], r["reason"]) for r in flags.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _replay(sorted(reqs, key=lambda r: (r[2], r[0])), 3, 10)
    # One call of Python for each piece would take minutes over a log of many quiet clients.
    assert "FlatMapGroups" not in flags._jdf.queryExecution().toString()
