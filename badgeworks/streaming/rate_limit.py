"""Request rate limiting: refuse a client beyond n accepted requests in a
trailing window and block it for two windows.

A decision depends on the client's earlier decisions (refused requests never
count), so it is a sequential scan per client, not a window count. After a pause
of two windows nothing of a client's past matters any more, so the batch replay
cuts its requests there and scans the pieces side by side in `mapInPandas`: most are
one request long, so a task reads its sorted pieces one after another. The stream keeps the
client's accepted timestamps inside the window and its block end as state in
`applyInPandasWithState`, so micro-batches and restarts give the same
decisions as the replay when requests arrive in time order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from badgeworks.functions import events as E
from badgeworks.functions.ordering import sessionized

OUT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("client_ip", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("allowed", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])

NEVER = -(1 << 62)


def decide(ts_us: np.ndarray, accepted: deque, block_end: int, n: int, window_us: int, block_us: int):
    """Decisions for time-ordered requests given the carried state; returns (allowed, reason, state)."""
    allowed, reason = [], []
    for t in ts_us:
        t = int(t)
        if t < block_end:
            allowed.append(False), reason.append("blocked")
            continue
        while accepted and accepted[0] < t - window_us:
            accepted.popleft()
        if len(accepted) >= n:
            allowed.append(False), reason.append("rate")
            block_end = t + block_us
            continue
        accepted.append(t)
        allowed.append(True), reason.append(None)
    return allowed, reason, accepted, block_end


def _prepare(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "client_ip", "timestamp", E.micros("timestamp").alias("_ts_us"))


def rate_limit_flags(requests: DataFrame, n: int = 100, window_s: int = 60) -> DataFrame:
    """Batch replay of the limiter: one decision per request."""
    wu, bu = window_s * 1_000_000, 2 * window_s * 1_000_000

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece, accepted, block = None, deque(), NEVER
        for pdf in batches:
            allowed, reason = [], []
            keys = pdf[["_client", "run"]]
            starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
            names = keys.iloc[starts].itertuples(index=False, name=None)
            times = pdf["_ts_us"].to_numpy()
            for now, start, end in zip(names, starts, [*starts[1:], len(pdf)]):
                if now != piece:  # a piece may go on in the next batch
                    piece, accepted, block = now, deque(), NEVER
                some, why, accepted, block = decide(times[start:end], accepted, block, n, wu, bu)
                allowed += some
                reason += why
            yield pdf[["request_id", "client_ip", "timestamp"]].assign(allowed=allowed, reason=pd.Series(reason, index=pdf.index, dtype=object))

    # Requests without an address count as those of one client.
    client = F.coalesce(F.concat(F.lit("ip "), F.col("client_ip")), F.lit("none"))
    pieces = sessionized(_prepare(requests).withColumn("_client", client), "_client", bu, order=("timestamp", "request_id"))
    return pieces.repartition("_client", "run").sortWithinPartitions("_client", "run", "_ts_us", "request_id").mapInPandas(scan, OUT_SCHEMA)


def rate_limit_stream(requests: DataFrame, n: int = 100, window_s: int = 60) -> DataFrame:
    """Streaming limiter with per-client state (accepted timestamps in the window, block end)."""
    wu, bu = window_s * 1_000_000, 2 * window_s * 1_000_000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["_ts_us", "request_id"], kind="mergesort")
        acc = deque(state.get[0]) if state.exists else deque()
        block = state.get[1] if state.exists else NEVER
        allowed, reason, acc, block = decide(pdf["_ts_us"].to_numpy(), acc, block, n, wu, bu)
        yield pd.DataFrame({"request_id": pdf["request_id"].values, "client_ip": pdf["client_ip"].values,
                            "timestamp": pdf["timestamp"].values, "allowed": allowed, "reason": reason})
        last = int(pdf["_ts_us"].max())
        state.update((list(acc), int(block)))
        state.setTimeoutTimestamp(max(last // 1000, int(block) // 1000) + 3 * window_s * 1000)

    s = _prepare(requests).withColumn("_ts", F.col("timestamp").cast("timestamp")).withWatermark("_ts", "10 minutes")
    return s.groupBy("client_ip").applyInPandasWithState(step, OUT_SCHEMA, "accepted array<long>, block_end long",
                                                          "append", GroupStateTimeout.EventTimeTimeout)
