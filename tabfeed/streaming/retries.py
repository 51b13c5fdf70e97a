"""Removal of producer retries from a message stream.

A producer that gets no answer sends its message again, which lands the payload twice within a
moment. Equal payloads that come later are genuine and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def without_retries(messages: DataFrame, seconds: int = 60, late_days: int = 3, buckets: int = 16) -> DataFrame:
    """Messages that don't repeat one at a lower offset of their partition within ``seconds``.

    ``messages`` is a stream of envelopes. A message is a retry if its partition holds an equal payload
    at a lower offset and a time at most ``seconds`` away, itself a retry or not. Null payloads are
    never retries. Returns ``partition``, ``offset``, ``timestamp`` and ``value``.

    Kept as state, 32 bytes each: payload digest, offset and time of messages that a retry may still
    follow, given that messages come up to ``late_days`` late. Each partition's state is dealt into
    ``buckets`` by payload, so that a busy partition spreads over tasks. Messages later than that still
    land, as do their retries.
    """
    window, late = seconds * 1_000_000, late_days * 86_400_000_000
    entry = np.dtype([("first", "<i8"), ("second", "<i8"), ("offset", "<i8"), ("time", "<i8")])

    def repeats(entries: np.ndarray) -> np.ndarray:
        """Whether each entry, sorted by payload and offset, repeats an earlier one in time."""
        from bisect import bisect_left, insort

        found = np.zeros(len(entries), bool)
        same = (entries["first"][1:] == entries["first"][:-1]) & (entries["second"][1:] == entries["second"][:-1])
        times: list[int] = []
        for at in np.flatnonzero(same) + 1:
            if at < 2 or not same[at - 2]:
                times = [int(entries["time"][at - 1])]
            time = int(entries["time"][at])
            near = bisect_left(times, time - window)
            found[at] = near < len(times) and times[near] <= time + window
            insort(times, time)
        return found

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        known = np.frombuffer(state.get[0], entry) if state.exists else np.zeros(0, entry)
        filled = np.flatnonzero(rows["filled"])
        own = np.zeros(len(filled), entry)
        for name in entry.names:
            own[name] = rows[name].to_numpy()[filled]
        entries = np.concatenate([known, own])
        order = np.lexsort([entries["offset"], entries["second"], entries["first"]])
        repeated = np.empty(len(entries), bool)
        repeated[order] = repeats(entries[order])
        if len(entries):
            still = entries["time"] >= entries["time"].max() - late - window
            state.update((entries[still].tobytes(),))
        stays = np.ones(len(rows), bool)
        stays[filled] = ~repeated[len(known):]
        yield rows.loc[stays, ["partition", "offset", "time", "value"]]

    digests = [F.xxhash64("value").alias("first"), F.xxhash64(F.lit("second"), "value").alias("second")]
    rows = messages.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"), "value",
                           F.col("value").isNotNull().alias("filled"), *digests).withColumn(
        "bucket", F.pmod("first", F.lit(buckets)))
    kept = rows.groupBy("topic", "partition", "bucket").applyInPandasWithState(
        keep, "partition int, offset long, time long, value binary", "entries binary", "append",
        GroupStateTimeout.NoTimeout)
    return kept.select("partition", "offset", F.timestamp_micros("time").alias("timestamp"), "value")
