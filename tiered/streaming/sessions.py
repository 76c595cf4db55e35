"""Viewer sessions that a stream emits once, when nothing that arrives later can change them.

Open sessions are kept as state with a timer: the watermark follows arrival
times, and a session is over once the watermark has passed its end by more than
the gap.  Plays that start in one session of another's reach join them, in
whatever order they arrive.  Of a viewer the state holds at most one session
for each gap that fits into the delay, however many plays they have.  Viewers
are dealt to ``VIEWER_GROUPS`` groups that share a state, as most viewers have few
plays and a state of their own would cost more time than their plays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tiered.functions.measures import valid_minutes
from tiered.streaming.common import file_stream, run_available_now

CLOSED_SESSIONS = "user_id long, session_start timestamp, session_end timestamp, plays long, minutes double"
OPEN_SESSIONS = "viewers array<long>, starts array<long>, ends array<long>, plays array<long>, minutes array<double>"

GAP_MINUTES = 30
LATEST_DAYS = 12

VIEWER_GROUPS = 256

Session = tuple[int, int, int, float]


def join_by_viewer(sessions: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Sessions ``viewers, starts, ends, plays, minutes`` where a viewer's no more than ``gap`` apart are one, by viewer and start."""
    if not len(sessions):
        return sessions
    sessions = sessions.sort_values(["viewers", "starts"], kind="stable")
    viewers, starts = sessions["viewers"].to_numpy(), sessions["starts"].to_numpy()
    other = np.append(True, viewers[1:] != viewers[:-1])
    # The latest end of a viewer's sessions so far: a running maximum over ranks that grow from viewer to viewer.
    ends, ranks = np.unique(sessions["ends"].to_numpy(), return_inverse=True)
    latest = ends[np.maximum.accumulate(np.cumsum(other) * len(ends) + ranks) % len(ends)]
    first = np.flatnonzero(other | np.append(True, starts[1:] - latest[:-1] > gap))
    return pd.DataFrame({
        "viewers": viewers[first],
        "starts": starts[first],
        "ends": latest[np.append(first[1:], len(starts)) - 1],
        "plays": np.add.reduceat(sessions["plays"].to_numpy(), first),
        "minutes": np.add.reduceat(sessions["minutes"].to_numpy(), first),
    })


def join_sessions(sessions: Iterable[Session], gap: int) -> list[Session]:
    """One viewer's sessions ``(start, end, plays, minutes)`` where those no more than ``gap`` apart are one, by start."""
    own = pd.DataFrame(sessions, columns=["starts", "ends", "plays", "minutes"]).assign(viewers=0)
    return list(join_by_viewer(own, gap)[["starts", "ends", "plays", "minutes"]].itertuples(index=False, name=None))


def closed_sessions(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    latest_days: int = LATEST_DAYS,
    max_files_per_trigger: int | None = None,
):
    """Append each viewer's closed sessions to ``target`` as the playback events in ``landing`` arrive.

    Copies of an event count once.  Left out are events without a viewer and
    those that arrive more than ``latest_days`` after their start.  The watermark
    is the latest arrival less ``latest_days``; a session is emitted when the
    watermark is later than its end plus ``gap_minutes``, and is then forgotten.
    Sessions still open when the stream stops wait in ``checkpoint`` for the next run.
    """
    gap = gap_minutes * 60_000_000
    delay = F.expr(f"interval {latest_days} days")
    events = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    # All rows move the watermark.  The filter is one expression over the arrival time, as Spark would run others before it.
    counted = F.when(F.col("user_id").isNotNull(), F.col("started_at") >= F.col("ingested_at") - delay).otherwise(False)
    events = events.withWatermark("ingested_at", f"{latest_days} days").filter(counted).dropDuplicates(["watch_id", "ingested_at"])
    group = F.pmod(F.xxhash64("user_id"), F.lit(VIEWER_GROUPS)).alias("viewer_group")
    plays = events.select(group, "user_id", "ingested_at", F.unix_micros("started_at").alias("at"), valid_minutes().alias("minutes"))

    columns = ["viewers", "starts", "ends", "plays", "minutes"]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = state.get if state.exists else ([], [], [], [], [])
        types = ["int64", "int64", "int64", "int64", "float64"]
        sessions = pd.DataFrame({name: np.array(values, dtype) for name, values, dtype in zip(columns, kept, types)})
        for batch in batches:
            at = batch["at"].to_numpy()
            new = {"viewers": batch["user_id"].to_numpy(), "starts": at, "ends": at, "plays": np.ones(len(at), "int64"), "minutes": batch["minutes"].fillna(0.0).to_numpy()}
            sessions = join_by_viewer(pd.DataFrame({name: np.append(sessions[name].to_numpy(), new[name]) for name in columns}), gap)
        watermark = state.getCurrentWatermarkMs() * 1000
        over = (sessions["ends"] + gap < watermark).to_numpy(dtype=bool)
        closed, left = sessions[over], sessions[~over]
        if len(left):
            state.update(tuple(left[name].tolist() for name in columns))
            # A timer has milliseconds, and rings once the watermark is later.
            state.setTimeoutTimestamp(max(int(left["ends"].min()) + gap, watermark + 1000) // 1000)
        elif state.exists:
            state.remove()
        if len(closed):
            at = [pd.to_datetime(closed[name].to_numpy(), unit="us", utc=True) for name in ("starts", "ends")]
            found = {"user_id": closed["viewers"].to_numpy(), "session_start": at[0], "session_end": at[1]}
            yield pd.DataFrame({**found, "plays": closed["plays"].to_numpy(), "minutes": closed["minutes"].to_numpy()})

    sessions = plays.groupBy("viewer_group").applyInPandasWithState(
        update, CLOSED_SESSIONS, OPEN_SESSIONS, "append", GroupStateTimeout.EventTimeTimeout
    )
    return run_available_now(sessions.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)


def read_closed_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions emitted so far."""
    return spark.read.schema(CLOSED_SESSIONS).parquet(target)
