"""A running per-user profile kept in keyed stream state, and a reader of that state.

The events of a micro-batch are first reduced to one mergeable profile per user (see
:func:`part_rows`).  :class:`ProfileProcessor` then keeps, per user, one value state with
the event count, the last behaviour in arrival order, the first and last event time,
the last three item ids with their arrival position (newest first) and the
events per behaviour.  So Python works once per user, not once per event, and a user with
very many events costs no more than others.  The state is committed with the stream's
checkpoint; :func:`read_profile_state` reads it back as a table with the
state-store data source, so a profile can be looked up without the job.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Arrival times are microseconds; a recent item is [arrival time, seq, item id].
STATE_SCHEMA = ("events LONG, last_at LONG, last_seq LONG, last_behavior STRING, first_ts LONG, last_ts LONG, "
                "recent ARRAY<ARRAY<LONG>>, counts MAP<STRING, LONG>")
PART_SCHEMA = f"user_id LONG, {STATE_SCHEMA}"
PROFILE_SCHEMA = ("user_id LONG, events LONG, last_behavior STRING, recent_items ARRAY<LONG>, "
                  "behavior_counts MAP<STRING, LONG>, first_ts LONG, last_ts LONG")
RECENT_KEEP = 3

# The folder in a profile job's checkpoint that holds the progress and state of its users.
USERS = "users"


def merged(parts: Sequence[tuple]) -> tuple:
    """One profile of all events that ``parts``, profiles of the same user, count."""
    if len(parts) == 1:
        return parts[0]
    events, at, seq, behavior, first, last, recent, counts = zip(*parts, strict=True)
    newest = max(range(len(parts)), key=lambda i: (at[i], seq[i]))
    total: Counter = Counter()
    for c in counts:
        total.update(dict(c))
    return (sum(events), at[newest], seq[newest], behavior[newest], min(first), max(last),
            sorted((r for some in recent for r in some), reverse=True)[:RECENT_KEEP], dict(total))


class ProfileProcessor(StatefulProcessor):
    """Merges a user's new profiles into one value state per user.

    Every state call is a round trip to the state store, so the whole
    profile -- counters, last behaviour, time range, the recent items and
    the counts per behaviour -- is one value read and written once per user
    and micro-batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.profile = handle.getValueState("profile", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        parts = [(*r[1:-1], dict(r[-1])) for r in rows]
        saved = self.profile.get()
        *profile, counts = merged(parts if saved is None else [*parts, tuple(saved)])
        profile = (*profile, dict(sorted(counts.items(), key=lambda c: -c[1])))  # the most frequent first
        self.profile.update(profile)
        events, _, _, behavior, first, last, recent, counts = profile
        yield Row(user_id=key[0], events=events, last_behavior=behavior, recent_items=[r[2] for r in reversed(recent)],
                  behavior_counts=counts, first_ts=first, last_ts=last)

    def close(self) -> None:
        pass


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed-state processors need the RocksDB state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def part_rows(profiles: DataFrame) -> DataFrame:
    """Mergeable profiles (of :func:`eddy.plans.user_streams.profiles_of`) as rows that the state takes."""
    recent = F.transform("recent", lambda r: F.array(F.unix_micros(r["ingest_ts"]), r["seq"], r["item_id"]))
    return profiles.select(
        "user_id", "events", F.unix_micros("last.ingest_ts").alias("last_at"), F.col("last.seq").alias("last_seq"),
        F.col("last.behavior").alias("last_behavior"), "first_ts", "last_ts",
        F.coalesce(recent, F.array()).alias("recent"), F.col("behavior_counts").alias("counts"))


def profile_updates(parts: DataFrame) -> DataFrame:
    """The running profile of each user, one updated row per user and micro-batch of ``parts``."""
    return parts.groupBy("user_id").transformWithState(
        ProfileProcessor(), outputStructType=PROFILE_SCHEMA, outputMode="Update", timeMode="None")


def read_profile_state(spark: SparkSession, checkpoint: str,
                       user_ids: Sequence[int] | None = None) -> DataFrame:
    """The committed profiles in a profile job's checkpoint, optionally for some users."""
    state = spark.read.format("statestore").option("path", f"{checkpoint}/{USERS}").option(
        "stateVarName", "profile").load()
    profile = state.select(
        F.col("key.user_id").alias("user_id"),
        F.col("value.events").alias("events"),
        F.col("value.last_behavior").alias("last_behavior"),
        F.reverse(F.transform("value.recent", lambda r: r[2])).alias("recent_items"),
        F.col("value.counts").alias("behavior_counts"),
        F.col("value.first_ts").alias("first_ts"),
        F.col("value.last_ts").alias("last_ts"),
    )
    if user_ids is not None:
        wanted = spark.createDataFrame([(int(u),) for u in user_ids], "user_id LONG")
        profile = profile.join(F.broadcast(wanted), "user_id", "left_semi")
    return profile
