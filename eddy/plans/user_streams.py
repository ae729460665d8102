"""What streams tell about users: running profiles, and clicks with the user's data of that time.

Both keep what they need between micro-batches in folders, so a stopped job goes on where
it was, and both give the same rows however the input is split or delayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.joins import as_of
from eddy.plans.topics import profile_versions
from eddy.session import fresh_dir, use_utc
from eddy.sources.messages import VALID, decode_clicks, decode_people
from eddy.streaming import history, jobs

HOUR, DAY = 3600, 86_400
RECENT = 3
PROFILE = ["events", "last", "recent", "behavior_counts", "first_ts", "last_ts"]
BATCH = "_batch"


# --- running profiles -----------------------------------------------------------------

def profiles_of(events: DataFrame) -> DataFrame:
    """Mergeable profiles of the users in ``events``.

    Every step combines rows before its shuffle, so a user with very many events costs a
    task no more than others.
    """
    at = F.struct("ingest_ts", "seq")
    per_behavior = events.groupBy("user_id", "behavior").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("ingest_ts", "seq", "behavior")).alias("last"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    counted = F.filter(F.collect_list(F.struct("behavior", "n")), lambda c: c["behavior"].isNotNull())
    basics = per_behavior.groupBy("user_id").agg(
        F.sum("n").alias("events"), F.max("last").alias("last"), F.map_from_entries(counted).alias("behavior_counts"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    newest = Window.partitionBy("user_id").orderBy(at.desc())
    recent = events.where("item_id IS NOT NULL").withColumn("place", F.row_number().over(newest)).where(
        F.col("place") <= RECENT).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ingest_ts", "seq", "item_id")), asc=False).alias("recent"))
    return basics.join(recent, "user_id", "left").select("user_id", *PROFILE)


def merged_profiles(new: DataFrame, old: DataFrame) -> DataFrame:
    """The profiles of the users in ``new``, with what ``old`` has on them."""
    o = {c: F.col(f"o.{c}") for c in PROFILE}
    n = {c: F.col(f"n.{c}") for c in PROFILE}
    recent = F.concat(*(F.coalesce(side["recent"], F.array()) for side in (n, o)))
    counts = F.map_zip_with(n["behavior_counts"], F.coalesce(o["behavior_counts"], F.create_map().cast("map<string,bigint>")),
                            lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return new.alias("n").join(old.alias("o"), "user_id", "left").select(
        "user_id", (n["events"] + F.coalesce(o["events"], F.lit(0))).alias("events"),
        F.greatest(n["last"], o["last"]).alias("last"), F.slice(F.sort_array(recent, asc=False), 1, RECENT).alias("recent"),
        counts.alias("behavior_counts"), F.least(n["first_ts"], o["first_ts"]).alias("first_ts"),
        F.greatest(n["last_ts"], o["last_ts"]).alias("last_ts"))


def user_activity_profile_stream(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's running profile, carried from one micro-batch to the next.

    A micro-batch first drops events that an earlier one had, then merges the profiles of its
    own events with the stored ones of the same users.
    """
    use_utc(spark)
    work = fresh_dir(spark, "user_activity_profile_stream")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    profiles = {"store": f"{store}/profiles", "key": "user_id", "rank": [], "values": PROFILE}

    def each(batch: DataFrame, batch_id: int) -> None:
        events = history.unseen(batch.where("user_id IS NOT NULL"), batch_id, f"{store}/events", "seq",
                                F.unix_seconds("ingest_ts"), HOUR)
        new = profiles_of(events)
        if batch_id and jobs._is_dir(spark, profiles["store"]):
            new = merged_profiles(new, jobs.read_store(spark, **profiles, before=batch_id))
        else:
            new = new.withColumn("recent", F.coalesce("recent", F.array()))
        jobs.upsert_batch(new.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id, **profiles | {"rank": [BATCH]})

    history.run(jobs.stream_table(spark, root, "behavior_log", max_files_per_trigger), each, checkpoint)
    return jobs.read_store(spark, **profiles).select(
        "user_id", "events", F.col("last.behavior").alias("last_behavior"),
        F.reverse(F.transform("recent", lambda r: r["item_id"])).alias("recent_items"), "behavior_counts", "first_ts", "last_ts")


# --- clicks with profiles -------------------------------------------------------------

CLICK = ["msg_id", "user_id", "product_id", "click_count", "ts"]
TAKEN = ["profile_msg_id", "user_name", "age"]


def with_profiles(clicks: DataFrame, people: DataFrame) -> DataFrame:
    """Give each click the version of its user that was in force at its event time."""
    versions = profile_versions(people).withColumnRenamed("msg_id", "profile_msg_id")
    return as_of(clicks, versions.drop("valid_to"), key="user_id", fact_time=F.timestamp_seconds("ts"), version_time="valid_from",
                 prefer=[F.col("profile_msg_id")], take=TAKEN).select(*CLICK, *TAKEN)


def click_user_profiles(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every click with the name and age that its user had at that moment, while both keep arriving.

    A click is joined when it comes, and again when its user's messages from before the click come
    after it.  The latest result of a click counts.
    """
    use_utc(spark)
    work = fresh_dir(spark, "click_user_profiles")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    joined = {"store": f"{store}/joined", "key": "msg_id", "rank": [], "values": [*CLICK[1:], *TAKEN]}
    second = F.unix_seconds("arrival_ts")

    def each(batch: DataFrame, batch_id: int) -> None:
        clicks = decode_clicks(batch).where(F.col(VALID)).select(*CLICK)
        people = decode_people(batch).where(F.col(VALID)).select("arrival_ts", "msg_id", "user_id", "user_name", "age")
        history.keep(clicks, batch_id, f"{store}/clicks", F.col("ts"), DAY)
        history.keep(people, batch_id, f"{store}/people", second, DAY)
        # From here on, the rows just kept are read, so that no message is decoded again.
        clicks, people = (history.kept(spark, f"{store}/{name}", rows.schema, history.later_slices(spark, f"{store}/{name}"), batch_id + 1,
                                       since=batch_id) for name, rows in (("clicks", clicks), ("people", people)))
        changed = people.groupBy("user_id").agg(F.min(second).alias("since"))
        first = changed.agg(F.min("since")).first()[0]
        if first is not None:
            days = history.later_slices(spark, f"{store}/clicks", first // DAY)
            before = history.kept(spark, f"{store}/clicks", clicks.schema, days, batch_id)
            clicks = clicks.unionByName(before.join(changed, "user_id").where("ts >= since").select(*CLICK))
        known = history.kept(spark, f"{store}/people", people.schema, history.later_slices(spark, f"{store}/people"), batch_id + 1)
        known = known.join(clicks.select("user_id").distinct(), "user_id", "left_semi")
        found = with_profiles(clicks, known).withColumn(BATCH, F.lit(batch_id).cast("long"))
        jobs.upsert_batch(found, batch_id, **joined | {"rank": [BATCH]})

    history.run(jobs.stream_table(spark, root, "topic_messages", max_files_per_trigger), each, checkpoint)
    return jobs.read_store(spark, **joined)
