"""Streams about users give the same rows however their input is split or delayed."""

import csv
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from eddy.plans import topics, traffic, user_streams
from eddy.sources.tables import read_table


def in_turns(spark, root, name, folder, turn, turns):
    """Write a table in files that come one after the other."""
    rows = read_table(spark, root, name).withColumn("_turn", turn)
    for t in range(turns):
        rows.where(F.col("_turn") == t).drop("_turn").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield


@pytest.mark.parametrize("merged", [32, 2])
def test_profiles_do_not_depend_on_batches(spark, sf001, tmp_path, monkeypatch, merged):
    monkeypatch.setattr("eddy.streaming.jobs.MERGED", merged)
    # Newer events come first, and copies of some come with later files.
    turn = F.when(F.rand(7) < 0.3, 2).otherwise(F.when(F.col("seq") % 3 == 0, 1).otherwise(0))
    for _ in in_turns(spark, sf001, "behavior_log", tmp_path, turn, 3):
        got = user_streams.user_activity_profile_stream(spark, str(tmp_path), store=f"{tmp_path}/store", checkpoint=f"{tmp_path}/progress")
    assert_same(got, sf001, traffic.USER_ACTIVITY_PROFILE_SQL)


@pytest.mark.parametrize("turn", ["0", "if(topic = 'people', 1, 0)", "msg_id % 3", "if(topic = 'people', msg_id % 2, 2 - msg_id % 3)"])
def test_clicks_get_the_profile_of_their_time(spark, sf001, tmp_path, turn):
    for _ in in_turns(spark, sf001, "topic_messages", tmp_path, F.expr(turn), 3):
        got = user_streams.click_user_profiles(spark, str(tmp_path), store=f"{tmp_path}/store", checkpoint=f"{tmp_path}/progress")
    versions = defaultdict(list)
    for msg_id, at, payload in duck(sf001, "SELECT msg_id, epoch_us(arrival_ts), payload FROM topic_messages WHERE topic = 'people' ORDER BY arrival_ts, msg_id")[1]:
        fields = next(csv.reader(io.StringIO(payload)))
        if len(fields) == 3 and (not fields[2] or fields[2].lstrip("+-").isdigit()):
            user, name, age = fields[0], fields[1], int(fields[2]) if fields[2] else None
            if not versions[user] or versions[user][-1][2:] != (name, age):
                versions[user].append((at, msg_id, name, age))
    _, clicks = duck(sf001, topics.CLICK_EVENTS_SQL)
    want = {c + ([v[1:] for v in versions[c[1]] if v[0] <= c[4] * 1_000_000] or [(None,) * 3])[-1] for c in clicks}
    assert {tuple(r) for r in got.collect()} == want and len(want) == len(clicks) == got.count()
    assert any(w[5] for w in want)


def test_clicks_are_joined_from_the_store_without_decoding_again(spark, sf001, tmp_path, monkeypatch):
    read, join = [], user_streams.with_profiles
    monkeypatch.setattr(user_streams, "with_profiles", lambda *sides: read.extend(f for s in sides for f in s.inputFiles()) or join(*sides))
    user_streams.click_user_profiles(spark, sf001, store=f"{tmp_path}/store", checkpoint=f"{tmp_path}/progress")
    assert read and all(f"{tmp_path}/store" in f for f in read)
