"""Inputs at the edge of what the decoders take, keys of user aggregates, and files that come late."""

import shutil

from pyspark.sql import functions as F
from eddy.functions.text import int32_or_null, strip_one_cr
from eddy.operators.udf import Aggregate, fold_groups
from eddy.session import use_utc
from eddy.sources.messages import VALID, decode_clicks
from eddy.sources.tables import SCHEMAS
from tables import rows_of, ts


def test_filters_on_decoded_clicks_do_not_parse_the_payload_again(spark):
    use_utc(spark)
    # Made-up payloads; the last three are deliberately invalid.
    good = '{"user_id":"u","product_id":null,"click_count":"3","ts":7200}'
    payloads = [good, good, '{"user_id":"u","ts":7200,"click_count":1.5}', '{"user_id":1,"ts":7200}', '{"user_id":"u"', None]
    rows = [(i, "user_clicks", 0, i, ts(i), None, p) for i, p in enumerate(payloads)] + [(9, None, 0, 9, ts(9), None, good)]
    decoded = decode_clicks(spark.createDataFrame(rows, SCHEMAS["topic_messages"]))
    valid, rejected = decoded.where(F.col(VALID)), decoded.where(~F.col(VALID))
    assert rows_of(valid, "msg_id", "user_id", "click_count", "hr") == [(0, "u", 3, "02"), (1, "u", 3, "02"), (2, "u", None, "02")]
    assert rows_of(rejected, "msg_id") == [(3,), (4,), (5,)]
    for part in (decoded, valid, rejected):
        # Once inside an object and once inside an array.
        assert part._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2


def test_integers_end_where_the_text_ends(spark):
    texts = ["5", "-7", "+2147483647", "5\n", "5\r", " 5", "5 ", "2147483648", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", int32_or_null(F.col("t")).alias("n"))
    assert {r["t"]: r["n"] for r in rows.collect()} == dict.fromkeys(texts) | {"5": 5, "-7": -7, "+2147483647": 2147483647}
    assert spark.range(1).select(strip_one_cr(F.lit("w,1\r\r"))).first()[0] == "w,1\r"


def test_aggregates_keep_null_and_neighbouring_keys_apart(spark):
    class Rows(Aggregate):
        def create(self):
            return 0

        def add(self, acc, rows):
            return acc + len(rows)

        def merge(self, a, b):
            return a + b

        def result(self, acc):
            return {"n": acc}

    keys = [None, 2**53, 2**53 + 1, None, 2**53, None]
    table = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    got = [(r["k"], r["n"]) for r in fold_groups(table, ["k"], Rows(), "n bigint").collect()]
    assert sorted(got, key=str) == sorted([(None, 3), (2**53, 2), (2**53 + 1, 1)], key=str)
