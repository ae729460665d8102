"""Overheating racks, under thresholds that operators change while the monitor runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.joins import as_of
from eddy.session import fresh_dir, use_utc
from eddy.streaming import history, jobs

HOUR_MS = 3_600_000
READING = "rack_id int, event_id long, ts_ms long, temperature double"
RULE = "metric string, rule_id long, effective_ts timestamp, threshold long"
RUN = ("rack_id int, run long, at long, first struct<start_ms:long,first_event_id:long,rule_id:long>, end_ms long, "
       "readings long, peak double, opens boolean, closes boolean")


def hot_runs(readings: DataFrame, rules: DataFrame, slice_ms: int) -> DataFrame:
    """Unbroken runs of hot readings of each rack within each time slice.

    ``opens`` and ``closes`` tell whether a run touches the slice's first or last reading.  A slice
    that ends with a cool reading has a closing run without any readings.
    """
    judged = as_of(readings.withColumn("metric", F.lit("temperature")), rules, key="metric", fact_time=F.timestamp_millis("ts_ms"),
                   version_time="effective_ts", prefer=[F.col("rule_id")], take=["rule_id", "threshold"])
    judged = judged.withColumns({"slice": history.slice_of(F.col("ts_ms"), slice_ms),
                                 "hot": F.coalesce(F.col("temperature") > F.col("threshold"), F.lit(False))})
    in_order = Window.partitionBy("rack_id", "slice").orderBy("ts_ms", "event_id")
    # Every cool reading begins a new run, which has the hot ones behind it.
    runs = judged.withColumn("run", F.count_if(~F.col("hot")).over(in_order)).groupBy("rack_id", "slice", "run").agg(
        F.min("ts_ms").alias("at"),
        F.min(F.when(F.col("hot"), F.struct(F.col("ts_ms").alias("start_ms"), F.col("event_id").alias("first_event_id"), "rule_id"))).alias("first"),
        F.max(F.when(F.col("hot"), F.col("ts_ms"))).alias("end_ms"), F.count_if("hot").alias("readings"),
        F.max(F.when(F.col("hot"), F.col("temperature"))).alias("peak"))
    last = F.max("run").over(Window.partitionBy("rack_id", "slice"))
    return runs.withColumns({"opens": F.col("run") == 0, "closes": F.col("run") == last}).where("readings > 0 OR closes").drop("slice")


def joined_runs(runs: DataFrame, slice_ms: int) -> DataFrame:
    """Incidents from the runs of all slices.

    Only runs at a slice's edge can go on in another slice, so a rack has two rows a slice to put in order.
    """
    edge = F.col("opens") | F.col("closes")
    in_order = Window.partitionBy("rack_id").orderBy(history.slice_of(F.col("at"), slice_ms), "run")
    goes_on = F.col("opens") & (F.col("readings") > 0) & (F.coalesce(F.lag("readings").over(in_order), F.lit(0)) > 0)
    edges = runs.where(edge).withColumns({"goes_on": goes_on, "ongoing": F.lead("run").over(in_order).isNull()})
    edges = edges.withColumn("incident", F.count_if(~F.col("goes_on")).over(in_order)).where("readings > 0")
    joined = edges.groupBy("rack_id", "incident").agg(
        F.min("first").alias("first"), F.max("end_ms").alias("end_ms"), F.sum("readings").alias("readings"),
        F.max("peak").alias("peak"), F.bool_or("ongoing").alias("ongoing")).drop("incident")
    inner = runs.where(~edge).withColumn("ongoing", F.lit(False)).select(*joined.columns)
    return joined.unionByName(inner).select(
        "rack_id", "first.first_event_id", "first.start_ms", "end_ms", "readings", "peak", "first.rule_id", "ongoing")


def rack_overheat_incidents(spark: SparkSession, root: str, slice_ms: int = HOUR_MS, store: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every time a rack stayed above the threshold, with its start, end and peak.

    Thresholds are a stream of their own.  A new one is used for readings from its time on, also for
    those that came before it.  A micro-batch works out only the time slices that its readings
    and thresholds concern.
    """
    use_utc(spark)
    work = fresh_dir(spark, "rack_overheat_incidents")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    readings = jobs.stream_table(spark, root, "rack_telemetry", max_files_per_trigger).where(
        "kind = 'temperature' AND temperature IS NOT NULL AND NOT isnan(temperature)").select("rack_id", "event_id", "ts_ms", "temperature")
    rules = jobs.stream_table(spark, root, "alert_rules", max_files_per_trigger).where("metric = 'temperature'").select(
        "metric", "rule_id", "effective_ts", "threshold")

    def each(batch: DataFrame, batch_id: int) -> None:
        new, changed_rules = batch.where("event_id IS NOT NULL").select(*readings.columns), batch.where("rule_id IS NOT NULL").select(*rules.columns)
        history.keep(new, batch_id, f"{store}/readings", F.col("ts_ms"), slice_ms)
        history.keep(changed_rules, batch_id, f"{store}/rules", F.lit(0), 1)
        slices = history.slices_in(new, F.col("ts_ms"), width=slice_ms)
        since = changed_rules.agg(F.min(F.unix_millis("effective_ts"))).first()[0]
        if since is not None:
            slices |= history.later_slices(spark, f"{store}/readings", since // slice_ms)
        runs = hot_runs(history.kept(spark, f"{store}/readings", READING, slices, batch_id + 1),
                        history.kept(spark, f"{store}/rules", RULE, {0}, batch_id + 1), slice_ms)
        history.keep(runs, batch_id, f"{store}/runs", F.col("at"), slice_ms)

    history.run(readings.unionByName(rules, allowMissingColumns=True), each, checkpoint)
    return joined_runs(history.newest(spark, f"{store}/runs", RUN), slice_ms)


RACK_OVERHEAT_INCIDENTS_SQL = """
WITH r AS (SELECT * FROM rack_telemetry WHERE kind = 'temperature' AND temperature IS NOT NULL AND NOT isnan(temperature)),
t AS (SELECT r.event_id, arg_max(a.rule_id, (a.effective_ts, a.rule_id)) AS rule_id,
             arg_max(a.threshold, (a.effective_ts, a.rule_id)) AS threshold
      FROM r JOIN alert_rules a ON a.metric = 'temperature' AND epoch_us(a.effective_ts) <= r.ts_ms * 1000 GROUP BY 1),
h AS (SELECT r.*, t.rule_id, coalesce(temperature > threshold, false) AS hot FROM r LEFT JOIN t USING (event_id)),
n AS (SELECT *, count(*) FILTER (WHERE NOT hot) OVER w AS cool, lead(event_id) OVER w IS NULL AS newest
      FROM h WINDOW w AS (PARTITION BY rack_id ORDER BY ts_ms, event_id))
SELECT rack_id, arg_min(event_id, (ts_ms, event_id)) AS first_event_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(*) AS readings, max(temperature) AS peak, arg_min(rule_id, (ts_ms, event_id)) AS rule_id, bool_or(newest) AS ongoing
FROM n WHERE hot GROUP BY rack_id, cool
"""
