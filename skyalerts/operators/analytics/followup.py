"""Follow-up of alerts by observers: per-circular timeline and per-instrument performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import seconds_between, strip, utc_date
from .text_mining import MAGNITUDE

# Observing bands named in bulletins, checked in this order on lower-cased text.
BANDS = [
    ("gamma", ["gamma-ray", "gamma ray"]),
    ("x-ray", ["x-ray", "xrt", "x ray"]),
    ("ultraviolet", ["ultraviolet", "uvot"]),
    ("optical", ["optical"]),
    ("infrared", ["infrared", "near-ir", "nir"]),
    ("radio", ["radio"]),
]
# The observing team, as observers introduce it: "... report on behalf of the <team>:".
TEAM = r"on behalf of (?:the )?([^:\n]+):"


def _band(text) -> F.Column:
    t = F.regexp_replace(F.lower(text), "gamma[- ]ray bursts?", "")  # names the event, not the band
    expr = None
    for band, words in BANDS:
        cond = None
        for w in words:
            c = F.instr(t, w) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr


def _status(text) -> F.Column:
    t = F.lower(text)
    return (F.when((F.instr(t, "upper limit") > 0) | (F.instr(t, "no source is detected") > 0)
                   | (F.instr(t, "limiting magnitude") > 0), F.lit("upper_limit"))
            .when(t.rlike(r"not detected|no counterpart|\bno[nt]?[- ](?:\w+ )?detections?\b"),
                  F.lit("not_detected"))
            .when((F.instr(t, "detected") > 0) | (F.instr(t, "detection") > 0), F.lit("detected"))
            .otherwise(F.lit("unknown")))


def event_triggers(notices: DataFrame, gw_alerts: DataFrame) -> DataFrame:
    """Trigger time per event id: earliest notice trigger, else the earliest GW event time."""
    n = (notices.filter(F.col("notice_id").isNotNull())
         .groupBy(F.col("notice_id").alias("event_id")).agg(F.min("trigger_time").alias("_nt")))
    g = (gw_alerts.filter(F.col("event_id").isNotNull())
         .groupBy("event_id").agg(F.min("event_time").alias("_gt")))
    return (n.join(g, "event_id", "full")
            .select("event_id", F.coalesce("_nt", "_gt").alias("trigger_time")))


def followup_timeline(circulars: DataFrame, notices: DataFrame, gw_alerts: DataFrame) -> DataFrame:
    """Per circular: delay since trigger, team, band, detection status, brightest magnitude.

    ``first_detection`` marks the earliest detection (by creation time and
    position) per event and band, found with a grouped ``min_by`` so a busy
    event is reduced map-side rather than ordered in one task.
    """
    text = F.concat_ws(" ", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit("")))
    team = F.regexp_extract(F.col("body"), TEAM, 1)
    submitter_group = strip(F.substring_index(F.col("submitter_name"), " at ", -1))
    mags = F.regexp_extract_all(F.col("body"), F.lit(MAGNITUDE), 1)
    rows = circulars.filter(F.col("circular_id").isNotNull()).select(
        "circular_id", "event_id", "created_on", "partition", "offset",
        F.when(team != "", strip(team)).otherwise(submitter_group).alias("team"),
        _band(text).alias("band"),
        _status(text).alias("status"),
        F.array_min(F.transform(mags, lambda m: m.cast("double"))).alias("magnitude"))
    triggers = event_triggers(notices, gw_alerts)
    timed = (rows.join(triggers, "event_id", "left")
             .withColumn("delay_seconds", seconds_between(F.col("created_on"), F.col("trigger_time"))))
    first = (timed.filter((F.col("status") == "detected") & F.col("band").isNotNull()
                          & F.col("event_id").isNotNull())
             .groupBy("event_id", "band")
             .agg(F.min_by(F.struct("partition", "offset"),
                           F.struct("created_on", "partition", "offset")).alias("_f"))
             .select("event_id", "band", F.col("_f.partition").alias("_fp"),
                     F.col("_f.offset").alias("_fo")))
    out = timed.join(first, ["event_id", "band"], "left")
    return out.select(
        "circular_id", "event_id", "created_on", "trigger_time", "delay_seconds", "team", "band",
        "status", "magnitude",
        F.coalesce((F.col("_fp") == F.col("partition")) & (F.col("_fo") == F.col("offset")),
                   F.lit(False)).alias("first_detection"),
        "partition", "offset")


def instrument_performance(notices: DataFrame, circulars: DataFrame, period: str = "month") -> DataFrame:
    """Per mission, instrument and period: triggers, confirmed, false-positive rate, error, latency.

    ``period`` is ``day``, ``week``, ``month``, ``quarter`` or ``year``; ``period_start``
    is the UTC calendar date the period starts on.

    A trigger is a distinct notice id; it is confirmed when some circular names
    it and none retracts it.  The response time is the delay from trigger to notice delivery (median,
    approximate).
    """
    n = notices.filter(F.col("notice_id").isNotNull() & (F.col("notice_id") != "")
                       & F.col("trigger_time").isNotNull())
    confirmed_ids = (circulars.filter(F.col("event_id").isNotNull())
                     .groupBy(F.col("event_id").alias("notice_id"))
                     .agg(F.max(F.coalesce(F.lower("subject").contains("retract"), F.lit(False))).alias("retracted"))
                     .select("notice_id", (~F.col("retracted")).cast("int").alias("_confirmed")))
    delay = seconds_between(F.col("kafka_timestamp"), F.col("trigger_time"))
    day = utc_date(F.col("trigger_time"))
    start = day if period == "day" else F.trunc(day, period)
    per = (n.withColumn("period_start", start)
           .join(confirmed_ids, "notice_id", "left")
           .groupBy("mission_name", "instrument", "period_start")
           .agg(F.count_distinct("notice_id").alias("triggers"),
                F.count_distinct(F.when(F.col("_confirmed") == 1, F.col("notice_id"))).alias("confirmed"),
                F.avg("ra_dec_error").alias("mean_error_deg"),
                F.percentile_approx(delay, 0.5, 10000).alias("median_response_s")))
    return per.withColumn("false_positive_rate",
                          1 - F.col("confirmed") / F.col("triggers")).select(
        "mission_name", "instrument", "period_start", "triggers", "confirmed",
        "false_positive_rate", "mean_error_deg", "median_response_s")
