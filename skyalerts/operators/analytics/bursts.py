"""Gamma-ray bursts: a catalogue from notices, packets and circulars, and coincidences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.sky import neighbour_buckets, time_bucket
from ...functions.text import seconds_between
from ...session import checkpoint_root
from .crossmatch import best_position, circle_pairs
from .events import LATEST
from .text_mining import redshift, t90

BURST_NAME = r"^GRB \d{6}[A-Z]+\z"


def burst_catalog(notices: DataFrame, packets: DataFrame, circulars: DataFrame, window_s: float = 60) -> DataFrame:
    """One row per burst name: first trigger, instruments, best position, packets, circulars, facts.

    Packets carry no burst name, so they are attached by time: a packet counts
    for a burst when its burst time lies within ``window_s`` seconds of the
    first trigger.  That is an equi-join on time buckets of ``window_s``
    (bursts copied to their bucket and both neighbours) and the exact test.
    The bursts are written once; each family is read once.
    """
    checkpoint_root(notices.sparkSession)
    bursts = (notices.filter(F.col("notice_id").rlike(BURST_NAME)).groupBy("notice_id")
              .agg(F.min("trigger_time").alias("first_trigger"),
                   F.array_sort(F.collect_set("instrument")).alias("instruments"),
                   best_position().alias("best")).checkpoint())

    timed = bursts.filter(F.col("first_trigger").isNotNull()).select(
        "notice_id", "first_trigger",
        F.explode(neighbour_buckets(F.col("first_trigger"), window_s)).alias("_b"))
    pk = (packets.filter(F.col("burst_ts").isNotNull())
          .select("burst_ts", time_bucket(F.col("burst_ts"), window_s).alias("_b")))
    diff = F.abs(seconds_between(F.col("burst_ts"), F.col("first_trigger")))
    packet_counts = (timed.join(pk, "_b").filter(diff <= window_s)
                     .groupBy("notice_id").agg(F.count(F.lit(1)).alias("packet_count")))

    order = F.struct("created_on", "partition", "offset")
    measured = circulars.select(F.col("event_id").alias("notice_id"), order.alias("order"),
                                redshift(F.col("body")).alias("redshift"), t90(F.col("body")).alias("t90_s"))
    earliest = lambda fact: F.min_by(fact, F.when(F.col(fact).isNotNull(), F.col("order"))).alias(fact)
    facts = (measured.join(bursts.select("notice_id"), "notice_id", "left_semi").groupBy("notice_id")
             .agg(F.count(F.lit(1)).alias("circular_count"), earliest("redshift"), earliest("t90_s")))
    return bursts.join(packet_counts, "notice_id", "left").join(facts, "notice_id", "left").select(
        F.col("notice_id").alias("burst_id"), "first_trigger", "instruments", F.col("best.ra").alias("best_ra"),
        F.col("best.dec").alias("best_dec"), F.col("best.ra_dec_error").alias("best_error"),
        F.coalesce("packet_count", F.lit(0)).alias("packet_count"),
        F.coalesce("circular_count", F.lit(0)).alias("circular_count"), "redshift", "t90_s")


def burst_gw_coincidences(catalog: DataFrame, gw_alerts: DataFrame, seconds: float = 10,
                          prob_over: float = 0.5, short_s: float = 2.0) -> DataFrame:
    """Short bursts and likely neutron-star mergers less than ``seconds`` apart.

    An interval join written as an equi-join on ``seconds``-wide time buckets
    (alerts copied to their bucket and both neighbours) plus the exact test.
    """
    short = (catalog.filter((F.col("t90_s") < short_s) & F.col("first_trigger").isNotNull())
             .select("burst_id", "first_trigger",
                     time_bucket(F.col("first_trigger"), seconds).alias("_b")))
    alerts = (gw_alerts.filter(F.col("superevent_id").isNotNull() & F.col("event_time").isNotNull()
                               & (F.col("prob_bns") > prob_over))
              .select("superevent_id", "event_time", "prob_bns",
                      F.explode(neighbour_buckets(F.col("event_time"), seconds)).alias("_b")))
    diff = F.abs(seconds_between(F.col("event_time"), F.col("first_trigger")))
    return (short.join(alerts, "_b").withColumn("_d", diff).filter(F.col("_d") < seconds)
            .groupBy("burst_id", "superevent_id")
            .agg(F.min("_d").alias("time_diff_seconds"), F.max("prob_bns").alias("prob_bns")))


def multimessenger_events(gw_alerts: DataFrame, notices: DataFrame, seconds: float = 1000,
                          cell_deg: float = 1.0) -> DataFrame:
    """GW candidates with gamma-ray and neutrino notices near in time whose circles overlap.

    Candidates: superevents whose latest alert is not a retraction and has an
    event time.  Notices within ``seconds`` are found by a time-bucket join;
    overlapping gamma/neutrino pairs of one candidate by a cell join keyed on
    the candidate, so no candidate pairs all of its notices.
    """
    latest = (gw_alerts.filter(F.col("superevent_id").isNotNull())
              .groupBy("superevent_id")
              .agg(F.max_by(F.struct("alert_type", "event_time"), F.struct(*LATEST)).alias("_l"))
              .filter(F.coalesce(F.col("_l.alert_type") != "RETRACTION", F.lit(True))
                      & F.col("_l.event_time").isNotNull())
              .select("superevent_id", F.col("_l.event_time").alias("event_time")))
    cand = latest.select("superevent_id", "event_time",
                         F.explode(neighbour_buckets(F.col("event_time"), seconds)).alias("_b"))
    near = (notices.filter(F.col("ra").isNotNull() & F.col("dec").isNotNull()
                           & F.col("ra_dec_error").isNotNull() & F.col("trigger_time").isNotNull()
                           & F.col("messenger").isin("Gamma-ray", "Neutrino"))
            .select("notice_id", "messenger", "ra", "dec", "ra_dec_error", "trigger_time",
                    time_bucket(F.col("trigger_time"), seconds).alias("_b")))
    diff = F.abs(seconds_between(F.col("trigger_time"), F.col("event_time")))
    checkpoint_root(gw_alerts.sparkSession)
    # Notices near a candidate in time: a small table, written once and read by both sides.
    matched = cand.join(near, "_b").filter(diff <= seconds).drop("_b").checkpoint()
    gamma = matched.filter(F.col("messenger") == "Gamma-ray").select(
        "superevent_id", F.col("notice_id").alias("gamma_id"), F.col("ra").alias("l_ra"),
        F.col("dec").alias("l_dec"), F.col("ra_dec_error").alias("l_radius"))
    nu = matched.filter(F.col("messenger") == "Neutrino").select(
        "superevent_id", F.col("notice_id").alias("neutrino_id"), F.col("ra").alias("r_ra"),
        F.col("dec").alias("r_dec"), F.col("ra_dec_error").alias("r_radius"))
    pairs = circle_pairs(gamma, nu, cell_deg, keys=["superevent_id"])
    sets = (pairs.groupBy("superevent_id")
            .agg(F.array_sort(F.collect_set("gamma_id")).alias("gamma_ids"),
                 F.array_sort(F.collect_set("neutrino_id")).alias("neutrino_ids")))
    return latest.join(sets, "superevent_id").select("superevent_id", "event_time", "gamma_ids",
                                                     "neutrino_ids")


# Reference SQL (DuckDB): brute-force versions of the catalogue, coincidence and
# multimessenger jobs, used to test the bucket and cell joins.

def reference_sql() -> dict[str, str]:
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from ..silver.gw_alerts import GW_ALERTS_CTE_SQL as GW
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    from ..silver.packets import packets_cte_sql
    from .crossmatch import _sep_sql
    catalog = r"""b AS (
    SELECT notice_id AS burst_id, min(trigger_time) AS first_trigger,
           list_sort(list(DISTINCT instrument) FILTER (WHERE instrument IS NOT NULL)) AS instruments
    FROM notices WHERE regexp_full_match(notice_id, 'GRB [0-9]{6}[A-Z]+') GROUP BY notice_id
), best AS (
    SELECT notice_id, arg_max({'ra': ra, 'dec': dec, 'e': ra_dec_error},
                              (-ra_dec_error, kafka_timestamp, topic, partition, "offset")) AS p
    FROM notices WHERE ra IS NOT NULL AND dec IS NOT NULL AND ra_dec_error IS NOT NULL
    GROUP BY notice_id
), pc AS (
    SELECT b.burst_id, count(*) AS n FROM b JOIN packets p
      ON abs(epoch_us(p.burst_ts) - epoch_us(b.first_trigger)) <= 60000000
    GROUP BY b.burst_id
), cm AS (
    SELECT event_id, created_on, partition, "offset",
        CASE WHEN body IS NOT NULL THEN
            TRY_CAST(nullif(regexp_extract(body, 'z\s*[=~]\s*(\d+\.?\d*)', 1), '') AS DOUBLE) END AS redshift,
        CASE WHEN body IS NOT NULL THEN
            TRY_CAST(nullif(regexp_extract(body, 'T90[^0-9]{0,20}?(\d+(\.\d+)?)\s*s\b', 1), '') AS DOUBLE)
            END AS t90_s
    FROM circulars
), cc AS (
    SELECT event_id, count(*) AS n,
           arg_min(redshift, (created_on, partition, "offset")) FILTER (WHERE redshift IS NOT NULL) AS redshift,
           arg_min(t90_s, (created_on, partition, "offset")) FILTER (WHERE t90_s IS NOT NULL) AS t90_s
    FROM cm GROUP BY event_id
), burst_catalog AS (
    SELECT b.burst_id, b.first_trigger, b.instruments, best.p.ra AS best_ra, best.p.dec AS best_dec,
           best.p.e AS best_error, coalesce(pc.n, 0) AS packet_count, coalesce(cc.n, 0) AS circular_count,
           cc.redshift, cc.t90_s
    FROM b LEFT JOIN best ON b.burst_id = best.notice_id LEFT JOIN pc ON pc.burst_id = b.burst_id
         LEFT JOIN cc ON cc.event_id = b.burst_id
)"""
    w = f"WITH {RAW}, {CIRC}, {NOT}, {GW}, {packets_cte_sql()}, {catalog}"
    sep = _sep_sql("g.ra", "g.dec", "v.ra", "v.dec")
    return {
        "burst_catalog": w + " SELECT * FROM burst_catalog",
        "burst_gw_coincidences": w + """
SELECT c.burst_id, g.superevent_id,
       min(abs(epoch_us(g.event_time) - epoch_us(c.first_trigger)) / 1e6) AS time_diff_seconds,
       max(g.prob_bns) AS prob_bns
FROM burst_catalog c JOIN gw_alerts g
  ON abs(epoch_us(g.event_time) - epoch_us(c.first_trigger)) < 10000000
WHERE c.t90_s < 2 AND g.superevent_id IS NOT NULL AND g.prob_bns > 0.5
GROUP BY c.burst_id, g.superevent_id""",
        "multimessenger_events": f"WITH {RAW}, {NOT}, {GW}" + f""",
latest AS (SELECT superevent_id, arg_max({{'t': alert_type, 'e': event_time}},
                                         (kafka_timestamp, partition, "offset")) AS l
           FROM gw_alerts WHERE superevent_id IS NOT NULL GROUP BY superevent_id),
cand AS (SELECT superevent_id, l.e AS t FROM latest
         WHERE coalesce(l.t <> 'RETRACTION', true) AND l.e IS NOT NULL),
near AS (SELECT c.superevent_id, c.t, n.notice_id, n.messenger, n.ra, n.dec, n.ra_dec_error
         FROM cand c JOIN notices n ON abs(epoch_us(n.trigger_time) - epoch_us(c.t)) <= 1000000000
         WHERE n.ra IS NOT NULL AND n.dec IS NOT NULL AND n.ra_dec_error IS NOT NULL),
pairs AS (SELECT g.superevent_id, g.t, g.notice_id AS gid, v.notice_id AS nid
          FROM near g JOIN near v ON g.superevent_id = v.superevent_id
          WHERE g.messenger = 'Gamma-ray' AND v.messenger = 'Neutrino'
            AND {sep} <= g.ra_dec_error + v.ra_dec_error)
SELECT superevent_id, t AS event_time,
       list_sort(list(DISTINCT gid) FILTER (WHERE gid IS NOT NULL)) AS gamma_ids,
       list_sort(list(DISTINCT nid) FILTER (WHERE nid IS NOT NULL)) AS neutrino_ids
FROM pairs GROUP BY superevent_id, t""",
    }
