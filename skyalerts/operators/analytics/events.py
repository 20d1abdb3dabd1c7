"""Per-event and per-circular summaries across the family tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.graph import connected_components
from ...functions.text import seconds_between, strip, utc_date
from ..ordered import ordered_collect

LATEST = ["kafka_timestamp", "partition", "offset"]


CURRENT_CIRCULAR_COLUMNS = ["circular_id", "event_id", "subject", "body", "created_on", "versions",
                            "partition", "offset"]


def current_circulars(circulars: DataFrame) -> DataFrame:
    """The current version of each circular id: its latest record, with the number of versions."""
    return (circulars.filter(F.col("circular_id").isNotNull())
            .groupBy("circular_id")
            .agg(F.max_by(F.struct("event_id", "subject", "body", "created_on", "partition", "offset"),
                          F.struct(*LATEST)).alias("_c"),
                 F.count(F.lit(1)).alias("versions"))
            .select("circular_id", "_c.event_id", "_c.subject", "_c.body", "_c.created_on",
                    "versions", "_c.partition", "_c.offset"))


def gw_alert_sequences(gw_alerts: DataFrame) -> DataFrame:
    """Per superevent: alert count, types in arrival order, first/last time, latest type, retraction."""
    alerts = gw_alerts.filter(F.col("superevent_id").isNotNull())
    stats = alerts.groupBy("superevent_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("kafka_timestamp").alias("first_alert_time"),
        F.max("kafka_timestamp").alias("last_alert_time"),
        F.max_by("alert_type", F.struct(*LATEST)).alias("latest_type"),
        F.coalesce(F.bool_or(F.col("alert_type") == "RETRACTION"), F.lit(False)).alias("retracted"),
        F.max("prob_bns").alias("max_prob_bns"))
    types = ordered_collect(alerts, ["superevent_id"], "kafka_timestamp", ["partition", "offset"],
                            F.col("alert_type"), "alert_types")
    return stats.join(types, "superevent_id").select(
        "superevent_id", "alerts", "alert_types", "first_alert_time", "last_alert_time",
        "latest_type", "retracted", "max_prob_bns")


def mentioned_event_ids(circulars: DataFrame, notices: DataFrame, gw_alerts: DataFrame) -> DataFrame:
    """(day, source, id) for every event id mentioned, NULL and empty ids left out."""
    parts = [
        circulars.select(utc_date(F.col("kafka_timestamp")).alias("day"), F.lit("circular").alias("source"),
                         F.col("event_id").alias("id")),
        notices.select(utc_date(F.col("kafka_timestamp")).alias("day"), F.lit("notice").alias("source"),
                       F.col("notice_id").alias("id")),
        gw_alerts.select(utc_date(F.col("kafka_timestamp")).alias("day"), F.lit("gw_alert").alias("source"),
                         F.col("superevent_id").alias("id")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("id").isNotNull() & (F.col("id") != ""))


def approx_daily_events(circulars: DataFrame, notices: DataFrame, gw_alerts: DataFrame,
                        lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct event ids per UTC day and source, from mergeable HLL sketches.

    Sketches are built map-side and merged, so a busy day never gathers its ids
    in one place; small sets are counted exactly by the sketch's list mode.
    """
    ids = mentioned_event_ids(circulars, notices, gw_alerts)
    return (ids.groupBy("day", "source")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("_est"))
            .select("day", "source", F.round("_est").cast("long").alias("distinct_events")))


def notice_latency_quantiles(notices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per mission: delay from trigger to delivery, exact count and approximate quantiles."""
    delay = seconds_between(F.col("kafka_timestamp"), F.col("trigger_time"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (notices.filter(F.col("kafka_timestamp").isNotNull() & F.col("trigger_time").isNotNull())
            .groupBy("mission")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("mission", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def alias_links(notices: DataFrame) -> DataFrame:
    """Edges linking the names that one notice lists together.

    Each name of a list is linked to the list's smallest name (a star), which
    connects the same names as linking every pair, with one edge per name.
    """
    names = (notices.select(F.array_distinct(F.filter(F.col("notice_ids"),
                                                      lambda x: x.isNotNull() & (x != ""))).alias("ids"))
             .filter(F.size("ids") >= 2))
    hub = F.array_min("ids")
    return (names.select(hub.alias("src"), F.explode("ids").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def event_alias_components(spark: SparkSession, notices: DataFrame) -> DataFrame:
    """Event names listed together in notices, grouped into connected components of aliases."""
    comps = connected_components(spark, alias_links(notices))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias("event_name"), F.col("component").alias("component_id"),
                    "component_size"))


def submitter_group(name: Column) -> Column:
    """The group a submitter writes for: the name after its last ' at ', NULL without one."""
    return F.when(F.instr(name, " at ") > 0, strip(F.substring_index(name, " at ", -1)))


def active_teams(circulars: DataFrame, k: int = 10) -> DataFrame:
    """Submitting groups ranked by circulars sent."""
    per = (circulars.withColumn("group_name", submitter_group(F.col("submitter_name")))
           .filter(F.col("group_name").isNotNull())
           .groupBy("group_name")
           .agg(F.count(F.lit(1)).alias("circulars"), F.count_distinct("event_id").alias("events")))
    top = per.orderBy(F.col("circulars").desc(), "group_name").limit(k)
    w = Window.orderBy(F.col("circulars").desc(), "group_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "group_name",
                      "circulars", "events")


def followup_coverage(gw_alerts: DataFrame, notices: DataFrame, circulars: DataFrame) -> DataFrame:
    """Per alert source: alerted events, those with at least one circular, and the share."""
    events = (gw_alerts.filter(F.col("superevent_id").isNotNull())
              .select(F.lit("gw_alert").alias("source"), F.col("superevent_id").alias("event"))
              .unionByName(notices.filter(F.col("notice_id").isNotNull() & (F.col("notice_id") != ""))
                           .select(F.col("mission").alias("source"), F.col("notice_id").alias("event")))
              .distinct())
    covered = (circulars.filter(F.col("event_id").isNotNull())
               .select(F.col("event_id").alias("event")).distinct().withColumn("_c", F.lit(1)))
    return (events.join(covered, "event", "left")
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("_c").alias("covered"))
            .withColumn("share", F.col("covered") / F.col("events")))


def followup_response(notices: DataFrame, circulars: DataFrame, mission: str = "einstein_probe",
                      phrase: str = "Swift ToO") -> DataFrame:
    """Delay from a mission's trigger to the first later circular whose subject has a phrase."""
    ids = (notices.filter((F.col("mission") == mission) & F.col("notice_id").isNotNull()
                          & (F.col("notice_id") != ""))
           .groupBy("notice_id").agg(F.min("trigger_time").alias("trigger_time")))
    cands = (circulars.filter(F.instr(F.lower(F.col("subject")), phrase.lower()) > 0)
             .select(F.col("event_id").alias("notice_id"), "circular_id", "created_on",
                     "partition", "offset"))
    first = (ids.filter(F.col("trigger_time").isNotNull()).join(cands, "notice_id")
             .filter(F.col("created_on") >= F.col("trigger_time"))
             .groupBy("notice_id")
             .agg(F.min_by(F.struct("circular_id", "created_on"),
                           F.struct("created_on", "partition", "offset")).alias("_f")))
    out = ids.join(first, "notice_id", "left")
    return out.select("notice_id", "trigger_time",
                      F.col("_f.circular_id").alias("first_circular_id"),
                      F.col("_f.created_on").alias("first_circular_time"),
                      seconds_between(F.col("_f.created_on"), F.col("trigger_time")).alias("delay_seconds"))



# Reference SQL (DuckDB, over the input tables as views) used to test these jobs.

def reference_sql() -> dict[str, str]:
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from ..silver.gw_alerts import GW_ALERTS_CTE_SQL as GW
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    return {
        "current_circulars": f"WITH {RAW}, {CIRC}" + """
SELECT circular_id, c.e AS event_id, c.s AS subject, c.b AS body, c.t AS created_on, versions,
       c.p AS partition, c.o AS "offset"
FROM (SELECT circular_id, count(*) AS versions,
             arg_max({'e': event_id, 's': subject, 'b': body, 't': created_on, 'p': partition,
                      'o': "offset"}, (kafka_timestamp, partition, "offset")) AS c
      FROM circulars WHERE circular_id IS NOT NULL GROUP BY circular_id)""",
        "gw_alert_sequences": f"WITH {RAW}, {GW}" + """
SELECT superevent_id, count(*) AS alerts,
       list(alert_type ORDER BY kafka_timestamp, partition, "offset") AS alert_types,
       min(kafka_timestamp) AS first_alert_time, max(kafka_timestamp) AS last_alert_time,
       arg_max(alert_type, (kafka_timestamp, partition, "offset")) AS latest_type,
       coalesce(bool_or(alert_type = 'RETRACTION'), false) AS retracted, max(prob_bns) AS max_prob_bns
FROM gw_alerts WHERE superevent_id IS NOT NULL GROUP BY superevent_id""",
        "active_teams": f"WITH {RAW}, {CIRC}" + """,
g AS (SELECT regexp_replace(regexp_extract(submitter_name, '.* at (.*)$', 1), '^\\s+|\\s+$', '', 'g')
             AS group_name, event_id
      FROM circulars WHERE submitter_name IS NOT NULL AND contains(submitter_name, ' at ')),
c AS (SELECT group_name, count(*) AS circulars, count(DISTINCT event_id) AS events FROM g
      GROUP BY group_name ORDER BY circulars DESC, group_name LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY circulars DESC, group_name) AS INTEGER) AS rank,
       group_name, circulars, events FROM c""",
        "followup_coverage": f"WITH {RAW}, {CIRC}, {GW}, {NOT}" + """,
ev AS (SELECT DISTINCT 'gw_alert' AS source, superevent_id AS event FROM gw_alerts
       WHERE superevent_id IS NOT NULL
       UNION SELECT DISTINCT mission, notice_id FROM notices WHERE notice_id IS NOT NULL AND notice_id <> '')
SELECT source, count(*) AS events,
       count(*) FILTER (WHERE event IN (SELECT event_id FROM circulars WHERE event_id IS NOT NULL))
           AS covered,
       count(*) FILTER (WHERE event IN (SELECT event_id FROM circulars WHERE event_id IS NOT NULL))
           / count(*) AS share
FROM ev GROUP BY source""",
        "followup_response": f"WITH {RAW}, {CIRC}, {NOT}" + """,
ids AS (SELECT notice_id, min(trigger_time) AS trigger_time FROM notices
        WHERE mission = 'einstein_probe' AND notice_id IS NOT NULL AND notice_id <> ''
        GROUP BY notice_id),
f AS (SELECT i.notice_id, arg_min({'id': c.circular_id, 't': c.created_on},
                                  (c.created_on, c.partition, c."offset")) AS f
      FROM ids i JOIN circulars c ON c.event_id = i.notice_id
      WHERE contains(lower(c.subject), 'swift too') AND c.created_on >= i.trigger_time
      GROUP BY i.notice_id)
SELECT i.notice_id, i.trigger_time, f.f.id AS first_circular_id, f.f.t AS first_circular_time,
       (epoch_us(f.f.t) - epoch_us(i.trigger_time)) / 1e6 AS delay_seconds
FROM ids i LEFT JOIN f USING (notice_id)""",
        "silver_row_counts": f"WITH {RAW}" + """
SELECT t.table_name, coalesce(c.records, 0) AS records
FROM (VALUES ('text_alerts'), ('voevents'), ('packets'), ('notices'), ('circulars'), ('gw_alerts'),
             ('heartbeats')) t(table_name)
LEFT JOIN (SELECT CASE WHEN starts_with(topic, 'relay.classic.text.') THEN 'text_alerts'
                       WHEN starts_with(topic, 'relay.classic.voevent.') THEN 'voevents'
                       WHEN starts_with(topic, 'relay.classic.binary.') THEN 'packets'
                       WHEN starts_with(topic, 'relay.notices.') THEN 'notices'
                       WHEN topic = 'relay.circulars' THEN 'circulars'
                       WHEN topic = 'igwn.gwalert' THEN 'gw_alerts' ELSE 'heartbeats' END AS table_name,
                  count(*) AS records FROM raw GROUP BY 1) c USING (table_name)
ORDER BY records DESC, table_name""",
        "approx_daily_events": f"WITH {RAW}, {CIRC}, {GW}, {NOT}" + """,
ids AS (SELECT CAST(kafka_timestamp AS DATE) AS day, 'circular' AS source, event_id AS id FROM circulars
        UNION ALL SELECT CAST(kafka_timestamp AS DATE), 'notice', notice_id FROM notices
        UNION ALL SELECT CAST(kafka_timestamp AS DATE), 'gw_alert', superevent_id FROM gw_alerts)
SELECT day, source, count(DISTINCT id) AS distinct_events FROM ids
WHERE id IS NOT NULL AND id <> '' GROUP BY day, source""",
    }
