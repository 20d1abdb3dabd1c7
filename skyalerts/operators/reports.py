"""Validation and retrieval reports over the raw, family and gold tables.

Counts are grouped aggregates (combined map-side).  Previews and top-k lists
are ordered fully, ending on a unique key, so each run returns the same rows;
Spark plans a sort followed by a limit as a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..topics import DEFAULT_LAYOUT, FAMILY_TABLES, TopicLayout, family_of
from .gold import EVENT_SUMMARY_COLUMNS

POSITION = ["topic", "partition", "offset"]


def _counts(df: DataFrame, keys: list[str], total: str = "total") -> DataFrame:
    """Rows per group (NULL its own group), largest first, then keys ascending NULLs first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))
            .orderBy(F.col(total).desc(), *[F.col(k).asc_nulls_first() for k in keys]))


def _preview(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    return df.orderBy(*POSITION).limit(n).select(*cols)


# --- raw table -----------------------------------------------------------------

def topic_volume(raw: DataFrame) -> DataFrame:
    """Records per topic with first and last record time, busiest topic first."""
    return (raw.groupBy("topic").agg(F.count(F.lit(1)).alias("total_messages"),
                                     F.min("kafka_timestamp").alias("first_message"),
                                     F.max("kafka_timestamp").alias("last_message"))
            .orderBy(F.col("total_messages").desc(), "topic"))


# --- packets -------------------------------------------------------------------

def packet_type_counts(packets: DataFrame) -> DataFrame:
    return _counts(packets, ["pkt_type_name", "pkt_type"])


def unknown_packet_types(packets: DataFrame) -> DataFrame:
    return (packets.filter(F.col("pkt_type_name").startswith("UNKNOWN"))
            .groupBy("pkt_type_name").agg(F.count(F.lit(1)).alias("total")))


def packet_parse_errors(packets: DataFrame) -> DataFrame:
    return (packets.filter(F.col("parse_error").isNotNull())
            .groupBy("parse_error").agg(F.count(F.lit(1)).alias("total")))


def packet_preview(packets: DataFrame, n: int = 5) -> DataFrame:
    return _preview(packets, ["pkt_type_name", "burst_datetime", "burst_ra_deg", "burst_dec_deg",
                              "document_text"], n)


# --- circulars -----------------------------------------------------------------

def circular_preview(circulars: DataFrame, n: int = 10) -> DataFrame:
    return _preview(circulars, ["circular_id", "event_id", "event_type", "subject", "word_count",
                                "char_count", "submitter_name", "created_on"], n)


def circular_type_stats(circulars: DataFrame) -> DataFrame:
    """Per event class: count, mean words and mean characters; largest class first."""
    return (circulars.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("word_count").alias("avg_words"),
        F.avg("char_count").alias("avg_chars"))
        .orderBy(F.col("total").desc(), F.col("event_type").asc_nulls_first()))


def _newest(df: DataFrame, time_col: str, k: int) -> DataFrame:
    return df.orderBy(F.col(time_col).desc_nulls_last(), "partition", "offset").limit(k)


def recent_long_circulars(circulars: DataFrame, words_over: int = 50, k: int = 20) -> DataFrame:
    """The k newest circulars of more than ``words_over`` words, with document length."""
    return (_newest(circulars.filter(F.col("word_count") > words_over), "created_on", k)
            .select("circular_id", "event_type", "subject", "word_count",
                    F.char_length("document_text").cast("int").alias("doc_text_length")))


def circulars_for_event(circulars: DataFrame, event_id: str = "S240615kq") -> DataFrame:
    """One event's circulars (exact id match), oldest first."""
    return (circulars.filter(F.col("event_id") == F.lit(event_id))
            .select("circular_id", "subject", "submitter_name", "created_on", "partition", "offset")
            .orderBy(F.col("created_on").asc_nulls_first(), "partition", "offset"))


def retrieval_candidates(circulars: DataFrame, event_type: str = "GRB", words_over: int = 50,
                         k: int = 100) -> DataFrame:
    """The k newest long circulars of one event class, as retrieval documents."""
    kept = circulars.filter((F.col("event_type") == F.lit(event_type))
                            & (F.col("word_count") > words_over))
    return (_newest(kept, "created_on", k)
            .select("circular_id", "document_text", "word_count", "char_count", "partition", "offset"))


def token_estimates(circulars: DataFrame, k: int = 10) -> DataFrame:
    """The k longest circulars with tokens estimated at four characters each (half up)."""
    return (circulars.filter(F.col("char_count").isNotNull())
            .orderBy(F.col("char_count").desc(), "partition", "offset").limit(k)
            .select("circular_id", "subject", "word_count", "char_count",
                    F.floor((F.col("char_count") * 2 + 4) / 8).cast("long").alias("estimated_tokens"),
                    "partition", "offset"))


# --- notices -------------------------------------------------------------------

def notice_preview(notices: DataFrame, n: int = 10) -> DataFrame:
    return _preview(notices, ["mission", "mission_name", "messenger", "notice_id", "alert_type",
                              "alert_tense", "ra", "dec", "ra_dec_error", "document_text"], n)


def notice_tense_counts(notices: DataFrame) -> DataFrame:
    return _counts(notices, ["mission_name", "messenger", "alert_tense"])


def notice_mission_counts(notices: DataFrame) -> DataFrame:
    return _counts(notices, ["mission_name", "messenger"])


def localized_notices(notices: DataFrame, n: int = 20) -> DataFrame:
    kept = notices.filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    return _preview(kept, ["notice_id", "mission_name", "ra", "dec", "ra_dec_error", "trigger_time"], n)


def neutrino_notices(notices: DataFrame, n: int = 10) -> DataFrame:
    kept = notices.filter(F.col("messenger") == "Neutrino")
    return _preview(kept, ["notice_id", "mission_name", "n_events", "nu_energy", "p_astro",
                           "luminosity_distance"], n)


def latest_real_notices(notices: DataFrame, k: int = 20) -> DataFrame:
    """The k real notices with the latest trigger time (NULL times last)."""
    return (notices.filter(F.col("alert_tense") == "real")
            .orderBy(F.col("trigger_time").desc_nulls_last(), *POSITION).limit(k)
            .select("notice_id", "mission_name", "alert_type", "trigger_time", "ra", "dec", *POSITION))


def high_energy_neutrinos(notices: DataFrame, energy_over: float = 100) -> DataFrame:
    """Neutrino notices above an energy, highest first."""
    return (notices.filter((F.col("messenger") == "Neutrino") & (F.col("nu_energy") > energy_over))
            .select("notice_id", "mission_name", "nu_energy", "p_astro", "ra", "dec", *POSITION)
            .orderBy(F.col("nu_energy").desc(), *POSITION))


def sky_box_search(notices: DataFrame, ra_lo: float = 290, ra_hi: float = 310,
                   dec_lo: float = 15, dec_hi: float = 30) -> DataFrame:
    """Notices inside an inclusive RA/Dec box; the box wraps at 360 when ra_lo > ra_hi."""
    ra, dec = F.col("ra"), F.col("dec")
    in_ra = (ra.between(ra_lo, ra_hi) if ra_lo <= ra_hi else (ra >= ra_lo) | (ra <= ra_hi))
    return (notices.filter(dec.between(dec_lo, dec_hi) & in_ra)
            .select("notice_id", "mission_name", "ra", "dec", "ra_dec_error", *POSITION))


def joint_detections(notices: DataFrame, missions: Sequence[str] = ("Swift", "Fermi")) -> DataFrame:
    """Event ids reported by every listed mission, with all missions and first trigger."""
    kept = notices.filter(F.col("notice_id").isNotNull() & (F.col("notice_id") != ""))
    per = kept.groupBy("notice_id").agg(
        F.array_sort(F.collect_set("mission_name")).alias("missions"),
        F.min("trigger_time").alias("first_trigger"))
    wanted = F.array(*[F.lit(m) for m in missions])
    return per.filter(F.size(F.array_except(wanted, F.col("missions"))) == 0)


# --- gravitational-wave alerts -------------------------------------------------

def gw_preview(gw_alerts: DataFrame, n: int = 10) -> DataFrame:
    kept = gw_alerts.filter(F.col("superevent_id").isNotNull())
    return _preview(kept, ["superevent_id", "alert_type", "group", "pipeline", "instruments",
                           "prob_bns", "prob_bbh", "document_text"], n)


def gw_instrument_check(gw_alerts: DataFrame, n: int = 5) -> DataFrame:
    """Alerts whose instrument list still holds brackets or quotes (a correct parse gives none)."""
    kept = gw_alerts.filter(F.col("instruments").contains("[") | F.col("instruments").contains('"'))
    return _preview(kept, ["instruments", "topic"], n)


def significant_gw_alerts(gw_alerts: DataFrame) -> DataFrame:
    return (gw_alerts.filter(F.col("significant") == F.lit(True))
            .select("superevent_id", "significant", "far", "prob_has_ns", "prob_has_remnant"))


def likely_bns_alerts(gw_alerts: DataFrame, prob_over: float = 0.9) -> DataFrame:
    return (gw_alerts.filter(F.col("prob_bns") > prob_over)
            .select("superevent_id", "alert_type", "time_created", "prob_bns", "partition", "offset"))


# --- text and XML alerts -------------------------------------------------------

def text_preview(text_alerts: DataFrame, n: int = 5) -> DataFrame:
    kept = text_alerts.filter(F.col("title").isNotNull())
    return _preview(kept, ["title", "notice_type", "notice_date", "document_text"], n)


def voevent_preview(voevents: DataFrame, n: int = 5) -> DataFrame:
    return _preview(voevents, ["ivorn", "role", "voevent_date", "concept", "document_text"], n)


def text_type_counts(text_alerts: DataFrame) -> DataFrame:
    return _counts(text_alerts, ["event_type"])


def voevent_type_counts(voevents: DataFrame) -> DataFrame:
    return _counts(voevents, ["event_type"])


# --- heartbeats and gold -------------------------------------------------------

def heartbeat_span(heartbeats: DataFrame) -> DataFrame:
    """Number of heartbeats with the first and last heartbeat time (0 and NULLs when none)."""
    return heartbeats.agg(F.count(F.lit(1)).alias("total_heartbeats"),
                          F.min("kafka_timestamp").alias("first_heartbeat"),
                          F.max("kafka_timestamp").alias("last_heartbeat"))


def gold_preview(summary: DataFrame, n: int = 5) -> DataFrame:
    return summary.orderBy("event_id").limit(n).select(*EVENT_SUMMARY_COLUMNS)


def silver_row_counts(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows of each family table, largest first (an empty table shows 0).

    Parsers keep every record, so one scan of the raw table's topics counts all
    seven tables and no payload is read.
    """
    table_of = F.create_map(*[F.lit(x) for pair in FAMILY_TABLES.items() for x in pair])
    counted = (raw.groupBy(table_of[family_of(F.col("topic"), layout)].alias("table_name"))
               .agg(F.count(F.lit(1)).alias("found")))
    names = raw.sparkSession.createDataFrame([(t,) for t in FAMILY_TABLES.values()], "table_name string")
    return (names.join(counted, "table_name", "left")
            .select("table_name", F.coalesce("found", F.lit(0)).alias("records"))
            .orderBy(F.col("records").desc(), "table_name"))


# Reference SQL (DuckDB, over the input tables as views) used to test these reports.

def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)


def _sql():
    from .routing import RAW_MESSAGES_CTE_SQL as RAW
    from .silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from .silver.gw_alerts import GW_ALERTS_CTE_SQL as GW
    from .silver.notices import NOTICES_CTE_SQL as NOT
    return RAW, CIRC, NOT, GW


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each report that plain SQL can express."""
    RAW, CIRC, NOT, GW = _sql()
    return {
        "topic_volume": _with(RAW) + """
SELECT topic, count(*) AS total_messages, min(kafka_timestamp) AS first_message,
       max(kafka_timestamp) AS last_message
FROM raw GROUP BY topic ORDER BY total_messages DESC, topic""",
        "heartbeat_span": _with(RAW) + """
SELECT count(*) AS total_heartbeats, min(kafka_timestamp) AS first_heartbeat,
       max(kafka_timestamp) AS last_heartbeat
FROM raw WHERE topic = 'relay.heartbeat'""",
        "text_type_counts": _with(RAW) + """
SELECT split_part(topic, '.', 4) AS event_type, count(*) AS total
FROM raw WHERE starts_with(topic, 'relay.classic.text.')
GROUP BY 1 ORDER BY total DESC, event_type NULLS FIRST""",
        "voevent_type_counts": _with(RAW) + """
SELECT split_part(topic, '.', 4) AS event_type, count(*) AS total
FROM raw WHERE starts_with(topic, 'relay.classic.voevent.')
GROUP BY 1 ORDER BY total DESC, event_type NULLS FIRST""",
        "circular_type_stats": _with(RAW, CIRC) + """
SELECT event_type, count(*) AS total, avg(word_count) AS avg_words, avg(char_count) AS avg_chars
FROM circulars GROUP BY event_type ORDER BY total DESC, event_type NULLS FIRST""",
        "recent_long_circulars": _with(RAW, CIRC) + """
SELECT circular_id, event_type, subject, word_count,
       CAST(length(document_text) AS INTEGER) AS doc_text_length
FROM circulars WHERE word_count > 50
ORDER BY created_on DESC NULLS LAST, partition, "offset" LIMIT 20""",
        "circulars_for_event": _with(RAW, CIRC) + """
SELECT circular_id, subject, submitter_name, created_on, partition, "offset"
FROM circulars WHERE event_id = 'S240615kq'
ORDER BY created_on NULLS FIRST, partition, "offset\"""",
        "retrieval_candidates": _with(RAW, CIRC) + """
SELECT circular_id, document_text, word_count, char_count, partition, "offset"
FROM circulars WHERE event_type = 'GRB' AND word_count > 50
ORDER BY created_on DESC NULLS LAST, partition, "offset" LIMIT 100""",
        "token_estimates": _with(RAW, CIRC) + """
SELECT circular_id, subject, word_count, char_count,
       CAST((char_count + 2) // 4 AS BIGINT) AS estimated_tokens, partition, "offset"
FROM circulars WHERE char_count IS NOT NULL
ORDER BY char_count DESC, partition, "offset" LIMIT 10""",
        "notice_mission_counts": _with(RAW, NOT) + """
SELECT mission_name, messenger, count(*) AS total FROM notices
GROUP BY ALL ORDER BY total DESC, mission_name NULLS FIRST, messenger NULLS FIRST""",
        "notice_tense_counts": _with(RAW, NOT) + """
SELECT mission_name, messenger, alert_tense, count(*) AS total FROM notices
GROUP BY ALL ORDER BY total DESC, mission_name NULLS FIRST, messenger NULLS FIRST,
         alert_tense NULLS FIRST""",
        "latest_real_notices": _with(RAW, NOT) + """
SELECT notice_id, mission_name, alert_type, trigger_time, ra, dec, topic, partition, "offset"
FROM notices WHERE alert_tense = 'real'
ORDER BY trigger_time DESC NULLS LAST, topic, partition, "offset" LIMIT 20""",
        "high_energy_neutrinos": _with(RAW, NOT) + """
SELECT notice_id, mission_name, nu_energy, p_astro, ra, dec, topic, partition, "offset"
FROM notices WHERE messenger = 'Neutrino' AND nu_energy > 100
ORDER BY nu_energy DESC, topic, partition, "offset\"""",
        "sky_box_search": _with(RAW, NOT) + """
SELECT notice_id, mission_name, ra, dec, ra_dec_error, topic, partition, "offset"
FROM notices WHERE dec BETWEEN 15 AND 30 AND ra BETWEEN 290 AND 310""",
        "joint_detections": _with(RAW, NOT) + """
SELECT notice_id, list_sort(list(DISTINCT mission_name) FILTER (WHERE mission_name IS NOT NULL))
         AS missions, min(trigger_time) AS first_trigger
FROM notices WHERE notice_id IS NOT NULL AND notice_id <> ''
GROUP BY notice_id
HAVING bool_or(mission_name = 'Swift') AND bool_or(mission_name = 'Fermi')""",
        "significant_gw_alerts": _with(RAW, GW) + """
SELECT superevent_id, significant, far, prob_has_ns, prob_has_remnant
FROM gw_alerts WHERE significant""",
        "likely_bns_alerts": _with(RAW, GW) + """
SELECT superevent_id, alert_type, time_created, prob_bns, partition, "offset"
FROM gw_alerts WHERE prob_bns > 0.9""",
        "gw_instrument_check": _with(RAW, GW) + """
SELECT instruments, topic FROM gw_alerts
WHERE contains(instruments, '[') OR contains(instruments, '"') LIMIT 5""",
    }
