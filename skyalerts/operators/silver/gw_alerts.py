"""Gravitational-wave alerts (nested JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import decode_utf8, iso_to_timestamp, labelled_document
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, is_json_object, of_family, silver_ts, to_double

GW_SCHEMA = (
    "superevent_id STRING, alert_type STRING, time_created STRING, urls STRUCT<gracedb: STRING>, "
    "event STRUCT<time: STRING, far: STRING, significant: STRING, instruments: ARRAY<STRING>, "
    "`group`: STRING, pipeline: STRING, "
    "classification: STRUCT<BNS: STRING, NSBH: STRING, BBH: STRING, Terrestrial: STRING>, "
    "properties: STRUCT<HasNS: STRING, HasRemnant: STRING>>"
)


def gw_columns(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    rows = (of_family(raw, "gw_alert", layout)
            .withColumn("gwalert_json", decode_utf8(F.col("value")))
            .withColumn("_ok", F.coalesce(is_json_object(F.col("gwalert_json")), F.lit(False)))
            .withColumn("_p", F.when(F.col("_ok"), F.from_json(F.col("gwalert_json"), GW_SCHEMA))))
    p = F.col("_p")
    e = p["event"]
    sig = e["significant"]
    significant = F.when(sig == "true", F.lit(True)).when(sig == "false", F.lit(False))
    out = rows.select(
        "message_key", "gwalert_json",
        p["superevent_id"].alias("superevent_id"),
        p["superevent_id"].alias("event_id"),
        p["alert_type"].alias("alert_type"),
        iso_to_timestamp(p["time_created"]).alias("time_created"),
        p["urls"]["gracedb"].alias("gracedb_url"),
        iso_to_timestamp(e["time"]).alias("event_time"),
        to_double(e["far"]).alias("far"),
        significant.alias("significant"),
        e["group"].alias("group"),
        e["pipeline"].alias("pipeline"),
        F.array_join(e["instruments"], ",").alias("instruments"),
        to_double(e["classification"]["BNS"]).alias("prob_bns"),
        to_double(e["classification"]["NSBH"]).alias("prob_nsbh"),
        to_double(e["classification"]["BBH"]).alias("prob_bbh"),
        to_double(e["classification"]["Terrestrial"]).alias("prob_terrestrial"),
        to_double(e["properties"]["HasNS"]).alias("prob_has_ns"),
        to_double(e["properties"]["HasRemnant"]).alias("prob_has_remnant"),
        F.when(~F.col("_ok"), F.lit("not a JSON object")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    )
    return out.withColumn("document_text", labelled_document([
        ("ID", F.col("superevent_id")), ("TYPE", F.col("alert_type")), ("GROUP", F.col("group")),
        ("PIPELINE", F.col("pipeline")), ("INSTRUMENTS", F.col("instruments")),
        ("SIGNIFICANT", F.col("significant")), ("URL", F.col("gracedb_url"))]))


GW_COLUMNS = ["message_key", "gwalert_json", "superevent_id", "event_id", "alert_type",
              "time_created", "gracedb_url", "event_time", "far", "significant", "group",
              "pipeline", "instruments", "prob_bns", "prob_nsbh", "prob_bbh", "prob_terrestrial",
              "prob_has_ns", "prob_has_remnant", "document_text", "parse_error", "topic",
              "partition", "offset", "kafka_timestamp", "silver_ts"]


def parse_gw_alerts(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Superevent, alert type, times, significance, instruments and probabilities per alert.

    Fields under ``event`` are NULL when it is null (retractions).  Instruments
    are joined by ``,`` in list order.  ``significant`` accepts JSON booleans and
    the strings ``"true"``/``"false"``.
    """
    return gw_columns(raw, layout).select(*GW_COLUMNS)


# Reference SQL (DuckDB): the alerts table as a common table expression named
# ``gw_alerts``, computed from the ``raw`` expression.
GW_ALERTS_CTE_SQL = r"""gw_src AS (
    SELECT decode(value) AS j, topic, partition, "offset", kafka_timestamp
    FROM raw WHERE topic = 'igwn.gwalert'
), gw_ok AS (
    SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS ok
    FROM gw_src
), gw_alerts AS (
    SELECT
        CASE WHEN ok THEN json_extract_string(j, '$.superevent_id') END AS superevent_id,
        CASE WHEN ok THEN json_extract_string(j, '$.superevent_id') END AS event_id,
        CASE WHEN ok THEN json_extract_string(j, '$.alert_type') END AS alert_type,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.time_created') AS TIMESTAMPTZ) END
            AS time_created,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.time') AS TIMESTAMPTZ) END
            AS event_time,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.far') AS DOUBLE) END AS far,
        CASE WHEN ok THEN (CASE json_extract_string(j, '$.event.significant')
                           WHEN 'true' THEN true WHEN 'false' THEN false END) END AS significant,
        CASE WHEN ok THEN array_to_string(TRY_CAST(json_extract(j, '$.event.instruments') AS VARCHAR[]), ',')
            END AS instruments,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.classification.BNS') AS DOUBLE) END
            AS prob_bns,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.classification.NSBH') AS DOUBLE) END
            AS prob_nsbh,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.classification.BBH') AS DOUBLE) END
            AS prob_bbh,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.properties.HasNS') AS DOUBLE) END
            AS prob_has_ns,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.event.properties.HasRemnant') AS DOUBLE) END
            AS prob_has_remnant,
        topic, partition, "offset", kafka_timestamp
    FROM gw_ok
)"""
