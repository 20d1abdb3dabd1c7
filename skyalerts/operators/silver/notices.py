"""JSON notices of the mission streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import bare_id, decode_utf8, iso_to_timestamp, labelled_document, topic_part
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, is_json_object, of_family, silver_ts, to_double, to_int

# Every field is read as text first: numbers written as strings, "n/a" and
# lists then go through one typed conversion in which bad values become NULL.
_STRING_FIELDS = ["mission", "instrument", "messenger", "pipeline", "alert_type", "alert_tense"]
_TIME_FIELDS = ["trigger_time", "alert_datetime"]
_DOUBLE_FIELDS = ["ra", "dec", "ra_dec_error", "containment_probability", "nu_energy",
                  "p_astro", "luminosity_distance"]
_INT_FIELDS = ["n_events"]
NOTICE_SCHEMA = ", ".join(
    f"{f} STRING" for f in ["id", "event_name", *_STRING_FIELDS, *_TIME_FIELDS,
                            *_DOUBLE_FIELDS, *_INT_FIELDS])


def notice_columns(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    rows = (of_family(raw, "notice", layout)
            .withColumn("notice_json", decode_utf8(F.col("value")))
            .withColumn("_ok", F.coalesce(is_json_object(F.col("notice_json")), F.lit(False)))
            .withColumn("_p", F.when(F.col("_ok"),
                                     F.from_json(F.col("notice_json"), NOTICE_SCHEMA))))
    p = F.col("_p")
    v = F.coalesce(p["id"], p["event_name"])
    # A text that only looks like a list is one value; this second reading tells them apart.
    listed = F.from_json(F.col("notice_json"), "id ARRAY<STRING>, event_name ARRAY<STRING>")
    values = F.when(p["id"].isNotNull(), listed["id"]).otherwise(listed["event_name"])
    ids = (F.when(v.isNull(), F.lit(None).cast("array<string>"))
           .when(F.json_array_length(v).isNotNull(), F.coalesce(values, F.array(v)))
           .otherwise(F.array(v)))
    mission_name = p["mission"]
    ra, dec = to_double(p["ra"]), to_double(p["dec"])
    return rows.select(
        "message_key", "notice_json",
        topic_part(F.col("topic"), 3).alias("mission"),
        bare_id(v).alias("notice_id"),
        ids.alias("notice_ids"),
        mission_name.alias("mission_name"),
        *[p[f].alias(f) for f in _STRING_FIELDS if f != "mission"],
        *[iso_to_timestamp(p[f]).alias(f) for f in _TIME_FIELDS],
        ra.alias("ra"), dec.alias("dec"),
        *[to_double(p[f]).alias(f) for f in _DOUBLE_FIELDS if f not in ("ra", "dec")],
        *[to_int(p[f]).alias(f) for f in _INT_FIELDS],
        F.char_length(F.col("notice_json")).alias("json_length"),
        F.when(~F.col("_ok"), F.lit("not a JSON object")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    ).withColumn("document_text", labelled_document([
        ("MISSION", F.col("mission_name")), ("MESSENGER", F.col("messenger")),
        ("TYPE", F.col("alert_type")), ("ID", F.col("notice_id")),
        ("RA", F.col("ra")), ("DEC", F.col("dec"))]))


NOTICE_COLUMNS = ["message_key", "notice_json", "mission", "notice_id", "notice_ids",
                  "mission_name", "instrument", "messenger", "pipeline", "alert_type",
                  "alert_tense", "trigger_time", "alert_datetime", "ra", "dec", "ra_dec_error",
                  "containment_probability", "n_events", "nu_energy", "p_astro",
                  "luminosity_distance", "json_length", "document_text", "parse_error",
                  "topic", "partition", "offset", "kafka_timestamp", "silver_ts"]


def parse_notices(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Identity, mission, messenger, times, position and physics fields of each notice.

    ``notice_id`` is the JSON text of ``id`` (else ``event_name``) stripped of
    leading ``[``/``"`` and trailing ``]``/``"``; ``notice_ids`` holds its
    values one by one.  ``mission`` is the topic's third part and
    ``mission_name`` the JSON ``mission``.  Text that is not a JSON object keeps
    its row with ``parse_error`` set.
    """
    return notice_columns(raw, layout).select(*NOTICE_COLUMNS)


# Reference SQL (DuckDB): the notices table as a common table expression named
# ``notices``, computed from the ``raw`` expression.
NOTICES_CTE_SQL = r"""not_src AS (
    SELECT decode(value) AS notice_json, topic, partition, "offset", kafka_timestamp
    FROM raw WHERE starts_with(topic, 'relay.notices.')
), not_ok AS (
    SELECT *, coalesce(CASE WHEN json_valid(notice_json)
                            THEN json_type(notice_json) = 'OBJECT' END, false) AS ok
    FROM not_src
), not_v AS (
    SELECT *, CASE WHEN ok THEN coalesce(json_extract_string(notice_json, '$.id'),
                                         json_extract_string(notice_json, '$.event_name')) END AS v
    FROM not_ok
), notices AS (
    SELECT notice_json, split_part(topic, '.', 3) AS mission,
        regexp_replace(regexp_replace(v, '^[\["]+', ''), '[\]"]+$', '') AS notice_id,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.mission') END AS mission_name,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.instrument') END AS instrument,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.messenger') END AS messenger,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.pipeline') END AS pipeline,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.alert_type') END AS alert_type,
        CASE WHEN ok THEN json_extract_string(notice_json, '$.alert_tense') END AS alert_tense,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.trigger_time') AS TIMESTAMPTZ) END
            AS trigger_time,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.ra') AS DOUBLE) END AS ra,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.dec') AS DOUBLE) END AS dec,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.ra_dec_error') AS DOUBLE) END
            AS ra_dec_error,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.nu_energy') AS DOUBLE) END
            AS nu_energy,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(notice_json, '$.p_astro') AS DOUBLE) END AS p_astro,
        topic, partition, "offset", kafka_timestamp
    FROM not_v
)"""
