"""JSON bulletins (circulars) written by observers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.text import count_words, decode_utf8, labelled, strip
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, is_json_object, millis_to_timestamp, of_family, silver_ts

CIRCULAR_SCHEMA = ("circularId STRING, eventId STRING, subject STRING, body STRING, "
                   "submitter STRING, submittedHow STRING, createdOn STRING")


def event_class(event_id: Column) -> Column:
    """Event class from its name: ``GW`` for S or MS + six digits + letters, else the leading letters."""
    gw = event_id.rlike(r"^M?S\d{6}[A-Za-z]+\z")
    lead = F.regexp_extract(event_id, r"^[A-Za-z]+", 0)
    return F.when(gw, F.lit("GW")).when(lead != "", lead)


def _document(p, name, body, style: str) -> Column:
    if style == "compact":
        # The short form: the label, then the subject on its own line.
        return F.concat_ws("\n", F.lit("SUBJECT: "), p["subject"], F.lit("---"), body)
    return F.concat_ws("\n", labelled("SUBJECT", p["subject"]), labelled("EVENT", p["eventId"]),
                       labelled("AUTHOR", name), F.lit("---"), body)


def circular_columns(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT,
                     document_style: str = "labelled") -> DataFrame:
    rows = (of_family(raw, "circular", layout)
            .withColumn("circular_json", decode_utf8(F.col("value")))
            .withColumn("_ok", F.coalesce(is_json_object(F.col("circular_json")), F.lit(False)))
            .withColumn("_p", F.when(F.col("_ok"),
                                     F.from_json(F.col("circular_json"), CIRCULAR_SCHEMA))))
    p = F.col("_p")
    submitter = p["submitter"]
    has_lt = F.instr(submitter, "<") > 0
    name = strip(F.substring_index(submitter, "<", 1))
    email = F.when(has_lt, strip(F.regexp_extract(submitter, r"(?s)<([^>]*)", 1)))
    created = millis_to_timestamp(p["createdOn"])
    body = p["body"]
    return rows.select(
        "message_key", "circular_json",
        p["circularId"].try_cast("int").alias("circular_id"),
        p["eventId"].alias("event_id"),
        event_class(p["eventId"]).alias("event_type"),
        p["subject"].alias("subject"),
        body.alias("body"),
        submitter.alias("submitter"),
        name.alias("submitter_name"),
        email.alias("submitter_email"),
        p["submittedHow"].alias("submitted_how"),
        created.alias("created_on"),
        count_words(body).cast("int").alias("word_count"),
        F.char_length(body).cast("int").alias("char_count"),
        F.when(F.col("_ok"), _document(p, name, body, document_style)).alias("document_text"),
        F.when(~F.col("_ok"), F.lit("not a JSON object")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    )


CIRCULAR_COLUMNS = ["message_key", "circular_json", "circular_id", "event_id", "event_type",
                    "subject", "body", "submitter", "submitter_name", "submitter_email",
                    "submitted_how", "created_on", "word_count", "char_count", "document_text",
                    "parse_error", "topic", "partition", "offset", "kafka_timestamp", "silver_ts"]


def parse_circulars(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT,
                    document_style: str = "labelled") -> DataFrame:
    """Id, event, subject, body, submitter parts, creation time, class, sizes and a document.

    Republished or corrected copies stay separate rows.  The submitter
    ``Name at Place <email>`` splits at the first ``<``.  The document is the
    lines ``SUBJECT:``, ``EVENT:``, ``AUTHOR:``, ``---`` and the body, NULL
    lines left out.  ``document_style="compact"`` gives the short form
    ``SUBJECT: `` / subject / ``---`` / body instead.
    """
    return circular_columns(raw, layout, document_style).select(*CIRCULAR_COLUMNS)


# Reference SQL (DuckDB): the circulars table as a common table expression
# named ``circulars``, computed from the ``raw`` expression.
CIRCULARS_CTE_SQL = r"""circ_src AS (
    SELECT decode(value) AS circular_json, topic, partition, "offset", kafka_timestamp
    FROM raw WHERE topic = 'relay.circulars'
), circ_ok AS (
    SELECT *, coalesce(CASE WHEN json_valid(circular_json)
                            THEN json_type(circular_json) = 'OBJECT' END, false) AS ok
    FROM circ_src
), circ_fields AS (
    SELECT *,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(circular_json, '$.circularId') AS INTEGER) END
            AS circular_id,
        CASE WHEN ok THEN json_extract_string(circular_json, '$.eventId') END AS event_id,
        CASE WHEN ok THEN json_extract_string(circular_json, '$.subject') END AS subject,
        CASE WHEN ok THEN json_extract_string(circular_json, '$.body') END AS body,
        CASE WHEN ok THEN json_extract_string(circular_json, '$.submitter') END AS submitter,
        CASE WHEN ok THEN json_extract_string(circular_json, '$.submittedHow') END AS submitted_how,
        CASE WHEN ok THEN epoch_ms(TRY_CAST(json_extract_string(circular_json, '$.createdOn') AS BIGINT))
            END AS created_on
    FROM circ_ok
), circulars AS (
    SELECT circular_json, circular_id, event_id,
        CASE WHEN regexp_full_match(event_id, 'M?S[0-9]{6}[A-Za-z]+') THEN 'GW'
             ELSE nullif(regexp_extract(event_id, '^[A-Za-z]+', 0), '') END AS event_type,
        subject, body, submitter,
        regexp_replace(split_part(submitter, '<', 1), '^\s+|\s+$', '', 'g') AS submitter_name,
        CASE WHEN contains(submitter, '<')
             THEN regexp_replace(regexp_extract(submitter, '<([^>]*)', 1), '^\s+|\s+$', '', 'g') END
            AS submitter_email,
        submitted_how, created_on,
        CAST(len(regexp_extract_all(body, '\S+')) AS INTEGER) AS word_count,
        CAST(length(body) AS INTEGER) AS char_count,
        CASE WHEN ok THEN concat_ws(chr(10), 'SUBJECT: ' || subject, 'EVENT: ' || event_id,
            'AUTHOR: ' || regexp_replace(split_part(submitter, '<', 1), '^\s+|\s+$', '', 'g'),
            '---', body) END AS document_text,
        topic, partition, "offset", kafka_timestamp
    FROM circ_fields
)"""
