"""XML classic alerts (VOEvent documents)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.text import decode_utf8, iso_to_timestamp, labelled_document, topic_part
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, of_family, silver_ts

# Only the parts that the table uses are declared; repeatable elements are
# arrays so the first occurrence can be taken.  Namespaces are ignored, so
# ``voe:VOEvent``, a default namespace and no namespace read alike.
VOEVENT_SCHEMA = (
    "_ivorn STRING, _role STRING, Who ARRAY<STRUCT<Date: ARRAY<STRING>>>, "
    "How ARRAY<STRUCT<Description: ARRAY<STRING>>>, "
    "Why STRUCT<Inference: ARRAY<STRUCT<Concept: ARRAY<STRING>>>>, "
    "_corrupt_record STRING"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreNamespace": "true"}

# The root element's start, after a declaration, a document type and comments:
# group 1 is its name with the prefix, group 2 without.
_ASIDE = r"(?:<\?.*?\?>\s*|<!--.*?-->\s*)*"
_DOCTYPE = r"(?:<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>\s*)?"
_ROOT = rf"(?s)^\s*{_ASIDE}{_DOCTYPE}{_ASIDE}<((?:[\w.\-]+:)?([\w.\-]+))"
# What may stand before the root element; group 1 is the document type, whose entities the root may use.
_PROLOG = rf"(?s)^\s*{_ASIDE}({_DOCTYPE})"
# The document inside an element of our own, whose children are then its top-level elements.
_OUTER = "whole-document"
_TOP_LEVEL_SCHEMA = "xs_any ARRAY<STRING>, _VALUE STRING, _corrupt_record STRING"


def has_one_root(xml: Column) -> Column:
    """True when the text holds a single top-level element, whatever its name, and no text beside it."""
    inside = F.concat(F.regexp_replace(xml, _PROLOG, f"$1<{_OUTER}>"), F.lit(f"</{_OUTER}>"))
    top = F.from_xml(inside, _TOP_LEVEL_SCHEMA, XML_OPTIONS)
    return (top["_corrupt_record"].isNull() & top["_VALUE"].isNull()
            & (F.coalesce(F.size(top["xs_any"]), F.lit(0)) == 1) & ~F.contains(xml, F.lit(f"</{_OUTER}")))


def well_formed(xml: Column, parsed: Column) -> Column:
    """True when the text is one XML document, given what ``from_xml`` made of it."""
    return xml.isNotNull() & parsed.isNotNull() & parsed["_corrupt_record"].isNull() & has_one_root(xml)


def is_voevent_xml(xml: Column) -> Column:
    """True when the parser of this table can read the text."""
    return well_formed(xml, F.from_xml(xml, VOEVENT_SCHEMA, XML_OPTIONS))


def _first(lists: Column) -> Column:
    """The first text of repeated elements, some of which may lack it."""
    return F.try_element_at(F.flatten(F.filter(lists, lambda x: x.isNotNull())), F.lit(1))


def voevent_columns(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT,
                    document_style: str = "labelled") -> DataFrame:
    rows = (of_family(raw, "voevent", layout)
            .withColumn("voevent_xml", decode_utf8(F.col("value")))
            .withColumn("_p", F.from_xml(F.col("voevent_xml"), VOEVENT_SCHEMA, XML_OPTIONS)))
    p = F.col("_p")
    ok = well_formed(F.col("voevent_xml"), p)
    root = F.regexp_extract(F.col("voevent_xml"), _ROOT, 2)
    is_voevent = root == F.lit("VOEvent")
    ivorn = F.when(ok, F.when(is_voevent, F.coalesce(p["_ivorn"], F.lit(""))).otherwise(F.lit("")))
    role = F.when(ok, F.when(is_voevent, F.coalesce(p["_role"], F.lit(""))).otherwise(F.lit("")))
    date_text = F.when(ok, _first(p["Who"]["Date"]))
    concept = F.when(ok, _first(p["Why"]["Inference"]["Concept"]))
    description = F.when(ok, _first(p["How"]["Description"]))
    return rows.select(
        "message_key", "voevent_xml",
        topic_part(F.col("topic"), 4).alias("event_type"),
        ivorn.alias("ivorn"), role.alias("role"),
        iso_to_timestamp(date_text).alias("voevent_date"),
        concept.alias("concept"), description.alias("description"),
        (F.concat_ws(" | ", F.lit("ID"), ivorn) if document_style == "compact" else
         labelled_document([("ID", ivorn), ("ROLE", role), ("DATE", date_text),
                            ("CONCEPT", concept), ("DESCRIPTION", description)]))
        .alias("document_text"),
        F.when(~ok | F.col("voevent_xml").isNull(), F.lit("malformed XML")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    )


def parse_voevents(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT,
                   document_style: str = "labelled") -> DataFrame:
    """Identifier, role, date, concept, description and a labelled document per XML alert.

    ``ivorn`` and ``role`` are root attributes when the root is ``VOEvent``
    (``''`` otherwise); malformed XML keeps its row with ``parse_error`` set.
    ``document_style="compact"`` gives the short ``ID | <ivorn>`` document.
    """
    return voevent_columns(raw, layout, document_style)
