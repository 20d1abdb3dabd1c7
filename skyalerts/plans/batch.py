"""Batch jobs over a folder of input tables: parsing, gold roll-ups and reports.

Every job reads the whole of its input tables; family tables are parsed from
the raw table in the same plan, so each job's work grows with its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents, gold, monitoring, quality, reports
from ..operators.routing import topic_routing
from ..operators.silver import packets as packet_ops
from ..session import allow_long_texts, new_workspace
from . import inputs


def _fam(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return inputs.family(spark, base_dir, table)


# --- routing and parsing ------------------------------------------------------

def topic_routing_job(spark, base_dir):
    """Every distinct broker record with its message family (NULL when unsubscribed)."""
    return topic_routing(inputs.messages(spark, base_dir))


def raw_messages_job(spark, base_dir):
    """The raw table in batch: subscribed topics, each record once."""
    return inputs.raw(spark, base_dir)


def parse_text_alerts_job(spark, base_dir):
    """Plain-text alerts with title, notice type and notice date headers."""
    return inputs.whole_family(spark, base_dir, "text_alerts")


def parse_voevents_job(spark, base_dir):
    """XML alerts with identifier, role, date, concept, description and document."""
    return inputs.whole_family(spark, base_dir, "voevents")


def parse_packets_compact_job(spark, base_dir):
    """Binary packets decoded with the short five-field rule."""
    return packet_ops.parse_packets_compact(inputs.raw(spark, base_dir))


def parse_packets_full_job(spark, base_dir):
    """Binary packets fully decoded: type name, burst time, scaled position, flags."""
    return inputs.whole_family(spark, base_dir, "packets")


def packet_type_catalog_job(spark, base_dir):
    """Decoded packets with the mission family and status of their type."""
    return packet_ops.packet_type_catalog(_fam(spark, base_dir, "packets"))


def parse_notices_job(spark, base_dir):
    """JSON notices with identity, mission, times, position and physics fields."""
    return inputs.whole_family(spark, base_dir, "notices")


def parse_circulars_job(spark, base_dir):
    """Circulars with submitter parts, creation time, event class and text sizes."""
    return inputs.whole_family(spark, base_dir, "circulars")


def parse_gw_alerts_job(spark, base_dir):
    """Gravitational-wave alerts flattened to times, significance and probabilities."""
    return inputs.whole_family(spark, base_dir, "gw_alerts")


def parse_heartbeats_job(spark, base_dir):
    """Heartbeat payloads as text."""
    return inputs.whole_family(spark, base_dir, "heartbeats")


def payload_errors_job(spark, base_dir):
    """Records per family and error kind whose payload could not be decoded or parsed."""
    return quality.payload_errors(inputs.messages(spark, base_dir))


# --- gold -----------------------------------------------------------------------

def gold_refresh_job(spark, base_dir):
    """Coded event table, as stored: narrative per event joined to every alert of the event.

    Whoever writes these rows again needs the session's settings for long texts.
    """
    allow_long_texts(spark)
    return gold.store_gold_refresh(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "gw_alerts"),
                                   f"{new_workspace(spark, 'gold')}/gold_events")


def event_summary_job(spark, base_dir):
    """Stored gold table: one retrieval document per event."""
    return gold.event_summary(_fam(spark, base_dir, "circulars"), _fam(spark, base_dir, "gw_alerts"),
                              _fam(spark, base_dir, "notices"))


def gold_preview_job(spark, base_dir):
    """Five rows of the event summary."""
    return reports.gold_preview(event_summary_job(spark, base_dir))


# --- reports ----------------------------------------------------------------------

def topic_volume_job(spark, base_dir):
    """Records per topic with first and last record time."""
    return reports.topic_volume(inputs.raw(spark, base_dir))


def packet_type_counts_job(spark, base_dir):
    """Packets per type name and code, most frequent first."""
    return reports.packet_type_counts(_fam(spark, base_dir, "packets"))


def unknown_packet_types_job(spark, base_dir):
    """Packets whose type code is not in the catalogue, per name."""
    return reports.unknown_packet_types(_fam(spark, base_dir, "packets"))


def packet_parse_errors_job(spark, base_dir):
    """Packets per parse error text."""
    return reports.packet_parse_errors(_fam(spark, base_dir, "packets"))


def packet_preview_job(spark, base_dir):
    """Five decoded packets."""
    return reports.packet_preview(_fam(spark, base_dir, "packets"))


def circular_preview_job(spark, base_dir):
    """Ten circulars with derived class, sizes and submitter."""
    return reports.circular_preview(_fam(spark, base_dir, "circulars"))


def circular_type_stats_job(spark, base_dir):
    """Per event class: circulars, mean words and mean characters."""
    return reports.circular_type_stats(_fam(spark, base_dir, "circulars"))


def recent_long_circulars_job(spark, base_dir):
    """The twenty newest circulars of more than fifty words."""
    return reports.recent_long_circulars(_fam(spark, base_dir, "circulars"))


def circulars_for_event_job(spark, base_dir):
    """One event's circulars, oldest first."""
    return reports.circulars_for_event(_fam(spark, base_dir, "circulars"))


def retrieval_candidates_job(spark, base_dir):
    """Newest long circulars of one event class as retrieval documents."""
    return reports.retrieval_candidates(_fam(spark, base_dir, "circulars"))


def token_estimates_job(spark, base_dir):
    """Longest circulars with tokens estimated at four characters each."""
    return reports.token_estimates(_fam(spark, base_dir, "circulars"))


def notice_preview_job(spark, base_dir):
    """Ten notices with mission, identifier, position and document."""
    return reports.notice_preview(_fam(spark, base_dir, "notices"))


def notice_tense_counts_job(spark, base_dir):
    """Notices per mission name, messenger and tense."""
    return reports.notice_tense_counts(_fam(spark, base_dir, "notices"))


def notice_mission_counts_job(spark, base_dir):
    """Notices per mission name and messenger."""
    return reports.notice_mission_counts(_fam(spark, base_dir, "notices"))


def localized_notices_job(spark, base_dir):
    """Twenty notices that carry both coordinates."""
    return reports.localized_notices(_fam(spark, base_dir, "notices"))


def neutrino_notices_job(spark, base_dir):
    """Ten neutrino notices with physics fields."""
    return reports.neutrino_notices(_fam(spark, base_dir, "notices"))


def latest_real_notices_job(spark, base_dir):
    """The most recent real notices by trigger time."""
    return reports.latest_real_notices(_fam(spark, base_dir, "notices"))


def high_energy_neutrinos_job(spark, base_dir):
    """Neutrino notices above an energy, highest first."""
    return reports.high_energy_neutrinos(_fam(spark, base_dir, "notices"))


def sky_box_search_job(spark, base_dir):
    """Notices inside a right-ascension and declination box."""
    return reports.sky_box_search(_fam(spark, base_dir, "notices"))


def joint_detections_job(spark, base_dir):
    """Event ids reported by every mission of a set."""
    return reports.joint_detections(_fam(spark, base_dir, "notices"))


def gw_preview_job(spark, base_dir):
    """Ten alerts that have a superevent id."""
    return reports.gw_preview(_fam(spark, base_dir, "gw_alerts"))


def gw_instrument_check_job(spark, base_dir):
    """Alerts whose instrument list kept brackets or quotes (none expected)."""
    return reports.gw_instrument_check(_fam(spark, base_dir, "gw_alerts"))


def significant_gw_alerts_job(spark, base_dir):
    """Significant alerts with false-alarm rate and neutron-star properties."""
    return reports.significant_gw_alerts(_fam(spark, base_dir, "gw_alerts"))


def likely_bns_alerts_job(spark, base_dir):
    """Alerts whose binary-neutron-star probability exceeds a threshold."""
    return reports.likely_bns_alerts(_fam(spark, base_dir, "gw_alerts"))


def text_preview_job(spark, base_dir):
    """Five text alerts that have a title."""
    return reports.text_preview(_fam(spark, base_dir, "text_alerts"))


def voevent_preview_job(spark, base_dir):
    """Five XML alerts."""
    return reports.voevent_preview(_fam(spark, base_dir, "voevents"))


def text_type_counts_job(spark, base_dir):
    """Text alerts per event type from the topic."""
    return reports.text_type_counts(_fam(spark, base_dir, "text_alerts"))


def voevent_type_counts_job(spark, base_dir):
    """XML alerts per event type from the topic."""
    return reports.voevent_type_counts(_fam(spark, base_dir, "voevents"))


def heartbeat_span_job(spark, base_dir):
    """Number of heartbeats with first and last time."""
    return reports.heartbeat_span(_fam(spark, base_dir, "heartbeats"))


def silver_row_counts_job(spark, base_dir):
    """Rows of the seven family tables (parsed in batch), largest first."""
    return reports.silver_row_counts(inputs.raw(spark, base_dir))


# --- quality and monitoring ------------------------------------------------------------

def duplicate_messages_job(spark, base_dir):
    """Payloads delivered at two or more broker positions of a topic."""
    return quality.duplicate_messages(inputs.messages(spark, base_dir))


def offset_audit_job(spark, base_dir):
    """Missing and re-delivered offsets of every topic partition, to reveal lost records."""
    return quality.offset_audit(inputs.messages(spark, base_dir))


def retrieval_corpus_job(spark, base_dir):
    """Every distinct document of the message families, ready to be embedded."""
    return documents.retrieval_corpus({t: _fam(spark, base_dir, t) for t in documents.EVENT_COLUMNS})


def run_history_job(spark, base_dir):
    """Start, duration, outcome, rows written and failed flows of every refresh run."""
    return monitoring.run_history(inputs.table(spark, base_dir, "run_log"))


def late_records_job(spark, base_dir):
    """Late records of every topic (subscribed or not), each broker record once."""
    from ..operators.routing import distinct_records
    return quality.late_records(distinct_records(inputs.messages(spark, base_dir)))


def heartbeat_gaps_job(spark, base_dir):
    """Gaps longer than an hour between consecutive heartbeats."""
    return quality.heartbeat_gaps(_fam(spark, base_dir, "heartbeats"))


def latest_run_flow_rows_job(spark, base_dir):
    """Output rows the newest run reported, per flow and status."""
    return monitoring.latest_run_flow_rows(inputs.table(spark, base_dir, "run_log"))


def event_narratives_job(spark, base_dir):
    """Per event: circular count, first and last creation time and the joined narrative."""
    return gold.event_narratives(_fam(spark, base_dir, "circulars"))


def latest_run_job(spark, base_dir):
    """The update id of the newest run in the run log."""
    return monitoring.latest_run(inputs.table(spark, base_dir, "run_log"))


def latest_run_table_rows_job(spark, base_dir):
    """Rows the newest run wrote per table (flow names cut to their last part)."""
    return monitoring.latest_run_table_rows(inputs.table(spark, base_dir, "run_log"))


def topic_subscription_job(spark, base_dir):
    """Broker records of the subscribed topics (heartbeat included), as delivered."""
    from ..topics import subscribed
    from pyspark.sql import functions as F
    return inputs.messages(spark, base_dir).filter(subscribed(F.col("topic")))
