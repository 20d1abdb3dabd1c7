"""Jobs paired with their reference SQL, for comparison tests."""

from __future__ import annotations

from skyalerts.operators import  quality
from skyalerts.plans import analytics, batch

PACKET_COLS = ["pkt_type", "pkt_type_name", "pkt_sernum", "trig_num", "burst_tjd", "burst_sod_centi",
               "burst_datetime", "burst_ts", "burst_ra_deg", "burst_dec_deg", "burst_error_deg",
               "trigger_id", "misc", "parse_error", "topic", "partition", "offset", "kafka_timestamp"]

# name -> columns compared (None: all); jobs with processing-time columns list the others.
COLUMNS = {
    "parse_packets_full": PACKET_COLS,
    "parse_packets_compact": ["pkt_type", "trig_num", "ra", "dec", "parse_error", "topic", "partition",
                              "offset", "kafka_timestamp"],
    "gold_refresh": ["event_id", "circular_count", "last_date", "alert_type", "scientific_narrative"],
    "event_summary": ["event_id", "event_time", "circular_count", "last_date", "alert_type",
                      "scientific_narrative"],
}

# Jobs whose row order is part of the result.
ORDERED = {"topic_volume", "text_type_counts", "voevent_type_counts", "circular_type_stats",
           "recent_long_circulars", "circulars_for_event", "retrieval_candidates", "token_estimates",
           "notice_mission_counts", "notice_tense_counts", "latest_real_notices",
           "high_energy_neutrinos", "packet_type_counts", "silver_row_counts", "active_teams"}


def job(name: str):
    fn = getattr(batch, f"{name}_job", None) or getattr(analytics, f"{name}_job")
    return fn
