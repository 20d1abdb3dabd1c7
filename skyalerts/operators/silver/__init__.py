"""Family parsers: raw records of one family -> one typed table.

Each parser takes raw-table rows (``message_key, value, topic, partition,
offset, kafka_timestamp``), keeps its family by topic, and returns one row per
input row.  A payload that cannot be decoded or parsed keeps its row with
``parse_error`` set; no parser ever fails on bad input.
"""

from .circulars import parse_circulars
from .gw_alerts import parse_gw_alerts
from .heartbeats import parse_heartbeats
from .notices import parse_notices
from .packets import parse_packets_compact, parse_packets_full
from .text_alerts import parse_text_alerts
from .voevents import parse_voevents

# Table name -> parser of the stored family table.
FAMILY_PARSERS = {
    "text_alerts": parse_text_alerts,
    "voevents": parse_voevents,
    "packets": parse_packets_full,
    "notices": parse_notices,
    "circulars": parse_circulars,
    "gw_alerts": parse_gw_alerts,
    "heartbeats": parse_heartbeats,
}

__all__ = ["FAMILY_PARSERS", "parse_circulars", "parse_gw_alerts", "parse_heartbeats",
           "parse_notices", "parse_packets_compact", "parse_packets_full",
           "parse_text_alerts", "parse_voevents"]
