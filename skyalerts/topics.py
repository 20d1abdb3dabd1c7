"""Topic layout of the alert broker and the seven message families.

A family is decided by the topic alone: four families by topic prefix, three
by exact topic name.  The layout is a value, so a deployment whose broker uses
another network prefix passes its own ``TopicLayout``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Family name -> table name of the parsed family.
FAMILY_TABLES = {
    "text": "text_alerts",
    "voevent": "voevents",
    "binary": "packets",
    "notice": "notices",
    "circular": "circulars",
    "gw_alert": "gw_alerts",
    "heartbeat": "heartbeats",
}

SILVER_TABLES = tuple(FAMILY_TABLES.values())


@dataclass(frozen=True)
class TopicLayout:
    """Topic names of one broker deployment."""

    text_prefix: str = "relay.classic.text."
    voevent_prefix: str = "relay.classic.voevent."
    binary_prefix: str = "relay.classic.binary."
    notice_prefix: str = "relay.notices."
    circular_topic: str = "relay.circulars"
    gw_alert_topic: str = "igwn.gwalert"
    heartbeat_topic: str = "relay.heartbeat"

    def prefixes(self) -> dict[str, str]:
        return {
            "text": self.text_prefix,
            "voevent": self.voevent_prefix,
            "binary": self.binary_prefix,
            "notice": self.notice_prefix,
        }

    def exact(self) -> dict[str, str]:
        return {
            "circular": self.circular_topic,
            "gw_alert": self.gw_alert_topic,
            "heartbeat": self.heartbeat_topic,
        }

    def subscribe_pattern(self, include_heartbeat: bool = True) -> str:
        """Java regex for Kafka ``subscribePattern`` covering the subscribed topics."""
        parts = [_regex_quote(p) + ".*" for p in self.prefixes().values()]
        parts += [
            _regex_quote(t)
            for fam, t in self.exact().items()
            if include_heartbeat or fam != "heartbeat"
        ]
        return "|".join(parts)


DEFAULT_LAYOUT = TopicLayout()


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


def family_of(topic: Column, layout: TopicLayout = DEFAULT_LAYOUT) -> Column:
    """Family of a record from its topic; NULL for a topic that is not subscribed.

    Case-sensitive; prefixes are tested with ``startswith`` and the three exact
    topics with equality, so ``relay.heartbeat2`` or ``igwn.gwalert.test`` fall out.
    """
    expr = None
    for fam, prefix in layout.prefixes().items():
        cond = topic.startswith(prefix)
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    for fam, name in layout.exact().items():
        expr = expr.when(topic == F.lit(name), F.lit(fam))
    return expr.otherwise(F.lit(None).cast("string"))


def family_filter(topic: Column, family: str, layout: TopicLayout = DEFAULT_LAYOUT) -> Column:
    """Predicate for one family, written so Parquet can push it down."""
    if family in layout.prefixes():
        return topic.startswith(layout.prefixes()[family])
    return topic == F.lit(layout.exact()[family])


def subscribed(topic: Column, include_heartbeat: bool = True,
               layout: TopicLayout = DEFAULT_LAYOUT) -> Column:
    """Predicate for the subscribed topics (all families, heartbeat optional)."""
    fams = [f for f in FAMILY_TABLES if include_heartbeat or f != "heartbeat"]
    cond = None
    for fam in fams:
        c = family_filter(topic, fam, layout)
        cond = c if cond is None else (cond | c)
    return cond
