"""Gravitational-wave candidates ranked by their chance of an electromagnetic counterpart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import utc_date
from ..ordered import with_rank
from .events import LATEST, submitter_group
from .text_mining import category_of

FACTS = ["alert_type", "event_time", "prob_bns", "prob_nsbh", "prob_bbh", "prob_has_remnant"]
#: Categories of circulars that report an observation of the event.
OBSERVATIONS = ["detection", "upper_limit", "follow_up"]


def counterpart_candidates(gw_alerts: DataFrame, circulars: DataFrame, year: int = 2025) -> DataFrame:
    """The year's candidates that observers followed up, most promising first.

    A candidate's facts are those of its latest alert; retracted candidates
    are left out.  Candidates with a likely remnant come first, then those
    that are likely neutron-star mergers.  Circulars, detections and teams are
    counted once however often a circular was published.
    """
    latest = (gw_alerts.filter(F.col("superevent_id").isNotNull()).groupBy("superevent_id")
              .agg(F.max_by(F.struct(*FACTS), F.struct(*LATEST)).alias("l")).select("superevent_id", "l.*")
              .filter(~F.col("alert_type").eqNullSafe("RETRACTION") & (F.year(utc_date(F.col("event_time"))) == year)))
    seen = (circulars.filter(F.col("circular_id").isNotNull() & F.col("event_id").isNotNull())
            .select(F.col("event_id").alias("superevent_id"), "circular_id",
                    category_of(F.col("subject"), F.col("body")).alias("category"),
                    submitter_group(F.col("submitter_name")).alias("team"))
            .filter(F.col("category").isin(OBSERVATIONS))
            .groupBy("superevent_id")
            .agg(F.count_distinct("circular_id").alias("observations"),
                 F.count_distinct(F.when(F.col("category") == "detection", F.col("circular_id"))).alias("detections"),
                 F.count_distinct("team").alias("teams")))
    order = [F.col("prob_has_remnant").desc_nulls_last(), F.col("prob_bns").desc_nulls_last(), F.col("superevent_id")]
    return with_rank(latest.join(seen, "superevent_id"), order).select(
        F.col("rank").cast("int").alias("rank"), "superevent_id", *FACTS[1:], "observations", "detections", "teams")


def reference_sql() -> dict[str, str]:
    """DuckDB version over the input tables as views, used to test the job."""
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from ..silver.gw_alerts import GW_ALERTS_CTE_SQL as GW
    return {"counterpart_candidates": f"WITH {RAW}, {CIRC}, {GW}" + r""",
l AS (SELECT DISTINCT ON (superevent_id) * FROM gw_alerts WHERE superevent_id IS NOT NULL
      ORDER BY superevent_id, kafka_timestamp DESC, partition DESC, "offset" DESC),
t AS (SELECT *, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS t FROM circulars
      WHERE circular_id IS NOT NULL),
o AS (SELECT event_id, circular_id,
             NOT (contains(t, 'upper limit') OR contains(t, 'no source is detected')
                  OR contains(t, 'limiting magnitude'))
             AND (contains(t, 'detection') OR contains(t, 'detected with')) AS found,
             CASE WHEN contains(submitter_name, ' at ') THEN trim(regexp_extract(submitter_name, '.* at (.*)$', 1))
                  END AS team
      FROM t WHERE NOT contains(t, 'retract') AND NOT contains(t, 'request')),
c AS (SELECT event_id AS superevent_id, count(DISTINCT circular_id) AS observations,
             count(DISTINCT circular_id) FILTER (WHERE found) AS detections, count(DISTINCT team) AS teams
      FROM o GROUP BY event_id)
SELECT CAST(row_number() OVER (ORDER BY prob_has_remnant DESC NULLS LAST, prob_bns DESC NULLS LAST, superevent_id)
            AS INTEGER) AS rank,
       superevent_id, event_time, prob_bns, prob_nsbh, prob_bbh, prob_has_remnant, observations, detections, teams
FROM l JOIN c USING (superevent_id)
WHERE alert_type IS DISTINCT FROM 'RETRACTION' AND year(event_time) = 2025"""}
