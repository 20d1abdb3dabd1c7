"""How the sky position of each event was narrowed down, notice by notice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...functions.sky import angular_separation
from ...functions.text import seconds_between, utc_date

ORDER = ["kafka_timestamp", "topic", "partition", "offset"]


def _narrowing(notices: DataFrame, keys: list[str]) -> DataFrame:
    """Notices with a smaller error than all earlier ones of the same keys."""
    earlier = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return (notices.withColumn("least", F.min("ra_dec_error").over(earlier))
            .filter(F.col("least").isNull() | (F.col("ra_dec_error") < F.col("least"))).drop("least"))


def position_refinements(notices: DataFrame) -> DataFrame:
    """The notices that gave an event a smaller error circle than every notice before.

    Adds the step (1 for the first position), the delay since the event's
    earliest trigger and how far the position moved since the step before.  A
    notice that narrows nothing within its own day narrows nothing overall, so
    days are thinned out first, side by side, and only the few notices left
    are put in order for a whole event.
    """
    named = notices.filter(F.col("notice_id").isNotNull() & (F.col("notice_id") != ""))
    placed = (named.filter("ra is not null and dec is not null and ra_dec_error is not null")
              .select("notice_id", *ORDER, "mission_name", "instrument", "ra", "dec", "ra_dec_error",
                      utc_date(F.col("kafka_timestamp")).alias("day")))
    steps = _narrowing(_narrowing(placed, ["notice_id", "day"]), ["notice_id"])
    triggers = named.groupBy("notice_id").agg(F.min("trigger_time").alias("trigger_time"))
    event = Window.partitionBy("notice_id").orderBy(*ORDER)
    moved = angular_separation(F.lag("ra").over(event), F.lag("dec").over(event), F.col("ra"), F.col("dec"))
    return (steps.withColumn("step", F.row_number().over(event)).withColumn("shift_deg", moved)
            .join(triggers, "notice_id")
            .select("notice_id", "step", "topic", "partition", "offset", "mission_name", "instrument", "ra", "dec",
                    "ra_dec_error",
                    seconds_between(F.col("kafka_timestamp"), F.col("trigger_time")).alias("delay_seconds"),
                    F.when(F.col("step") > 1, F.col("shift_deg")).alias("shift_deg")))


def reference_sql() -> dict[str, str]:
    """DuckDB version over the input tables as views, used to test the job."""
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    from .crossmatch import _sep_sql
    return {"position_refinements": f"WITH {RAW}, {NOT}" + f""",
t AS (SELECT notice_id, min(trigger_time) AS t0 FROM notices GROUP BY notice_id),
e AS (SELECT *, min(ra_dec_error) OVER (PARTITION BY notice_id ORDER BY kafka_timestamp, topic, partition, "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS least
      FROM notices WHERE notice_id <> '' AND ra IS NOT NULL AND dec IS NOT NULL AND ra_dec_error IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS step, lag(ra) OVER w AS ra0, lag(dec) OVER w AS dec0
      FROM e WHERE least IS NULL OR ra_dec_error < least
      WINDOW w AS (PARTITION BY notice_id ORDER BY kafka_timestamp, topic, partition, "offset"))
SELECT notice_id, CAST(step AS INTEGER) AS step, topic, partition, "offset", mission_name, instrument, ra, dec,
       ra_dec_error, (epoch_us(kafka_timestamp) - epoch_us(t0)) / 1e6 AS delay_seconds,
       CASE WHEN step > 1 THEN {_sep_sql("ra0", "dec0", "ra", "dec")} END AS shift_deg
FROM s JOIN t USING (notice_id)"""}
