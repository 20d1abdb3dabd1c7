"""Light curves: how fast the afterglows of events fade, from magnitudes in circulars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import seconds_between
from .events import LATEST
from .text_mining import FILTER_MAGNITUDE


def afterglow_light_curves(circulars: DataFrame, notices: DataFrame) -> DataFrame:
    """Per event and filter: number of magnitudes, their ages, the brightest one and the fade rate.

    Magnitudes come from the current version of each circular.  They are read
    before versions are compared, so circular texts are not shuffled.  A
    magnitude's age is the time from the event's earliest trigger to the
    circular; without an age above zero it is left out.  The fade rate is the
    slope of magnitude against the base-10 logarithm of the age, positive when
    fading and NULL for a single age.
    """
    found = F.arrays_zip(F.regexp_extract_all("body", F.lit(FILTER_MAGNITUDE), 1).alias("filter"),
                         F.regexp_extract_all("body", F.lit(FILTER_MAGNITUDE), 2).alias("magnitude"))
    current = (circulars.filter(F.col("circular_id").isNotNull())
               .select("circular_id", "event_id", "created_on", *LATEST, found.alias("found"))
               .groupBy("circular_id")
               .agg(F.max_by(F.struct("event_id", "created_on", "found"), F.struct(*LATEST)).alias("c")))
    measured = (current.filter(F.col("c.event_id").isNotNull())
                .select("c.event_id", "c.created_on", F.inline("c.found").alias("filter", "magnitude")))
    triggers = (notices.filter(F.col("notice_id").isNotNull()).groupBy(F.col("notice_id").alias("event_id"))
                .agg(F.min("trigger_time").alias("trigger_time")))
    aged = (measured.join(triggers, "event_id")
            .select("event_id", "filter", F.col("magnitude").cast("double").alias("magnitude"),
                    seconds_between(F.col("created_on"), F.col("trigger_time")).alias("age"))
            .filter("age > 0"))
    slope = F.regr_slope(F.col("magnitude"), F.log10("age"))
    return aged.groupBy("event_id", "filter").agg(
        F.count(F.lit(1)).alias("measurements"), F.min("age").alias("first_age_s"), F.max("age").alias("last_age_s"),
        F.min("magnitude").alias("brightest_mag"),
        F.when(F.min("age") < F.max("age"), slope).alias("fade_rate"))


def reference_sql() -> dict[str, str]:
    """DuckDB version over the input tables as views, used to test the job."""
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    return {"afterglow_light_curves": f"WITH {RAW}, {CIRC}, {NOT}" + r""",
cur AS (SELECT DISTINCT ON (circular_id) event_id, created_on, body FROM circulars WHERE circular_id IS NOT NULL
        ORDER BY circular_id, kafka_timestamp DESC, partition DESC, "offset" DESC),
m AS (SELECT event_id, created_on, unnest(regexp_extract_all(body, 'detected with [A-Za-z] = \d+\.\d+')) AS hit
      FROM cur WHERE event_id IS NOT NULL),
t AS (SELECT notice_id AS event_id, min(trigger_time) AS t0 FROM notices GROUP BY notice_id),
a AS (SELECT event_id, hit[15:15] AS filter, CAST(split_part(hit, ' = ', 2) AS DOUBLE) AS mag,
             (epoch_us(created_on) - epoch_us(t0)) / 1e6 AS age
      FROM m JOIN t USING (event_id))
SELECT event_id, filter, count(*) AS measurements, min(age) AS first_age_s, max(age) AS last_age_s,
       min(mag) AS brightest_mag,
       CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(mag, log10(age)) END AS fade_rate
FROM a WHERE age > 0 GROUP BY event_id, filter"""}
