"""Credible regions of gravitational-wave probability sky maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...session import checkpoint_root

SQ_DEG_SPHERE = 129600 / math.pi


def skymap_credible_area(pixels: DataFrame, level: float = 0.9) -> DataFrame:
    """Per map: pixels of the credible region at ``level``, its area, peak pixel and total.

    Pixels are ranked by probability (ties: smaller pixel) and counted while
    the running sum, the pixel included, stays below ``level``.  The ranking is
    cut into ranges, each summed by a task of its own from the total of the ranges
    before it, so one large map keeps many tasks busy.
    When a map's total stays below ``level`` every pixel of the sphere counts,
    absent ones included.
    """
    checkpoint_root(pixels.sparkSession)
    px = (pixels.repartitionByRange("skymap_id", F.desc("prob"), "ipix")
          .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("skymap_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (px.groupBy("skymap_id", "_range").agg(F.sum("prob").alias("_total"))
              .select("skymap_id", "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_before")))
    w = (Window.partitionBy("skymap_id", "_range").orderBy(F.col("prob").desc(), F.col("ipix").asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    below = (px.withColumn("_run", F.sum("prob").over(w)).join(starts, ["skymap_id", "_range"])
             .groupBy("skymap_id").agg(F.count_if(F.col("_before") + F.col("_run") < level).alias("_n")))
    stats = px.groupBy("skymap_id").agg(
        F.first("superevent_id").alias("superevent_id"),
        F.first("nside").alias("nside"),
        F.max_by("ipix", F.struct(F.col("prob"), -F.col("ipix"))).alias("peak_ipix"),
        F.max("prob").alias("peak_prob"),
        F.sum("prob").alias("total_prob"))
    n_sphere = F.lit(12) * F.col("nside").cast("long") * F.col("nside").cast("long")
    out = stats.join(below, "skymap_id")
    n = F.when(F.col("total_prob") < level, n_sphere).otherwise(F.col("_n")).cast("long")
    return out.select("skymap_id", "superevent_id", "nside", n.alias("n_pixels"),
                      (n * F.lit(SQ_DEG_SPHERE) / n_sphere).alias("area_sq_deg"),
                      "peak_ipix", "peak_prob", "total_prob")


# Reference SQL (DuckDB, over the pixel table as a view) used to test the job.
SKYMAP_CREDIBLE_AREA_SQL = """
WITH r AS (
    SELECT *, sum(prob) OVER (PARTITION BY skymap_id ORDER BY prob DESC, ipix
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM skymap_pixels
), s AS (
    SELECT skymap_id, any_value(superevent_id) AS superevent_id, any_value(nside) AS nside,
           count(*) FILTER (WHERE run < 0.9) AS below, arg_max(ipix, (prob, -ipix)) AS peak_ipix,
           max(prob) AS peak_prob, sum(prob) AS total_prob
    FROM r GROUP BY skymap_id
)
SELECT skymap_id, superevent_id, nside,
       CAST(CASE WHEN total_prob < 0.9 THEN 12 * nside * nside ELSE below END AS BIGINT) AS n_pixels,
       CASE WHEN total_prob < 0.9 THEN 12 * nside * nside ELSE below END
           * (129600 / pi()) / (12 * nside * nside) AS area_sq_deg,
       peak_ipix, peak_prob, total_prob
FROM s"""
