"""Facts pulled from circular prose: measurements, categories, image links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Patterns of the facts observers write in bulletins (case-sensitive).
REDSHIFT = r"z\s*[=~]\s*(\d+\.?\d*)"
T90 = r"T90[^0-9]{0,20}?(\d+(\.\d+)?)\s*s\b"
HOST_GALAXY = r"host galaxy is ([A-Z]+ J\d+)"
POSITION = r"RA, Dec = ([+-]?\d+\.\d+), ([+-]?\d+\.\d+)"
FILTER_MAGNITUDE = r"detected with ([A-Za-z]) = (\d+\.\d+)"
MAGNITUDE = r"detected with [A-Za-z] = (\d+\.\d+)"
# Links to images and data products (case-insensitive).
IMAGE_URL = r"(?i)https?://[^\s]+\.(fits|png|jpg|jpeg|pdf)(\?[^\s]*)?"

SHORT_BURST_S = 2.0

# Ordered category rules: the first rule whose keyword appears wins.
CATEGORY_RULES = [
    ("retraction", ["retract"]),
    ("request", ["request"]),
    ("upper_limit", ["upper limit", "no source is detected", "limiting magnitude"]),
    ("detection", ["detection", "detected with"]),
]
DEFAULT_CATEGORY = "follow_up"
CATEGORIES = [c for c, _ in CATEGORY_RULES] + [DEFAULT_CATEGORY]


def _first(body, pattern: str, group: int = 1):
    v = F.regexp_extract(body, pattern, group)
    return F.when(body.rlike(pattern), v)


def redshift(body):
    """The first redshift in a text."""
    return _first(body, REDSHIFT).cast("double")


def t90(body):
    """The first burst duration in a text, in seconds."""
    return _first(body, T90).cast("double")


def circular_measurements(circulars: DataFrame) -> DataFrame:
    """Redshift, T90 and burst class, host galaxy, position and magnitudes per circular row."""
    body = F.col("body")
    duration = t90(body)
    return circulars.filter(body.isNotNull()).select(
        "circular_id", "partition", "offset",
        redshift(body).alias("redshift"),
        duration.alias("t90_s"),
        F.when(duration < SHORT_BURST_S, F.lit("short")).when(duration.isNotNull(), F.lit("long"))
        .alias("burst_class"),
        _first(body, HOST_GALAXY).alias("host_galaxy"),
        _first(body, POSITION, 1).cast("double").alias("ra_deg"),
        _first(body, POSITION, 2).cast("double").alias("dec_deg"),
        F.transform(F.regexp_extract_all(body, F.lit(MAGNITUDE), 1), lambda x: x.cast("double"))
        .alias("magnitudes"),
    )


def category_of(subject, body):
    """Category by ordered keyword rules over lower-cased subject and body."""
    t = F.lower(F.concat_ws(" ", F.coalesce(subject, F.lit("")), F.coalesce(body, F.lit(""))))
    expr = None
    for cat, words in CATEGORY_RULES:
        cond = None
        for w in words:
            c = F.instr(t, w) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr.otherwise(F.lit(DEFAULT_CATEGORY))


def circular_categories(circulars: DataFrame) -> DataFrame:
    """Category of every circular row."""
    return circulars.select("circular_id", "partition", "offset",
                            category_of(F.col("subject"), F.col("body")).alias("category"))


def image_catalog(circulars: DataFrame) -> DataFrame:
    """One row per image link in a body, in text order, with its lower-cased format."""
    links = circulars.filter(F.col("body").isNotNull()).select(
        "circular_id", "event_id", "partition", "offset",
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(IMAGE_URL), 0)).alias("_pos", "image_url"))
    return links.select(
        "circular_id", "event_id", "partition", "offset",
        (F.col("_pos") + 1).cast("int").alias("ordinal"), "image_url",
        F.lower(F.regexp_extract(F.col("image_url"), "(?i)^" + IMAGE_URL[4:], 1)).alias("format"))


# Reference SQL (DuckDB, over the input tables as views) used to test these jobs.

def reference_sql() -> dict[str, str]:
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    w = f"WITH {RAW}, {CIRC}"
    url = r"(?i)https?://[^\s]+\.(fits|png|jpg|jpeg|pdf)(\?[^\s]*)?"
    return {
        "circular_categories": w + """,
t AS (SELECT circular_id, partition, "offset",
             lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS t FROM circulars)
SELECT circular_id, partition, "offset",
       CASE WHEN contains(t, 'retract') THEN 'retraction'
            WHEN contains(t, 'request') THEN 'request'
            WHEN contains(t, 'upper limit') OR contains(t, 'no source is detected')
                 OR contains(t, 'limiting magnitude') THEN 'upper_limit'
            WHEN contains(t, 'detection') OR contains(t, 'detected with') THEN 'detection'
            ELSE 'follow_up' END AS category
FROM t""",
        "image_catalog": w + f""",
u AS (SELECT circular_id, event_id, partition, "offset",
             unnest(regexp_extract_all(body, '{url}', 0)) AS image_url,
             generate_subscripts(regexp_extract_all(body, '{url}', 0), 1) AS ordinal
      FROM circulars WHERE body IS NOT NULL)
SELECT circular_id, event_id, partition, "offset", CAST(ordinal AS INTEGER) AS ordinal, image_url,
       lower(regexp_extract(image_url, '{url}', 1)) AS format FROM u""",
        "circular_measurements": w + r""",
m AS (SELECT circular_id, partition, "offset",
        TRY_CAST(nullif(regexp_extract(body, 'z\s*[=~]\s*(\d+\.?\d*)', 1), '') AS DOUBLE) AS redshift,
        TRY_CAST(nullif(regexp_extract(body, 'T90[^0-9]{0,20}?(\d+(\.\d+)?)\s*s\b', 1), '') AS DOUBLE)
            AS t90_s,
        nullif(regexp_extract(body, 'host galaxy is ([A-Z]+ J\d+)', 1), '') AS host_galaxy,
        TRY_CAST(nullif(regexp_extract(body, 'RA, Dec = ([+-]?\d+\.\d+), ([+-]?\d+\.\d+)', 1), '')
                 AS DOUBLE) AS ra_deg,
        TRY_CAST(nullif(regexp_extract(body, 'RA, Dec = ([+-]?\d+\.\d+), ([+-]?\d+\.\d+)', 2), '')
                 AS DOUBLE) AS dec_deg,
        list_transform(regexp_extract_all(body, 'detected with [A-Za-z] = (\d+\.\d+)', 1),
                       lambda x: CAST(x AS DOUBLE)) AS magnitudes
      FROM circulars WHERE body IS NOT NULL)
SELECT circular_id, partition, "offset", redshift, t90_s,
       CASE WHEN t90_s < 2 THEN 'short' WHEN t90_s IS NOT NULL THEN 'long' END AS burst_class,
       host_galaxy, ra_deg, dec_deg, magnitudes FROM m""",
    }
