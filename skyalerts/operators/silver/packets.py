"""Fixed-width binary classic packets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.binary import (PACKET_BYTES, burst_micros, iso_from_micros, packet_type_family,
                                 packet_type_name, packet_type_status, position_scale, slot)
from ...functions.text import labelled
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, of_family, silver_ts


def parse_packets_compact(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Short five-field decode: type, trigger number, RA and Dec divided by 100.

    No range check or scale detection; a payload that is NULL or not 160 bytes
    keeps its row with NULL fields and ``parse_error = 'size'``.
    """
    rows = of_family(raw, "binary", layout)
    v = F.col("value")
    good = v.isNotNull() & (F.octet_length(v) == PACKET_BYTES)
    trig = slot(v, 4)
    return rows.select(
        "message_key",
        F.when(good, slot(v, 0)).cast("int").alias("pkt_type"),
        F.when(good & (trig > 0), trig).cast("int").alias("trig_num"),
        F.when(good, slot(v, 7) / F.lit(100.0)).alias("ra"),
        F.when(good, slot(v, 8) / F.lit(100.0)).alias("dec"),
        F.when(~good | v.isNull(), F.lit("size")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    )


def packet_columns(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Full decode of every packet (see ``parse_packets_full``)."""
    rows = of_family(raw, "binary", layout)
    v = F.col("value")
    n = F.octet_length(v)
    good = v.isNotNull() & (n == PACKET_BYTES)
    error = (F.when(v.isNull(), F.lit("binary_data is None"))
             .when(n != PACKET_BYTES,
                   F.concat(F.lit("Invalid packet size: "), n.cast("string"),
                            F.lit(f" bytes (expected {PACKET_BYTES})"))))
    s = {i: F.when(good, slot(v, i)) for i in (0, 1, 4, 5, 6, 7, 8, 11, 18, 19)}
    decoded = rows.select(
        "message_key", "topic", "partition", "offset", "kafka_timestamp",
        *[s[i].alias(f"_s{i}") for i in s], error.alias("parse_error"))
    c = {i: F.col(f"_s{i}") for i in s}
    scale = position_scale(c[7], c[8])
    ra = c[7] / scale
    dec = c[8] / scale
    micros = burst_micros(c[5], c[6])
    return decoded.select(
        "message_key",
        c[0].cast("int").alias("pkt_type"),
        F.when(c[0].isNotNull(), packet_type_name(c[0])).alias("pkt_type_name"),
        c[1].cast("int").alias("pkt_sernum"),
        F.when(c[4] > 0, c[4]).cast("int").alias("trig_num"),
        c[5].cast("int").alias("burst_tjd"),
        c[6].cast("int").alias("burst_sod_centi"),
        iso_from_micros(micros).alias("burst_datetime"),
        F.timestamp_micros(micros).alias("burst_ts"),
        F.when((ra >= 0) & (ra < 360), ra).alias("burst_ra_deg"),
        F.when((dec >= -90) & (dec <= 90), dec).alias("burst_dec_deg"),
        (F.abs(c[11]) / scale).alias("burst_error_deg"),
        c[18].cast("int").alias("trigger_id"),
        c[19].cast("int").alias("misc"),
        "parse_error",
        *LINEAGE,
        silver_ts(),
    ).withColumn("document_text", packet_document())


def packet_document():
    """``TYPE: name | TRIG_NUM: n | DATE: d | RA: ra, DEC: dec``; NULL parts left out."""
    pos = F.when(F.col("burst_ra_deg").isNotNull() | F.col("burst_dec_deg").isNotNull(),
                 F.concat_ws(", ", labelled("RA", F.col("burst_ra_deg")),
                             labelled("DEC", F.col("burst_dec_deg"))))
    return F.concat_ws(" | ", labelled("TYPE", F.col("pkt_type_name")),
                       labelled("TRIG_NUM", F.col("trig_num")),
                       labelled("DATE", F.col("burst_datetime")), pos)


FULL_COLUMNS = ["message_key", "pkt_type", "pkt_type_name", "pkt_sernum", "trig_num", "burst_tjd",
                "burst_sod_centi", "burst_datetime", "burst_ts", "burst_ra_deg", "burst_dec_deg",
                "burst_error_deg", "trigger_id", "misc", "parse_error", "document_text",
                "topic", "partition", "offset", "kafka_timestamp", "silver_ts"]


def parse_packets_full(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Thirteen-field decode with the packet-type name, burst time and scaled position.

    The position scale is 10000 when raw RA > 36000, RA < 0 or |Dec| > 9000,
    else 100; out-of-range RA or Dec become NULL.  NULL or wrongly sized
    payloads keep their row with the error text and NULL fields.
    """
    return packet_columns(raw, layout).select(*FULL_COLUMNS)


def packet_type_catalog(packets: DataFrame) -> DataFrame:
    """Decoded packets with each type's mission family and status from the catalogue.

    The catalogue is a bounded constant (one entry per protocol type code), so
    the lookup is a literal map inside the projection, not a join.
    """
    return packets.select(
        "*",
        packet_type_family(F.col("pkt_type")).alias("mission_family"),
        packet_type_status(F.col("pkt_type")).alias("type_status"),
    )


# Reference SQL (DuckDB): the packets table as common table expressions named
# ``packets`` (full decode) and ``packets_compact``, computed from ``raw``.

def _slot_sql(i: int) -> str:
    u = f"('0x' || substr(hex(value), {8 * i + 1}, 8))::UBIGINT::BIGINT"
    return f"(({u} + 2147483648) % 4294967296 - 2147483648)"


def packets_cte_sql() -> str:
    from importlib import resources
    catalogue = resources.files("skyalerts.data").joinpath("packet_types.csv")
    s = {i: _slot_sql(i) for i in (0, 1, 4, 5, 6, 7, 8, 11, 18, 19)}
    return f"""pk_src AS (
    SELECT value, octet_length(value) AS n, topic, partition, "offset", kafka_timestamp
    FROM raw WHERE starts_with(topic, 'relay.classic.binary.')
), pk_slots AS (
    SELECT *, {", ".join(f"CASE WHEN n = 160 THEN {s[i]} END AS s{i}" for i in s)}
    FROM pk_src
), pk_types AS (
    SELECT code, name FROM read_csv('{catalogue}', header = true, all_varchar = true)
), pk_scaled AS (
    SELECT p.*, t.name AS type_name,
        CASE WHEN s7 > 36000 OR s7 < 0 OR abs(s8) > 9000 THEN 10000 ELSE 100 END AS scale,
        CASE WHEN s5 > 0 AND s6 >= 0 AND s5 <= 3000000
              AND (s5 - 587) * 86400000000 + s6 * 10000 < 253402300800000000
             THEN make_timestamp((s5 - 587) * 86400000000 + s6 * 10000) END AS ts
    FROM pk_slots p LEFT JOIN pk_types t ON CAST(p.s0 AS VARCHAR) = t.code
), packets AS (
    SELECT CAST(s0 AS INTEGER) AS pkt_type,
        CASE WHEN s0 IS NOT NULL THEN coalesce(type_name, 'UNKNOWN_' || s0) END AS pkt_type_name,
        CAST(s1 AS INTEGER) AS pkt_sernum,
        CAST(CASE WHEN s4 > 0 THEN s4 END AS INTEGER) AS trig_num,
        CAST(s5 AS INTEGER) AS burst_tjd, CAST(s6 AS INTEGER) AS burst_sod_centi,
        strftime(ts, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN epoch_us(ts) % 1000000 <> 0
                    THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            AS burst_datetime,
        ts AS burst_ts,
        CASE WHEN s7 / scale >= 0 AND s7 / scale < 360 THEN s7 / scale END AS burst_ra_deg,
        CASE WHEN s8 / scale BETWEEN -90 AND 90 THEN s8 / scale END AS burst_dec_deg,
        abs(s11) / scale AS burst_error_deg,
        CAST(s18 AS INTEGER) AS trigger_id, CAST(s19 AS INTEGER) AS misc,
        CASE WHEN value IS NULL THEN 'binary_data is None'
             WHEN n <> 160 THEN 'Invalid packet size: ' || n || ' bytes (expected 160)' END
            AS parse_error,
        topic, partition, "offset", kafka_timestamp
    FROM pk_scaled
), packets_compact AS (
    SELECT CAST(s0 AS INTEGER) AS pkt_type, CAST(CASE WHEN s4 > 0 THEN s4 END AS INTEGER) AS trig_num,
        s7 / 100.0 AS ra, s8 / 100.0 AS dec,
        CASE WHEN value IS NULL OR n <> 160 THEN 'size' END AS parse_error,
        topic, partition, "offset", kafka_timestamp
    FROM pk_slots
)"""


def reference_sql() -> dict[str, str]:
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    w = f"WITH {RAW}, {packets_cte_sql()}"
    return {
        "parse_packets_full": w + " SELECT * FROM packets",
        "parse_packets_compact": w + " SELECT * FROM packets_compact",
        "packet_type_counts": w + """
SELECT pkt_type_name, pkt_type, count(*) AS total FROM packets GROUP BY ALL
ORDER BY total DESC, pkt_type_name NULLS FIRST, pkt_type NULLS FIRST""",
        "unknown_packet_types": w + """
SELECT pkt_type_name, count(*) AS total FROM packets
WHERE starts_with(pkt_type_name, 'UNKNOWN') GROUP BY ALL""",
        "packet_parse_errors": w + """
SELECT parse_error, count(*) AS total FROM packets WHERE parse_error IS NOT NULL GROUP BY ALL""",
    }
