"""Text column helpers: UTF-8 decoding, ids, labelled documents, ISO times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode White_Space plus
# the four ASCII information separators.
_WS = r"[\s\x{1C}-\x{1F}]"


def decode_utf8(value: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; NULL for NULL."""
    return F.is_valid_utf8(value.cast("string"))


def utf8_error(value: Column) -> Column:
    """Error text for a payload that is NULL or not valid UTF-8, else NULL."""
    return (F.when(value.isNull(), F.lit("payload is NULL"))
            .when(~is_valid_utf8(value), F.lit("payload is not valid UTF-8")))


def strip(s: Column) -> Column:
    """Trim white space at both ends, Unicode white space included."""
    return F.regexp_replace(s, rf"(?U)^{_WS}+|{_WS}+$", "")


def count_words(s: Column) -> Column:
    """Number of runs of non-white-space characters (0 for an empty text)."""
    return F.regexp_count(s, F.lit(rf"(?U)[^\s\x{{1C}}-\x{{1F}}]+"))


def bare_id(id_json: Column) -> Column:
    """An id without the quotes and list brackets that stand around it in JSON."""
    return F.rtrim(F.ltrim(id_json, F.lit('["')), F.lit(']"'))


def topic_part(topic: Column, n: int) -> Column:
    """The n-th (1-based) dot-separated part of a topic, '' when absent."""
    return F.split_part(topic, F.lit("."), F.lit(n))


def header_value(text: Column, header: str, strict: bool = False) -> Column:
    """Value of a ``HEADER:   value`` line: group 1 of ``HEADER:\\s+(.*?)(?=\\n)``.

    ``.`` stops only at a line feed (UNIX_LINES), so a carriage return stays in
    the value; ``''`` when there is no match.  With ``strict`` the header must
    start a line, the value ends at the line end (CR or LF, or the end of the
    text) and a missing header gives NULL.
    """
    if strict:
        pattern = rf"(?m)^{header}:[ \t]*([^\r\n]*)"
        return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    return F.regexp_extract(text, rf"(?d){header}:\s+(.*?)(?=\n)", 1)


def labelled(label: str, value: Column) -> Column:
    """``'LABEL: value'``, or NULL when the value is NULL."""
    return F.concat(F.lit(f"{label}: "), value.cast("string"))


def labelled_document(parts: list[tuple[str, Column]], sep: str = " | ") -> Column:
    """Labelled parts joined by ``sep``; parts with NULL values are left out."""
    return F.concat_ws(sep, *[labelled(lbl, v) for lbl, v in parts])


_ISO = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})\s*$"


def iso_to_timestamp(s: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC; other text gives NULL."""
    trimmed = F.regexp_replace(F.trim(s), r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00:00")
    with_zone = F.when(trimmed.rlike(_ZONE), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(s.rlike(_ISO), F.try_to_timestamp(with_zone))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
