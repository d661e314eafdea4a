"""Column functions over access-log lines.

Lines follow the Common/Combined Log Format::

    IP - USER [dd/Mon/yyyy:HH:mm:ss ZONE] "METHOD PATH HTTP/1.1" STATUS BYTES ...

The jobs that follow visitors read two fields, by position: the client address (token 0)
and the timestamp text (token 3).  Tokens are separated by single U+0020 spaces, so a
double space or a leading space shifts positions and tabs never separate.
The timestamp is kept as text: it is never parsed, and the zone in token 4 is
dropped.  Every function is a built-in Spark expression, so it runs inside
whole-stage code generation on batch and streaming DataFrames alike.

The page reports also read the quoted request and the status after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons, in the order they are tested.
EMPTY_IP = "empty_ip"
MISSING_TIMESTAMP = "missing_timestamp"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(value: Column | str) -> Column:
    """Bytes to UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def client_ip(line: Column | str) -> Column:
    """Text before the first space; the whole line when there is none."""
    return F.substring_index(_col(line), " ", 1)


def log_timestamp(line: Column | str) -> Column:
    """Fourth space-separated token with every ``[`` and ``]`` removed.

    Trailing spaces are dropped first, so a line cut after ``- -`` has fewer
    than four tokens and gives null.  What follows the fourth token is left
    uncut: a line has many more.
    """
    tokens = F.split(F.rtrim(_col(line)), " ", 5)
    return F.translate(F.get(tokens, 3), "[]", "")


def requested_page(line: Column | str) -> Column:
    """Second token of the quoted request up to its first ``?``; null when missing or empty."""
    parts = F.split(_col(line), '"', 3)
    target = F.get(F.split(F.get(parts, 1), " "), 1)
    page = F.substring_index(target, "?", 1)
    return F.when((F.size(parts) == 3) & (page != ""), page)


def is_failed(line: Column | str) -> Column:
    """True when the status after the quoted request is a 4xx or 5xx code."""
    rest = F.get(F.split(_col(line), '"', 3), 2)
    return F.coalesce(rest.rlike(r"\A [45][0-9]{2}( |\z)"), F.lit(False))


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / 86_400_000_000).cast("int"))


def ip_timestamp_encode(ip: Column | str, ts_text: Column | str) -> Column:
    """Archive text ``ip,timestamp``, unquoted; null if either part is null."""
    return F.concat(_col(ip), F.lit(","), _col(ts_text))


def escape_line(value: Column | str) -> Column:
    """The value on one line of text: a backslash is doubled, a line feed becomes ``\\n``."""
    return F.replace(F.replace(_col(value), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_line(text: Column | str) -> Column:
    """The value that ``escape_line`` turned into ``text``."""
    parts = F.transform(
        F.split(_col(text), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))
    )
    return F.when(F.contains(_col(text), F.lit("\\")), F.array_join(parts, "\\")).otherwise(_col(text))


def _archive_fields(pair: Column | str) -> Column:
    return F.split(F.rtrim(_col(pair), F.lit(",")), ",")


def archive_ip(pair: Column | str) -> Column:
    """Field 0 of an archive line after trailing commas are removed."""
    return F.get(_archive_fields(pair), 0)


def archive_timestamp(pair: Column | str) -> Column:
    """Field 1 of an archive line after trailing commas are removed, or null."""
    return F.get(_archive_fields(pair), 1)


def _blank(c: Column) -> Column:
    """Null or empty; names ``c`` once, as a filter extracts the field each time it is named."""
    return F.coalesce(c, F.lit("")) == ""


def count_reason(ip: Column | str) -> Column:
    """Why the visit count cannot use a line: only an empty address matters."""
    return F.when(_blank(_col(ip)), F.lit(EMPTY_IP))


def last_seen_reason(ip: Column | str, ts_text: Column | str) -> Column:
    """Why last-seen cannot use a line: empty address, then missing timestamp."""
    return F.when(_blank(_col(ip)), F.lit(EMPTY_IP)).when(
        _blank(_col(ts_text)), F.lit(MISSING_TIMESTAMP)
    )
