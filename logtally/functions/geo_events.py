"""Column functions over geo-tagged JSON events.

Each event is one JSON object written upstream::

    {"rounded_timestamp": "2026-11-03 14:00", "geoip": {"country_name": "India", ...}, ...}

The time bucket is ``rounded_timestamp`` taken verbatim and the country is
``geoip.country_name``, or ``ALIEN`` when the ``geoip`` object has no member
with exactly that name.  Parsing uses Spark's variant type: unlike
``from_json`` it tells an absent member from a JSON null and does not turn a
number into text.  A repeated member keeps its last value when the session
sets ``spark.sql.variant.allowDuplicateKeys`` (see ``logtally.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country recorded when geoip carries no country_name member.
DEFAULT_COUNTRY = "ALIEN"

# Quarantine reasons, in the order they are tested.
BAD_JSON = "bad_json"
BAD_GEOIP = "bad_geoip"
BAD_COUNTRY = "bad_country"
BAD_BUCKET = "bad_bucket"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def end_mark(line: Column | str) -> Column:
    """What stands after the line when it is parsed, to show where its value ended.

    It is the line's own digest, so no producer can write it into the line.
    """
    return F.sha2(_col(line), 256)


def parse_event(line: Column | str, mark: Column | str) -> Column:
    """The line and its end mark as one variant array, or null when that is not valid JSON.

    The parser stops at the end of the first value and ignores what follows, so a line
    by itself would also be accepted with text after its object.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(line), F.lit(',"'), _col(mark), F.lit('"]')))


def only_value(parsed: Column, mark: Column | str) -> Column:
    """The line's value when the line holds exactly one, else null."""
    alone = F.try_variant_get(parsed, "$[1]", "string") == _col(mark)
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_object_text(line: Column | str) -> Column:
    """True when the text starts (after JSON whitespace) with ``{``.

    Combined with a successful parse this means the document is an object; it
    avoids building the variant's full schema just to read its top-level type.
    """
    return F.coalesce(_col(line).rlike(r"\A[ \t\n\r]*\{"), F.lit(False))


def _member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    """Top-level type name of a variant: OBJECT<...>, STRING, VOID, BIGINT ..."""
    return F.schema_of_variant(v)


def geoip_member(doc: Column) -> Column:
    return _member(doc, "geoip")


def is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def bucket_text(doc: Column) -> Column:
    """``rounded_timestamp`` when it is a JSON string, verbatim; else null."""
    b = _member(doc, "rounded_timestamp")
    return F.when(_kind(b) == "STRING", F.try_variant_get(b, "$", "string"))


def country_name(geoip: Column) -> Column:
    """``country_name`` of a geoip object: the string, ALIEN when absent, else null."""
    c = _member(geoip, "country_name")
    return F.when(c.isNull(), F.lit(DEFAULT_COUNTRY)).when(
        _kind(c) == "STRING", F.try_variant_get(c, "$", "string")
    )


def country_is_bad(geoip: Column) -> Column:
    """True when country_name is present but null or not a string."""
    c = _member(geoip, "country_name")
    return c.isNotNull() & (_kind(c) != "STRING")


def geoip_address(geoip: Column) -> Column:
    """``ip`` of a geoip object when it is a JSON string; else null."""
    ip = _member(geoip, "ip")
    return F.when(_kind(ip) == "STRING", F.try_variant_get(ip, "$", "string"))


def names_country(geoip: Column) -> Column:
    """True when the geoip object has a ``country_name`` member."""
    return _member(geoip, "country_name").isNotNull()


def geoip_json(geoip: Column) -> Column:
    """The geoip object as compact JSON text."""
    return F.to_json(geoip)
