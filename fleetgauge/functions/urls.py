"""URL canonicalisation as a Spark expression (no Python on the hot path).

The canonical form lower-cases scheme and host, drops user info and the
fragment, writes the port only when it is a nonzero number (without leading
zeros), keeps the brackets of an IPv6 host and the path as written, and rebuilds the query from its fields: empty fields are skipped, a
field without ``=`` has an empty value, names and values are plus- and
percent-decoded, tracking fields (``utm_*``, ``fbclid``, ``gclid``, any case)
are removed, and the rest are re-encoded in their order, space as ``+`` and
every byte but ASCII letters, digits and ``_.-~`` as upper-case ``%XX``.  A
port that is not an integer 0-65535 makes the whole URL NULL.  Applying the
rule twice gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# scheme ':' , then '//' authority, path, '?' query, '#' fragment.
_URL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
# A host, in brackets when it is an IPv6 address, then ':' and a port.
_HOST_PORT = r"^(\[[^\]]*\]|[^:]*):?(.*)$"
# Names of tracking query fields, matched on the decoded, lower-cased name.
TRACKING_FIELD = r"^(utm_|fbclid|gclid)"


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def form_decode(s: Column) -> Column:
    """Decode a query name or value: ``+`` is a space, ``%XX`` a byte.  A
    percent sign that starts no escape stands for itself."""
    return F.url_decode(F.regexp_replace(s, "%(?![0-9A-Fa-f]{2})", "%25"))


def percent_decode(s: Column) -> Column:
    """Decode ``%XX`` escapes only; ``+`` stays a plus sign."""
    return form_decode(F.regexp_replace(s, r"\+", "%2B"))


def form_encode(s: Column) -> Column:
    """Encode a query name or value: space as ``+``, everything but ASCII
    letters, digits and ``_.-~`` as upper-case ``%XX`` of its UTF-8 bytes."""
    return F.replace(F.replace(F.url_encode(s), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def query_fields(query: Column) -> Column:
    """``array<struct<name, value>>`` of decoded fields, empty ones skipped."""
    raw = F.filter(F.split(query, "&"), lambda f: f != "")
    return F.transform(raw, lambda f: F.struct(
        form_decode(F.split(f, "=", 2)[0]).alias("name"),
        form_decode(F.coalesce(F.get(F.split(f, "=", 2), 1), F.lit(""))).alias("value"),
    ))


def clean_query(query: Column) -> Column:
    """Query text without tracking fields, re-encoded; '' when none remain."""
    kept = F.filter(query_fields(query), lambda p: ~F.lower(p["name"]).rlike(TRACKING_FIELD))
    return F.array_join(F.transform(kept, lambda p: F.concat(form_encode(p["name"]), F.lit("="),
                                                             form_encode(p["value"]))), "&")


def normalize_url(url: str | Column) -> Column:
    """Canonical form of ``url`` (see module docstring); NULL for NULL input
    or an invalid port."""
    u = _col(url)
    scheme = F.lower(F.regexp_extract(u, _URL, 1))
    has_authority = F.regexp_extract(u, _URL, 2) != ""
    netloc = F.regexp_extract(u, _URL, 3)
    path = F.regexp_extract(u, _URL, 4)
    query = F.regexp_extract(u, _URL, 5)

    hostinfo = F.regexp_extract(netloc, r"([^@]*)$", 1)
    host = F.lower(F.regexp_extract(hostinfo, _HOST_PORT, 1))
    port_text = F.regexp_extract(hostinfo, _HOST_PORT, 2)
    port = F.when(port_text.rlike("^0*[0-9]{1,5}$"), port_text.cast("decimal(38,0)").cast("int"))
    port_ok = (port_text == "") | (port.isNotNull() & (port <= 65535))
    hostport = F.when(F.coalesce(port, F.lit(0)) > 0, F.concat(host, F.lit(":"), port.cast("string"))) \
        .otherwise(host)

    cleaned = clean_query(query)
    authority = F.when(has_authority | scheme.isin("http", "https"), F.concat(F.lit("//"), hostport)) \
        .otherwise(F.lit(""))
    text = F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        authority, path,
        F.when(cleaned != "", F.concat(F.lit("?"), cleaned)).otherwise(F.lit("")),
    )
    return F.when(u.isNotNull() & port_ok, text)


def query_parameter(url: str | Column, name: str) -> Column:
    """Decoded first value of query field ``name`` (NULL when absent or blank)."""
    query = F.regexp_extract(_col(url), r"^[^?#]*\?([^#]*)", 1)
    hits = F.filter(query_fields(query), lambda p: (p["name"] == name) & (p["value"] != ""))
    return F.get(hits, 0)["value"]


def url_fingerprint(url: str | Column) -> Column:
    """SHA-256 of the URL's UTF-8 bytes as 64 lower-case hex characters."""
    return F.sha2(_col(url), 256)
