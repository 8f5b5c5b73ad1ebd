"""URL canonicalisation: normalises equivalent URLs to a single form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. Userinfo and fragments are ignored.
_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters: digits, letters and - . _ ~
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _normalize_escapes(text: Column) -> Column:
    def normalize_chunk(chunk: Column) -> Column:
        hex_digits = F.substring(chunk, 2, 2)
        suffix = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_digits).cast("string"), suffix),
            )
            .when(
                chunk.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), suffix),
            )
            .otherwise(chunk)
        )

    return F.array_join(
        F.transform(F.split(F.rtrim(text), "(?=%)"), normalize_chunk), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.regexp_replace(terminated_path, "^/", ""), "/"),
        F.lit(""),
        apply_segment,
    )


def canonical_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, sort its query parameters and drop tracking parameters.

    Lowercases the scheme and host, decodes unreserved characters, and removes userinfo, default ports,
    dot segments and fragments. Preserves anything that could identify a different resource: the
    scheme, ``www.``, path case and a trailing slash. Returns null if the URL has no host.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = F.lower(scheme)
    host = F.rtrim(F.lower(host), F.lit("."))
    is_default_port = (port == "") | F.concat_ws(":", scheme, port).isin(
        "http:80", "https:443"
    )
    query_params = F.filter(
        F.split(_normalize_escapes(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(
        scheme,
        F.lit("://"),
        F.concat_ws(":", host, F.when(~is_default_port, port)),
        _remove_dot_segments(_normalize_escapes(path)),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, query))
