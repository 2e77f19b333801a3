"""URL normalization, so that equivalent forms of a URL cannot bypass a filter rule.

Implements RFC 3986, section 6.2, with built-in Spark functions. Also removes credentials and repeated slashes.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column

_DEFAULT_PORTS = {"ftp": 21, "http": 80, "https": 443}
# Capture groups: scheme, host and port (without credentials), path, and query.
_URL_PARTS_PATTERN = (
    r"\A([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)([^#]*)"
)
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_digits = F.upper(F.left(part, F.lit(2)))
        rest = F.substr(part, F.lit(3))
        is_unreserved = hex_digits.isin([f"{ord(char):02X}" for char in _UNRESERVED])
        return (
            F.when(index == 0, part)
            .when(~part.rlike(r"\A\p{XDigit}{2}"), F.concat(F.lit("%"), part))
            .when(is_unreserved, F.concat(F.unhex(hex_digits).cast("string"), rest))
            .otherwise(F.concat(F.lit("%"), hex_digits, rest))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _normalize_origin(scheme: Column, authority: Column) -> Column:
    """Lowercase the scheme and host, and strip the host's trailing dot and any default or empty port."""
    origin = _ascii_lower(F.concat(scheme, _normalize_percent_encoding(authority)))
    for scheme_name, port in _DEFAULT_PORTS.items():
        origin = F.regexp_replace(origin, rf"\A({scheme_name}://.*):0*{port}\z", "$1")
    return F.regexp_replace(
        F.regexp_replace(origin, r":\z", ""), r"\.(?=(:\d+)?\z)", ""
    )


def _normalize_path(path: Column) -> Column:
    """Return the absolute path with empty, `.` and `..` segments resolved. Directory paths end with a slash."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(child)
        )

    trailing_slash = F.when(
        F.substring_index(path, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    return F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), resolve_segment), trailing_slash
    )


def normalize_url(url: ColumnOrName) -> Column:
    """The usual spelling of an address: `HTTP://me@Example.com.:80/a/../%65n#top` becomes `http://example.com/en`.

    The case of the path and the order of the query stay, and so does a `%` that starts no escape. Null stays null, and
    text that doesn't start with a scheme and `://` only loses the blanks around it. Addresses are read whole.
    """
    url = F.btrim(
        F.make_valid_utf8(as_column(url).cast("string")), F.lit(string.whitespace)
    )
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    normalized = F.concat(
        _normalize_origin(scheme, authority),
        _normalize_path(_normalize_percent_encoding(path)),
        _normalize_percent_encoding(query),
    )
    return F.when(scheme != "", normalized).otherwise(url)
