"""URL identity keys and link resolution as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobintel.functions.text import WS, col_of, empty_to_null, once, pystrip

# scheme, "//authority", authority, path, "?query", "#fragment"
URL_RE = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _part(s: Column, i: int) -> Column:
    return F.regexp_extract(s, URL_RE, i)


# What an identity key never ends with: slashes, white space and ';params' of the last segment.
KEY_TAIL_RE = rf"(?U)(?:{WS}|/|;[^/;]*+)+$"


def url_key(c, keep_params: tuple[str, ...] = ()) -> Column:
    """Identity key of a posting link.

    Trims the link, lower-cases scheme and host, keeps the path's case, and drops the query, the
    fragment, a ';params' suffix of the last path segment and trailing slashes. Scheme, a 'www.'
    prefix and a port still tell keys apart. A link without a host only loses its query, fragment and
    trailing slashes. Query parameters named in ``keep_params`` are kept in their original order.
    Links with nothing left, such as '#apply', give NULL. The key of a key is the key itself.
    """
    return empty_to_null(once(pystrip(col_of(c)), lambda s: _url_key(s, keep_params)))


def _url_key(s: Column, keep_params: tuple[str, ...]) -> Column:
    scheme = F.lower(_part(s, 1))
    host = F.lower(pystrip(_part(s, 3)))
    prefix = F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit(""))
    key = F.when(host != "", F.concat(prefix, F.lit("//"), host,
                                      F.regexp_replace(_part(s, 4), KEY_TAIL_RE, ""))) \
        .otherwise(F.regexp_replace(F.regexp_extract(s, "^[^?#]*", 0), f"(?U)(?:{WS}|/)+$", ""))
    if keep_params:
        query = F.regexp_extract(s, URL_RE, 5)
        pairs = F.filter(F.split(F.substring(query, 2, 1 << 30), "&"),
                         lambda kv: F.split(kv, "=").getItem(0).isin(list(keep_params)))
        kept = F.when(F.size(pairs) > 0, F.concat(F.lit("?"), F.array_join(pairs, "&")))
        key = pystrip(F.concat(key, F.coalesce(kept, F.lit(""))))
    return key


def _remove_dots(segments: Column) -> Column:
    """Resolve '.' and '..' segments of a split path (the last '.' or '..' leaves a slash)."""
    empty = F.array().cast("array<string>")
    stack = F.aggregate(
        segments, empty,
        lambda acc, x: F.when(x == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1))
                              .otherwise(acc))
        .when(x == ".", acc)
        .otherwise(F.concat(acc, F.array(x))))
    end = F.when(F.element_at(segments, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(empty)
    return once(F.array_join(F.concat(stack, end), "/"),
                lambda path: F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)))


def resolve_link(href, base, plain: bool = False) -> Column:
    """Make a link absolute against the page it was found on.

    '//x' becomes 'https://x' ('plain' takes the page's scheme instead); a link with a scheme is
    kept as is; anything else is resolved against ``base`` by relative-reference rules. A blank
    link gives NULL.
    """
    return once(pystrip(col_of(href)), lambda h: _resolved(h, pystrip(col_of(base)), plain))


def _resolved(h: Column, b: Column, plain: bool) -> Column:
    b_scheme = _part(b, 1)
    origin = F.concat(b_scheme, F.lit(":"), _part(b, 2))
    b_path = _part(b, 4)
    b_query = _part(b, 5)

    h_path = F.regexp_extract(h, r"(?s)^([^?#]*)", 1)
    h_rest = F.regexp_extract(h, r"(?s)^[^?#]*(.*)$", 1)

    base_dir = once(F.split(b_path, "/"), lambda parts: F.when(
        F.element_at(parts, -1) != "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts))
    merged = once(F.concat(base_dir, F.split(h_path, "/")), lambda parts: F.filter(
        parts, lambda x, i: (i == 0) | (i == F.size(parts) - 1) | (x != "")))

    relative = F.concat(origin, once(merged, _remove_dots), h_rest)
    absolute_path = F.concat(origin, once(F.split(h_path, "/"), _remove_dots), h_rest)
    proto = b_scheme if plain else F.lit("https")
    return (F.when(h == "", F.lit(None).cast("string"))
            .when(F.startswith(h, F.lit("//")), F.concat(proto, F.lit(":"), h))
            .when(h.rlike(SCHEME_RE), h)
            .when(F.startswith(h, F.lit("/")), absolute_path)
            .when(F.startswith(h, F.lit("?")), F.concat(origin, b_path, h))
            .when(F.startswith(h, F.lit("#")), F.concat(origin, b_path, b_query, h))
            .otherwise(relative))


def origin_of(c) -> Column:
    """Scheme and host of a URL, as 'scheme://host'."""
    s = pystrip(col_of(c))
    return F.concat(_part(s, 1), F.lit(":"), _part(s, 2))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the identity key as an expression, and the job over ``snapshot_rows``.
# ---------------------------------------------------------------------------------------------

def url_key_sql(link: str) -> str:
    """DuckDB expression of the identity key of the text column ``link``."""
    s = f"regexp_replace({link}, '^\\s+|\\s+$', '', 'g')"
    part = lambda i: f"regexp_extract({s}, '{URL_RE}', {i})"
    host = f"lower(trim({part(3)}))"
    return (f"nullif(CASE WHEN {host} <> '' THEN"
            f" (CASE WHEN {part(1)} <> '' THEN lower({part(1)}) || ':' ELSE '' END) || '//' || {host}"
            f" || regexp_replace({part(4)}, '(?:[\\s/]|;[^/;]*)+$', '')"
            f" ELSE regexp_replace(regexp_extract({s}, '^[^?#]*'), '[\\s/]+$', '') END, '')")


CANONICAL_URLS_SQL = f"SELECT file_name, line_no, link, {url_key_sql('link')} AS url_key FROM snapshot_rows"

REFERENCE_SQL = {"canonical_urls": CANONICAL_URLS_SQL}
