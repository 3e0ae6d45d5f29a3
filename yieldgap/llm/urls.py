"""Column expressions for parsing URLs. They accept any string and treat null as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

# Capture groups: host, port, path and query.
URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"


def host(url: Column) -> Column:
    return lower(_extract_url_part(url, 1))


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together.

    For example, ``http://www.Example.org/a?y=1&x=2`` becomes ``org,example)/a?x=2&y=1``. The scheme, user info,
    leading ``www``, default ports and fragment are dropped, the key is lowercased, and query parameters are sorted.
    """
    host_labels = split(regexp_replace(host(url), r"^www\d*\.|\.$", ""), r"\.")
    port = regexp_replace(_extract_url_part(url, 2), "^:(80|443)?$", "")
    path = regexp_replace(_extract_url_part(url, 3), "^/?", "/")
    sorted_query = array_join(
        sort_array(split(lower(_extract_url_part(url, 4)), "&")), "&"
    )
    base_key = concat(
        array_join(reverse(host_labels), ","), port, lit(")"), lower(path)
    )
    return regexp_replace(
        concat_ws("?", base_key, nullif(sorted_query, lit(""))), r"[\x00-\x20]", "%20"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(make_valid_utf8(url), lit("")), URL_PATTERN, group)
