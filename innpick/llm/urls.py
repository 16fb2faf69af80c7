"""Column expressions for parsing and normalising URLs. All accept arbitrary strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips an optional scheme and userinfo, then captures host, port, path and query.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*+://|//)?(?:[^/?#@]*+@)?"
    r"(\[[^\]]*+\]|[^/?#:]*+)(:\d*+)?([^?#]*+)\??([^#]*+)"
)

# Second-level labels that form a public suffix with a country-code TLD, as in "co.uk".
SECOND_LEVEL_NAMES = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "net", "org")


def extract_host(url: Column) -> Column:
    """Return the lowercased host without a trailing dot, or an empty string if there is none."""
    return F.regexp_replace(F.lower(_extract_url_part(url, 1)), r"\.\z", "")


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, such as ``uk``; empty for a single-label host or IP address."""
    return F.regexp_extract(host, r"\.(\p{L}[^.]*+)\z", 1)


def extract_domain(host: Column) -> Column:
    """The registered part of a host, such as ``example.co.uk``; else the whole host."""
    country_suffix = rf"(?:{'|'.join(SECOND_LEVEL_NAMES)})\.[a-z]{{2}}"
    domain = F.regexp_extract(
        host, rf"(?:^|\.)([^.]++\.(?:{country_suffix}|\p{{L}}[^.]*+))\z", 1
    )
    return F.when(domain != "", domain).otherwise(host)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that is equal for equivalent URLs and sorts a site's pages together.

    ``HTTP://www.Example.org:80/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    host_labels = F.split(F.regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
    port, path, query = (_extract_url_part(url, group) for group in (2, 3, 4))
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.concat_ws(
        "",
        F.array_join(F.reverse(host_labels), ","),
        F.when(~port.isin(":", ":80", ":443"), port),
        F.lit(")"),
        F.when(path != "", path).otherwise("/"),
        F.when(query != "", sorted_query),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group
    )
