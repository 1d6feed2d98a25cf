"""URL helpers as Column expressions: host extraction and crawler-style link resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text after '://' up to the first '/', ':', '?', '#' or the end.
HOST_PATTERN = r"://([^/:?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host(c: Column | str) -> Column:
    """Host of a URL, case kept; null when there is no '://' or the host is empty."""
    c = _col(c)
    h = F.regexp_extract(c, HOST_PATTERN, 1)
    return F.when(c.contains("://") & (h != ""), h)


def host_or_empty(c: Column | str) -> Column:
    """Host of a URL, case kept; '' for an empty host, null without '://'."""
    c = _col(c)
    return F.when(c.contains("://"), F.regexp_extract(c, HOST_PATTERN, 1))


def origin(c: Column | str) -> Column:
    """Scheme, '://', host and ':port' of a URL (the part before its path)."""
    return F.regexp_extract(_col(c), r"^([^:/?#]+://[^/?#]*)", 1)


def resolve_link(site_url: Column | str, href: Column | str) -> Column:
    """Resolve an anchor's href against the site URL by concatenation, as the crawler does.

    First match on the whole href wins: ``http(s)://`` plus at least one
    character is kept; only slashes or only white space gives the site URL;
    ``/`` plus more gives the site's origin followed by the href; anything
    else gives ``site_url + '/' + href``. Then one trailing ``#`` or ``?`` is
    removed. ``../``, ``//host`` and ``mailto:`` stay paths of the site.
    """
    s, h = _col(site_url), _col(href)
    resolved = (
        F.when(h.rlike(r"^https?://[\s\S]+\z"), h)
        .when(h.rlike(r"^/+\z") | h.rlike(r"^\s+\z"), s)
        .when(h.rlike(r"^/[\s\S]+\z"), F.concat(origin(s), h))
        .otherwise(F.concat(s, F.lit("/"), h))
    )
    return F.regexp_replace(resolved, r"[#?]\z", "")
