"""URL pieces, read the way ``java.net.URI`` reads them.

A URL that is not a valid URI (a space, ``|``, a ``%`` without two hex
digits, ...) has no host and no parameters.  Parameters are the first
occurrence in the query string and are not decoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_param(url: Column, key: str) -> Column:
    """Value of query parameter ``key``; '' when missing or the URL is invalid."""
    return F.coalesce(F.try_parse_url(url, F.lit("QUERY"), F.lit(key)), F.lit(""))


def url_host(url: Column) -> Column:
    """Host as written (case kept); NULL for a NULL or invalid URL."""
    return F.try_parse_url(url, F.lit("HOST"))


def url_path(url: Column) -> Column:
    """Path without query or fragment; NULL for a NULL or invalid URL."""
    return F.try_parse_url(url, F.lit("PATH"))


def url_site(url: Column) -> Column:
    """The last two dot-separated labels of the host; NULL without a host.

    All ``*.co.kr`` hosts are therefore one site, as the classification
    rules intend.
    """
    return F.substring_index(url_host(url), ".", -2)
