"""Canonicalize crawled URLs so that variants of the same resource compare equal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?\s*(?:#|$)"
# Query parameters that track visitors and do not affect the content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def with_canonical_url(df: DataFrame) -> DataFrame:
    """Add a ``canonical_url`` column derived from ``url``; it is null if the URL lacks a scheme or host.

    Lowercases the scheme and host; strips user info, default ports, fragments and tracking parameters; sorts the
    remaining parameters; and replaces an empty path with ``/``. Path case and any ``www.`` prefix are preserved.
    """
    scheme, host, path, query = (
        F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        "^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.concat_ws("&", F.sort_array(parameters))
    normalized_url = F.concat(
        origin, F.regexp_replace(path, "^$", "/"), F.lit("?"), query
    )
    return df.withColumn(
        "canonical_url",
        F.when(host != "", F.regexp_replace(normalized_url, r"\?$", "")),
    )
