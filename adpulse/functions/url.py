"""URL parts and registered domains of page addresses.

A URL is valid when it has no white space and reads ``scheme://host``, an
optional ``:port`` of digits, then optionally a path starting with ``/``,
``?query`` and ``#fragment``. The scheme is a letter followed by letters,
digits, ``+``, ``-`` or dots; the host is ASCII letters, digits, hyphens and
dots. Scheme and host are lower-cased; port and fragment are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ipv4 import ipv4_octets

URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.\-]*)://([A-Za-z0-9.\-]+)(:[0-9]+)?(/[^?#]*)?(\?[^#]*)?(#.*)?$"
)


def url_is_valid(url: Column) -> Column:
    return url.isNotNull() & url.rlike(URL_PATTERN) & ~url.rlike(r"\s")


def with_url_parts(df: DataFrame, suffixes: DataFrame, url_col: str = "site_url") -> DataFrame:
    """Add scheme, host, path, query, domain and subdomain of ``url_col``.

    ``suffixes`` holds multi-label public suffixes (column ``suffix``, lower
    case, such as ``co.kr``); a host ending in one keeps three labels in its
    registered domain. Spark broadcasts the suffix table while its size on disk
    is small, so that the events are not shuffled.
    """
    url = F.col(url_col)
    ok = url_is_valid(url)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(url, URL_PATTERN, i))

    parts = df.withColumns(
        {
            "scheme": F.lower(group(1)),
            "host": F.lower(group(2)),
            "path": F.nullif(group(4), F.lit("")),
            "_q": group(5),
        }
    )
    parts = parts.withColumn(
        "query", F.when(F.col("_q") != "", F.expr("substring(_q, 2)"))
    ).drop("_q")
    host = F.col("host")
    parts = parts.withColumns(
        {
            "_last2": F.substring_index(host, ".", -2),
            "_labels": F.size(F.split(host, r"\.")),
            "_is_ip": ipv4_octets(host).isNotNull(),
        }
    )
    sfx = suffixes.select(F.col("suffix").alias("_sfx")).distinct()
    joined = parts.join(sfx, parts["_last2"] == sfx["_sfx"], "left")
    domain = (
        F.when(host.isNull(), None)
        .when(F.col("_is_ip"), host)
        .when(F.col("_sfx").isNotNull() & (F.col("_labels") >= 3), F.substring_index(host, ".", -3))
        .otherwise(F.col("_last2"))
    )
    joined = joined.withColumn("domain", domain)
    sub_len = F.length(host) - F.length(F.col("domain")) - 1
    joined = joined.withColumn(
        "subdomain", F.when(sub_len > 0, F.expr("substring(host, 1, length(host) - length(domain) - 1)"))
    )
    return joined.drop("_last2", "_labels", "_is_ip", "_sfx")
