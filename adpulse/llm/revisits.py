"""Resolve web archive records that only say "not modified since last time".

A revisit record holds no page. It stands for the latest earlier full response of the
same canonical URL, provided that the validators that it names agree with that
response's. The headers that a "not modified" answer may update are merged over those
of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer carries for the stored response (RFC 9110, 15.4.5; RFC 9111, 3.2).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

#: Seconds of capture time that are put in order together.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme, ``www.``, default ports, fragment, session and tracking parameters and a last
    slash don't count, nor does the case of the host or the order of parameters.
    """
    parts = r"(?s)^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), "/+$", "")
    query = F.filter(
        F.split(F.regexp_extract(url, parts, 3), "&"),
        lambda p: (p != "") & ~p.rlike("(?i)^(utm_[a-z]+|gclid|fbclid|phpsessid|jsessionid|sid)="),
    )
    asked = F.array_join(F.array_sort(query), "&")
    return F.when(host == "", url).otherwise(F.concat(host, path, F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise("")))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last stands."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))

    def last(name: Column) -> Column:
        return F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]

    return F.map_from_arrays(names, F.transform(names, last))


def _agree(response: Column, revisit: Column) -> Column:
    """Whether the validators of a revisit fit a response: the entity tag if it names one, else the date."""
    own, stored = (F.regexp_replace(h["etag"], "^W/", "") for h in (revisit, response))
    return (
        F.when(own.isNotNull(), F.coalesce(own == stored, F.lit(False)))
        .when(revisit["last-modified"].isNotNull(), F.coalesce(revisit["last-modified"] == response["last-modified"], F.lit(False)))
        .otherwise(True)
    )


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row for each revisit record, with the response that it stands for.

    ``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status`` and ``headers`` (a map); other columns are not read.
    Returned are the revisit's ``record_id``, ``canonical_url`` and ``captured_at``,
    ``refers_to`` (the record with the page), ``outcome``, and ``status`` and ``headers``
    as a full answer would have had them. The outcome is ``resolved``; ``changed`` if the
    validators don't fit the latest earlier response; or ``missing`` if there is none, or
    the URL or time is null. Then ``refers_to`` is null and the record's own status and
    headers stand. A full response has status 200. Of responses at the same moment the
    one with the largest id counts; one at the moment of the revisit is not earlier.

    The join works by slices of time: each slice passes only its latest response on, so
    the captures of a URL that is fetched all the time never meet in one task.
    """
    rows = records.select(
        "record_id",
        "record_type",
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        "status",
        _lower_keys(F.col("headers")).alias("headers"),
        F.floor(F.unix_micros("captured_at") / F.lit(slice_seconds * 1_000_000)).alias("slice"),
    )
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    revisits = rows.filter("record_type = 'revisit'")
    full = rows.filter((F.col("record_type") == "response") & (F.col("status") == 200) & known)
    moment = F.struct("captured_at", "record_id")

    # Within a slice, revisits only meet the responses of the same URL and slice. Both are
    # reduced to distinct moments first, so repeated captures cost one row.
    keys = ["canonical_url", "slice"]
    asked = revisits.filter(known).select(*keys, "captured_at").distinct()
    given = full.groupBy(*keys, "captured_at").agg(F.max("record_id").alias("response_id"))
    order = Window.partitionBy(*keys).orderBy("captured_at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    both = asked.select(*keys, "captured_at", F.lit(None).cast(given.schema["response_id"].dataType).alias("response_id"), F.lit(0).alias("kind")).unionByName(
        given.withColumn("kind", F.lit(1))
    )
    within = both.withColumn("found", F.last("response_id", ignorenulls=True).over(order)).filter("kind = 0")
    latest = full.groupBy(*keys).agg(F.max(moment)["record_id"].alias("latest"))
    slices = asked.select(*keys).distinct().join(latest, keys, "full")
    before = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, F.last("latest", ignorenulls=True).over(before).alias("carried"))
    match = within.join(carried, keys).select(*keys, "captured_at", F.coalesce("found", "carried").alias("response_id"))

    stored = full.select(F.col("record_id").alias("response_id"), F.col("status").alias("full_status"), F.col("headers").alias("full_headers"))
    stored = stored.dropDuplicates(["response_id"])
    joined = revisits.join(match, [*keys, "captured_at"], "left").join(stored, "response_id", "left")
    fits = F.col("response_id").isNotNull() & _agree(F.col("full_headers"), F.col("headers"))
    allowed = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("full_headers", lambda k, _: ~F.map_contains_key(allowed, k))
    return joined.select(
        "record_id",
        "canonical_url",
        "captured_at",
        F.when(fits, F.col("response_id")).alias("refers_to"),
        F.when(fits, "resolved").when(F.col("response_id").isNotNull(), "changed").otherwise("missing").alias("outcome"),
        F.when(fits, F.col("full_status")).otherwise(F.col("status")).alias("status"),
        F.when(fits, F.map_concat(kept, allowed)).otherwise(F.col("headers")).alias("headers"),
    )
