"""Resolve "not modified" revisit records of web archives to the response they stand for.

A revisit is matched to the latest full response captured earlier at the same canonical
URL, its validators are checked, and its headers update the stored ones as HTTP caches
do. Captures are put in one global order of URL and time that is cut into even parts, so
a URL with any share of all captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage

#: Headers that describe the empty revisit message or one connection, not the stored response.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and default port, path without closing slash, sorted query without tracking; null stays null."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda part: (part != "") & ~part.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """``headers`` with lower-case names; of names that differ only in case the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def merge_headers(stored: Column, new: Column) -> Column:
    """Stored headers updated by those of a "not modified" answer that may change them."""
    allowed = F.map_filter(new, lambda name, _: ~name.isin(NOT_MERGED))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit among ``records`` (record_id, record_type, url, captured_at, headers).

    ``state`` is ``resolved``, ``changed`` (the latest earlier response has another validator),
    ``unchecked`` (the revisit has none) or ``missing`` (no earlier response). ``response_id`` names
    the response and ``headers`` are the merged ones, both only when resolved. An entity tag is
    compared weakly and goes before the modification date. A response of the same instant is
    not earlier; of responses at one instant the largest id counts. Records without URL, time or
    known type are never matched.
    """
    full = F.col("record_type") == "response"
    rows = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("page"), full.alias("full"), lower_names(F.col("headers")).alias("headers")
    )
    order = ["page", "captured_at", "full", "record_id"]
    rows = cut_lineage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("full") & F.col("captured_at").isNotNull(), F.struct("page", "record_id", "headers"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.groupBy("part").agg(F.max_by(response, F.when(response.isNotNull(), F.struct(*order))).alias("end"))
    before = F.last("end", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row for each part
    found = rows.withColumn("near", F.last(response, ignorenulls=True).over(so_far)).where(~F.col("full"))
    found = found.join(ends.select("part", before.alias("before")), "part")
    latest = F.coalesce("near", "before")
    latest = F.when((latest["page"] == F.col("page")) & F.col("captured_at").isNotNull(), latest)
    tag, date = (lambda h: F.regexp_replace(h["etag"], "^W/", "")), (lambda h: h["last-modified"])
    own = F.col("headers")
    same = F.when(tag(own).isNotNull(), tag(own).eqNullSafe(tag(F.col("latest.headers")))).when(date(own).isNotNull(), date(own).eqNullSafe(date(F.col("latest.headers"))))
    state = F.when(F.col("latest").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    done = F.col("state") == "resolved"
    return found.withColumn("latest", latest).withColumn("state", state).select(
        "record_id", "url", "captured_at", "state",
        F.when(done, F.col("latest.record_id")).alias("response_id"),
        F.when(done, merge_headers(F.col("latest.headers"), own)).alias("headers"),
    )
