"""Revisit records of a web archive resolved to the full response that they confirm.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Its content is that
of the latest earlier full response for the same address, provided that the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers of a 304 answer that replace those of the stored response (RFC 9111, RFC 9110 section 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Seconds of one address's records that are ordered together; busier addresses spread over more tasks.
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, "www.", default port, fragment, tracking parameters and a final slash go; the host is
    in lower case and parameters are sorted. A null address stays null.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?)://(?:(?i:www)\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"),
                                  lambda part: (part != "") & ~part.rlike(r"^(utm_[a-z]+|gclid|fbclid)=")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every revisit record with the response it stands for.

    `records`: record_id, url, captured_at (timestamp), kind ("response" or "revisit"), status,
    etag, last_modified, payload_digest and headers (map with lower-case names). Full responses are those of status 200.

    Result: record_id, canonical_url, captured_at, original_id, verdict, payload_digest, headers.
    `original_id` is the latest response before the revisit (of several at one moment the largest
    id). The strongest validator that both records have decides: `verdict` is "etag",
    "last-modified" or "digest" where it agrees, "changed" where it differs, "unchecked" without a
    common one and "missing" without an earlier response. Payload and merged headers are given
    only where the validator agrees. Records without url or time resolve to nothing.
    """
    moment = F.unix_micros("captured_at")
    response = F.when((F.col("kind") == "response") & (F.col("status") == 200) & F.col("captured_at").isNotNull(), F.struct(
        moment.alias("moment"), "record_id", "etag", "last_modified", "payload_digest",
        F.array_sort(F.map_entries("headers")).alias("headers")))
    rows = (records.withColumn("canonical_url", canonical_url(F.col("url")))
            .withColumn("_moment", moment).withColumn("_response", response)
            .withColumn("_slice", F.floor(F.col("_moment") / (slice_seconds * 1_000_000))))
    inside = Window.partitionBy("canonical_url", "_slice").orderBy("_moment").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_inside", F.max("_response").over(inside)).filter("kind = 'revisit'")
    earlier = Window.partitionBy("canonical_url").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.filter("canonical_url IS NOT NULL AND _slice IS NOT NULL")
              .groupBy("canonical_url", "_slice").agg(F.max("_response").alias("_last"))
              .withColumn("_before", F.max("_last").over(earlier)).drop("_last").filter("_before IS NOT NULL"))
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    joined = (found.join(before, ["canonical_url", "_slice"], "left")
              .withColumn("_original", F.when(known, F.coalesce("_inside", "_before"))))
    verdict = F.when(F.col("_original").isNull(), "missing")
    for name, column in (("etag", "etag"), ("last-modified", "last_modified"), ("digest", "payload_digest")):
        own, stored = F.col(column), F.col(f"_original.{column}")
        if name == "etag":  # answers without a body compare tags weakly (RFC 9110 section 8.8.3.2)
            own, stored = (F.regexp_replace(tag, r"^W/", "") for tag in (own, stored))
        verdict = verdict.when(own.isNotNull() & stored.isNotNull(), F.when(own == stored, name).otherwise("changed"))
    agreed = F.col("verdict").isin("etag", "last-modified", "digest")
    stored = F.map_from_entries("_original.headers")
    fresh = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                        lambda name, _: ~F.array_contains(F.map_keys(fresh), name))
    return (joined.withColumn("verdict", verdict.otherwise("unchecked"))
            .select("record_id", "canonical_url", "captured_at", F.col("_original.record_id").alias("original_id"), "verdict",
                    F.when(agreed, F.col("_original.payload_digest")).alias("payload_digest"),
                    F.when(agreed, F.map_concat(kept, fresh)).alias("headers")))
