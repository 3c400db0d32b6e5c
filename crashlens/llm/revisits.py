"""Resolving not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without
content. What the page said then is the latest earlier full response of the
same address, provided its validators agree, with the header fields that the
304 response may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that only track visitors.
TRACKING = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=.*)?$"
#: Fields that describe the stored content or one connection: a 304 response does not update them.
FIXED_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.``, default port, fragment,
    closing slash or tracking parameters; host in lower case; parameters
    sorted. NULL stays NULL."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.sort_array(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Header fields by lower-case name; of repeated names the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def merge_headers(stored: Column, update: Column) -> Column:
    """``stored`` fields (lower-case names) updated by those of a 304 response."""
    new = F.map_filter(update, lambda name, _: ~name.isin(*FIXED_FIELDS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(new), name)), new)


def validators_agree(stored: Column, update: Column) -> Column:
    """Whether a 304 response speaks of the stored one: its entity tag is the
    same (weak or strong), or without one its modification time; a response
    without either is taken at its word."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(update) == tag(stored), F.when(update["etag"].isNull(), F.coalesce(
        update["last-modified"] == stored["last-modified"], update["last-modified"].isNull())), F.lit(False))


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row per revisit row of ``records``: record_id, url (canonical), time,
    outcome, response_id, headers and payload.

    ``records`` has record_id, kind ("response" or "revisit"), url, time,
    status, headers (a map) and payload. Full responses have status 200. The
    latest one strictly before the revisit counts; among those of one time,
    the greatest record_id. outcome is "resolved", "validators differ" (then
    response_id tells from what) or "no earlier response"; headers and
    payload are only filled when resolved. Revisits with NULL url or time
    find no response. Other columns are not carried. Responses without a
    record_id are not used; one that is stored more than once counts once, and
    should its copies differ, the least payload is taken.

    The captures of an address are searched in slices of ``slice_seconds``;
    each slice starts from the last response of the slices before it, so a
    page that was captured very often is spread over many tasks.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull()
    events = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "time", F.unix_micros("time").alias("at"),
        F.floor(F.unix_micros("time") / (slice_seconds * 1_000_000)).alias("slice"), full.alias("is_full"),
        lower_names(F.col("headers")).alias("headers"))
    last_of_slice = events.where("is_full AND url IS NOT NULL AND at IS NOT NULL").groupBy("url", "slice").agg(
        F.max_by(F.struct("record_id", "headers"), F.struct("at", "record_id")).alias("last"))
    # One row per address and slice with any capture: small beside the records.
    slices = events.select("url", "slice").distinct().join(last_of_slice, ["url", "slice"], "left")
    carried = slices.select("url", "slice", F.last("last", ignorenulls=True).over(
        Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    in_slice = F.max_by(F.struct("record_id", "headers"), F.when(F.col("is_full"), F.struct("at", "record_id"))).over(
        Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    matched = events.withColumn("near", in_slice).where(~F.col("is_full")).join(carried, ["url", "slice"], "left").withColumn(
        "stored", F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), F.coalesce("near", "carried")))
    agree = validators_agree(F.col("stored.headers"), F.col("headers"))
    judged = matched.select(
        "record_id", "url", "time",
        F.when(F.col("stored").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ").alias("outcome"),
        F.col("stored.record_id").alias("response_id"),
        F.when(F.col("stored").isNotNull() & agree, merge_headers(F.col("stored.headers"), F.col("headers"))).alias("headers"))
    payloads = records.where(full).groupBy(F.col("record_id").alias("_response")).agg(F.min("payload").alias("payload"))
    return judged.join(payloads, (F.col("response_id") == F.col("_response")) & (F.col("outcome") == "resolved"), "left").drop("_response")
