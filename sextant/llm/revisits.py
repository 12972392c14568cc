"""Resolution of not-modified revisits in crawl archives.

A revisit record says that a page had not changed; its content is that of the latest earlier full
response for the same canonical URL. Records are put in order of URL and time over range
partitions, which split even a single URL that holds a large part of all records. Within a
partition the last response is carried forward; a small table carries it on to the partitions
after it.

The validators that a revisit repeats (entity tag, modification time, payload digest) must agree
with that response. Headers of the revisit then replace those of the response, apart from those
that describe the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.common import saved

#: Headers that describe the stored body and are never taken from a not-modified answer.
BODY_HEADERS = ["content-length", "content-encoding", "content-range", "content-type",
                "transfer-encoding", "content-md5"]
VALIDATORS = ["etag", "last-modified"]
#: A response is copied once for each such part of all revisits that it answers.
REVISIT_PARTS = 1000


def canonical_url(url: Column) -> Column:
    """Host in lower case, without scheme, fragment, default port, tracking parameters or a
    slash at the end: the same page crawled under such variants has one canonical URL."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, "^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    rest = F.regexp_replace(bare, "^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*", "")
    rest = F.regexp_replace(rest, "(?<=[?&])(?:utm_[^=&]*|gclid|fbclid)(?:=[^&]*)?(?:&|$)", "")
    return F.concat(F.regexp_replace(host, ":(?:80|443)$", ""),
                    F.regexp_replace(F.regexp_replace(rest, "[?&]+$", ""), "/$", ""))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then coincide the last value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.element_at(F.filter(
        entries, lambda e: F.lower(e["key"]) == n), -1)["value"])))


def _order_in_ranges(records: DataFrame) -> DataFrame:
    """Records without payload, with their canonical URL and the range they fall into."""
    slim = records.select(
        "record_id", "record_type", "captured_at", "payload_digest",
        _lower_names(F.col("headers")).alias("headers"),
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("page"))
    # Full responses come before revisits of the same moment.
    slim = slim.withColumn("late", (F.col("record_type") != "response").cast("int"))
    ranged = slim.repartitionByRange("page", "captured_at", "late", "record_id")
    return saved(ranged.withColumn("range", F.spark_partition_id()), "crawl-order")


def _with_payloads(found: DataFrame, records: DataFrame) -> DataFrame:
    """``found`` with the payload of each resolved row's response.

    Rows are dealt by response and copy number. A response that answers very many revisits has
    several copies, fewer than two thousand over all responses, so none is a task of its own.
    """
    part = max(1, found.count() // REVISIT_PARTS)
    uses = found.where("status = 'resolved'").groupBy("response_id").agg(F.count("*").alias("n"))
    busy = F.broadcast(uses.where(F.col("n") > part).select(
        "response_id", F.ceil(F.col("n") / part).alias("copies")))
    copies = F.coalesce("copies", F.lit(1).cast("long"))
    spread = F.xxhash64("record_id", "captured_at")
    # Rows that get no payload are dealt by their hash alone.
    dealt = found.join(busy, "response_id", "left").withColumn(
        "copy", F.when(F.col("status") == "resolved", F.pmod(spread, copies)).otherwise(spread))
    payloads = records.where("record_type = 'response' and record_id is not null").select(
        F.col("record_id").alias("response_id"), "payload").join(busy, "response_id", "left").select(
        "response_id", "payload", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"))
    return dealt.join(payloads.dropDuplicates(["response_id", "copy"]), ["response_id", "copy"], "left")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, page, captured_at, response_id, status, headers, payload``.

    ``records`` has ``record_id, record_type`` (``response`` or ``revisit``), ``url, captured_at,
    headers, payload_digest, payload``. ``status`` is ``resolved``, ``no_response`` (no earlier
    full response) or ``changed`` (a validator disagrees); only resolved rows have a payload and
    merged headers. Of responses captured at the same moment the one with the largest id counts.
    Validators that either side lacks agree. Records without a time or type are left out, and
    those without a URL belong together. Repeated rows give repeated results; an empty table
    gives an empty result; other columns are ignored.
    """
    ordered = _order_in_ranges(records.where(
        "captured_at is not null and record_type in ('response', 'revisit')"))
    response = F.when(F.col("record_type") == "response", F.struct(
        "captured_at", "record_id", "payload_digest", "headers"))
    within = Window.partitionBy("range", "page").orderBy("captured_at", "late", "record_id")
    carried = ordered.where("record_type = 'response'").groupBy("page", "range").agg(F.max_by(
        F.struct("captured_at", "record_id", "payload_digest", "headers"),
        F.struct("captured_at", "record_id")).alias("closing"))
    ranges = ordered.select("page", "range").distinct().join(carried, ["page", "range"], "left")
    before = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("opening", F.last("closing", ignorenulls=True).over(before)).where(
        "opening is not null").select("page", "range", "opening")
    found = ordered.withColumn("nearest", F.last(response, ignorenulls=True).over(within)).where(
        "record_type = 'revisit'").join(ranges, ["page", "range"], "left").withColumn(
        "response", F.coalesce("nearest", "opening"))
    same = (F.coalesce(F.col("payload_digest") == F.col("response.payload_digest"), F.lit(True)))
    for name in VALIDATORS:
        same = same & F.coalesce(F.col("headers")[name] == F.col("response.headers")[name],
                                 F.lit(True))
    status = F.when(F.col("response").isNull(), "no_response").when(same, "resolved").otherwise(
        "changed")
    taken = F.map_filter("headers", lambda k, _: ~k.isin(BODY_HEADERS))
    kept = F.map_filter(F.col("response.headers"), lambda k, _: ~F.map_contains_key(taken, k))
    resolved = saved(found.withColumn("status", status).select(
        "record_id", "page", "captured_at", F.col("response.record_id").alias("response_id"),
        "status", F.when(F.col("status") == "resolved", F.map_concat(kept, taken)).alias("headers")),
        "resolved-revisits")
    return _with_payloads(resolved, records).select(
        "record_id", "page", "captured_at", "response_id", "status", "headers",
        F.when(F.col("status") == "resolved", F.col("payload")).alias("payload"))
