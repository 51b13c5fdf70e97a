"""Completes "not modified" web captures from the last full response to the same address.

A crawler that is told 304 stores no content. Each such revisit is joined to the latest earlier
full response by canonical address; if its validators agree, the stored headers are updated by
those that a 304 may change. Captures are sorted over all machines by address and time, so a page
captured millions of times spreads over many tasks; only the last response of a part is carried
into the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfeed.llm.common import sorted_parts

#: Headers that describe the content sent; a 304 sends none, so the stored ones stay.
CONTENT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range",
                   "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, ``www.``, default port, fragment, tracking
    parameters and closing slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&]*(&|$)", "")
    url = F.regexp_replace(url, r"[?&]+$", "")
    parts = r"^(?:[A-Za-z][\w+.-]*://)?(?:[wW]{3}\.)?([^/?:]*)(?::(?:80|443)(?=[/?]|$))?(.*)$"
    host, rest = F.regexp_extract(url, parts, 1), F.regexp_extract(url, parts, 2)
    return F.concat(F.lower(host), F.regexp_replace(rest, r"/+(?=\?|$)", ""))


def named_alike(headers: Column) -> Column:
    """Headers with lower-case names; of repeated names the last counts, null is no header."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(entries, lambda e, i: F.array_position(
        F.slice(names, i + 2, F.size(names)), F.lower(e["key"])) == 0)
    return F.map_from_entries(F.transform(
        last, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def agree(name: str) -> Column:
    """Whether a validator is the same in both captures, or missing in one; weak tags count."""
    one, other = (F.regexp_replace(F.element_at(h, name), "^W/", "") for h in (F.col("own"), F.col("full.headers")))
    return F.coalesce(one == other, F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete every revisit among ``captures``.

    Takes ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
    ``payload_digest``; 304 marks a revisit and 200 a full response, other rows are ignored. At
    the same time the smaller ``record_id`` is the earlier. Returns one row per revisit:
    ``record_id``, ``url``, ``captured_at``, ``outcome``, ``refers_to`` (the full response's id),
    ``payload_digest`` and the merged ``headers``. The outcome is ``resolved``, ``changed`` (a
    validator differs) or ``no response`` (none earlier, or no address or time); only resolved
    revisits get a response's content and headers.
    """
    known = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    own = named_alike(F.col("headers"))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", own.alias("own"), (F.col("status") == 304).alias("revisit"),
        # Captures that cannot be placed are dealt out by id and meet nothing.
        F.when(known, canonical_url(F.col("url"))).otherwise(
            F.concat(F.lit("\0"), F.coalesce(F.col("record_id").cast("string"), F.lit("")))).alias("page"),
        F.when(known & (F.col("status") == 200), F.struct(
            F.col("record_id").alias("id"), F.col("payload_digest").alias("digest"),
            own.alias("headers"))).alias("response"))
    parts = sorted_parts(rows, [F.col("page"), F.col("captured_at"), F.col("record_id")])
    here = Window.partitionBy("_part", "page").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # Pages that go on in a later part: at most one per border between parts.
    ends = parts.groupBy("_part", "page").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.col("_row"))).alias("response"))
    spread = parts.groupBy("page").agg(F.min("_part").alias("a"), F.max("_part").alias("b")).where("a < b")
    parts_before = Window.partitionBy("page").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.join(F.broadcast(spread.select("page")), "page").select(
        "_part", "page", F.last("response", True).over(parts_before).alias("carried"))
    full = F.coalesce(F.last("response", True).over(here), F.col("carried"))
    joined = (parts.join(F.broadcast(carried), ["_part", "page"], "left")
              .withColumn("full", full).where("revisit"))
    outcome = (F.when(F.col("full").isNull(), "no response")
               .when(agree("etag") & agree("last-modified"), "resolved").otherwise("changed"))
    update = F.map_filter("own", lambda k, v: ~k.isin(*CONTENT_HEADERS))
    stay = F.map_filter("full.headers", lambda k, v: ~F.map_contains_key(F.col("own"), k) | k.isin(*CONTENT_HEADERS))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(resolved, F.col("full.id")).alias("refers_to"),
        F.when(resolved, F.col("full.digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(stay, update)).otherwise(F.col("own")).alias("headers"))
