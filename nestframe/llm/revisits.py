"""Resolve not-modified revisits of a web archive to the full response they stand for.

A revisit record says that a page had not changed since an earlier capture. It
is joined as of its time with the latest earlier full response of the same
canonical URL; if the validators of both agree, the response stands for it, with
the headers that a not-modified answer may update.

Captures of one URL are searched in pieces of time: within a piece by a window,
and across pieces through the last response of each, so that a URL with a large
share of all captures spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_SECONDS = 86_400

# Headers that describe the stored body or one connection; a not-modified answer can't change them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, default port, fragment, ``utm_`` parameter or
    final slash; the host in lower case, the path as it stands."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/]+$", ""))


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ only by case the first stays. Null is no header."""
    names = F.transform(F.map_keys(headers), F.lower)
    first = F.filter(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_position(names, F.element_at(names, k)) == k)
    entries = F.transform(first, lambda k: F.struct(F.element_at(names, k), F.element_at(F.map_values(headers), k)))
    return F.when(F.size(headers) > 0, F.map_from_entries(entries)).otherwise(F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))


def resolve_revisits(captures: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``record_id, url, captured_at, state, response_id, headers`` for every capture.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` and ``headers`` (name to
    value). A full response is a response with status 200. ``state`` is

    * ``response`` for captures that aren't revisits; they keep their headers,
    * ``resolved`` for a revisit whose validators agree with the latest earlier
      full response, named by ``response_id``; its headers are that response's,
      updated by the revisit's except for those in ``KEPT_HEADERS``,
    * ``changed`` if the validators differ, ``unchecked`` if the two share none,
    * ``missing`` if there is no earlier full response, or no URL or time.

    ETags are compared first, without their weakness mark, then Last-Modified.
    Captures at the same time are ordered by ``record_id``. Repeated records are
    resolved alike; null headers are no headers; other columns are ignored.
    """
    rows = captures.select("record_id", "url", "captured_at", "kind", "status", lower_names(F.col("headers")).alias("headers")).withColumns(
        {
            "page": canonical_url(F.col("url")),
            "piece": F.floor(F.unix_timestamp("captured_at") / piece_seconds),
            "full": F.coalesce((F.col("kind") == "response") & (F.col("status") == 200) & F.col("captured_at").isNotNull(), F.lit(False)),
        }
    )
    response = F.struct("record_id", "headers")
    last_of_piece = rows.filter("full and page is not null").groupBy("page", "piece").agg(F.max_by(response, F.struct("captured_at", "record_id")).alias("last"))
    asked = rows.filter("kind = 'revisit' and page is not null").select("page", "piece").distinct()
    before = Window.partitionBy("page").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        asked.join(last_of_piece, ["page", "piece"], "full")
        .withColumn("carried", F.last("last", ignorenulls=True).over(before))
        .select(F.col("page").alias("__page"), F.col("piece").alias("__piece"), "carried")
    )
    within = Window.partitionBy("page", "piece").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("near", F.last(F.when(F.col("full"), response), ignorenulls=True).over(within))
        .join(carried, (F.col("page") == F.col("__page")) & (F.col("piece") == F.col("__piece")), "left")
        .withColumn("source", F.coalesce("near", "carried"))
    )

    def same(name: str) -> Column:
        own, other = (F.regexp_replace(F.element_at(headers, name), "^W/", "") for headers in (F.col("headers"), F.col("source.headers")))
        return own == other

    agrees = F.coalesce(same("etag"), same("last-modified"))
    state = (
        F.when(~F.col("kind").eqNullSafe("revisit"), "response")
        .when(F.col("source").isNull() | F.col("captured_at").isNull(), "missing")
        .when(agrees.isNull(), "unchecked")
        .when(agrees, "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    kept = F.map_filter("source.headers", lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("state") == "resolved"
    return found.withColumn("state", state).select(
        "record_id",
        "url",
        "captured_at",
        "state",
        F.when(resolved, F.col("source.record_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )
