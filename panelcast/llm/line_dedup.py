"""Boilerplate lines: text that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIED_SHARE = 0.5


def _line_keys(text: str | Column) -> Column:
    """Hashes of a text's different lines without surrounding blanks; blank lines have none."""
    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_key))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                      max_ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """(host, line_key, pages, host_pages) of the lines on more than `max_ratio` of a
    host's pages, and on `min_pages` pages at least.

    A header or footer often stands in one section of a site only, so a small share is
    enough. What two pages share may be a menu or the text of a page and its near copy, so it
    stays. Copying a page does not turn its own lines into boilerplate: exact copies count as
    one page, and a page that has over `COPIED_SHARE` of its lines in common with enough others
    is taken for a near copy, which only counts for lines that are frequent without it. Blank
    lines never count. Pages without a host form one host of their own.
    """
    pages = docs.select(F.col(host).alias("host"), F.xxhash64(F.col(text)).alias("page"),
                        F.col(text).alias("body")).filter("body is not null")
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    keys = pages.select("host", "page", _line_keys("body").alias("keys")).filter("size(keys) > 0")
    lines = keys.select("host", "page", F.size("keys").alias("lines"), F.explode("keys").alias("line_key")).distinct()
    frequent = (lines.groupBy("host", "line_key").agg(F.count("*").alias("pages"))
                .filter(F.col("pages") >= min_pages).alias("l")
                .join(totals.alias("t"), F.expr("l.host <=> t.host"))
                .filter(F.col("pages") > max_ratio * F.col("host_pages"))
                .select("l.host", "line_key", "pages", "host_pages"))
    shared = lines.alias("a").join(frequent.alias("b"), F.expr("a.line_key = b.line_key and a.host <=> b.host"))
    own = (shared.groupBy("a.host", "page").agg(
        F.collect_list("a.line_key").alias("keys"), (F.count("*") > COPIED_SHARE * F.max("lines")).alias("copied"))
        .filter("not copied").select("host", F.explode("keys").alias("line_key"))
        .groupBy("host", "line_key").agg(F.count("*").alias("own_pages")))
    return (frequent.alias("l").join(own.alias("o"), F.expr("l.line_key = o.line_key and l.host <=> o.host"))
            .filter((F.col("own_pages") >= min_pages) & (F.col("own_pages") > max_ratio * F.col("host_pages")))
            .select("l.host", "l.line_key", "pages", "host_pages"))


def drop_boilerplate(docs: DataFrame, key: str = "doc_id", host: str = "source",
                     text: str = "text", max_ratio: float = 0.01,
                     min_pages: int = 3) -> DataFrame:
    """`docs` with boilerplate lines removed from `text`, plus `dropped_lines`.

    Every row stays: a null text stays null, and a text of boilerplate only becomes empty.
    Rows that repeat a key all stay and are cleaned alike. A column of `docs` that is named
    dropped_lines gives way to the count. Only line keys are shuffled to find the lines; the
    texts move once, to meet the lines found in them.
    """
    found = boilerplate_lines(docs, host, text, max_ratio, min_pages)
    lines = docs.select(F.col(key).alias("page_key"), F.col(host).alias("host"),
                        F.explode(_line_keys(text)).alias("line_key"))
    hits = (lines.alias("a").join(found.alias("b"),
                                  F.expr("a.line_key = b.line_key and a.host <=> b.host"))
            .groupBy("page_key").agg(F.collect_set("a.line_key").alias("boilerplate")))
    parts, unwanted = F.split(docs[text], "\n"), hits["boilerplate"]
    kept = F.filter(parts, lambda x: ~F.array_contains(unwanted, _line_key(x)))
    joined = docs.join(hits, docs[key].eqNullSafe(hits["page_key"]), "left")
    dropped = F.when(unwanted.isNull(), 0).otherwise(F.size(parts) - F.size(kept))
    cleaned = F.when(unwanted.isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(cleaned.alias(text) if c == text else docs[c]) for c in docs.columns
                           if c != "dropped_lines"], dropped.cast("long").alias("dropped_lines"))
