"""Removal of boilerplate lines by how common they are within their own site.

For every site, the pages that contain a line are divided by all pages of the site. A line above
the ratio is boilerplate there and is dropped, while the same line stays on sites where it is
rare. Everything runs in Spark's own expressions. The lines above the ratio are few (at most the
mean number of lines of a page divided by the ratio), so each site's list joins its pages as one
small row and the texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.links import written

RATIO = 0.1
#: A source mixes many sites and authors, so that a line repeated by some of them has a smaller share of it.
SOURCE_RATIO = 0.05
#: A line that only one page has is that page's own, however small the site is.
MIN_PAGES = 2

#: Tags that end a line when a page is shown.
BLOCK_TAGS = ("address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
              "head header hr html li main nav ol option p pre section table td th title tr ul").split()
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The visible text of a web page, one line for each block."""
    text = F.regexp_replace(html, r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{'|'.join(BLOCK_TAGS)})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                          min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of each site taken out of the column ``text``.

    A line is dropped where more than ``ratio`` of the site's pages, and ``min_pages`` at least,
    contain it; spaces around it don't matter and a repeat on one page counts once. Blank lines are
    kept. All rows and columns come back, along with ``n_lines`` and ``n_dropped``, which replace
    columns of those names. Pages without a site form a site of their own; a null text has no lines
    and stays null; a page that held nothing else becomes empty.
    """
    lines = F.split(F.col("text"), "\n")
    seen = pages.select(F.col(site).alias("site"), F.col(text).alias("text"))
    counts = (seen.select("site", F.explode(F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_key))).alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    totals = seen.groupBy("site").agg(F.count("*").alias("total"))
    common = (counts.join(totals, counts["site"].eqNullSafe(totals["site"])).where(F.col("pages") > ratio * F.col("total"))
              .groupBy(counts["site"]).agg(F.collect_list("line").alias("common")))

    # The page travels as one struct, so that no column of it can clash with those added here.
    small = written(common, "boilerplate").alias("small")
    page = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    joined = page.join(small, F.col(f"page.`{site}`").eqNullSafe(F.col("small.site")), "left")
    before = F.split(F.col(f"page.`{text}`"), "\n")
    after = F.when(F.col("common").isNull(), before).otherwise(
        F.filter(before, lambda x: (F.trim(x) == "") | ~F.array_contains("common", _line_key(x))))
    parts = joined.select("page", F.size(before).alias("n_lines"), after.alias("after"))
    added = ("n_lines", "n_dropped")
    return parts.select(
        *[F.array_join("after", "\n").alias(c) if c == text else F.col(f"page.`{c}`").alias(c) for c in pages.columns if c not in added],
        F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("n_lines") - F.size("after"), F.lit(0)).cast("long").alias("n_dropped"))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``pages`` table as text without each host's boilerplate lines."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select("page_id", F.nullif(host, F.lit("")).alias("host"), page_text(F.col("html")).alias("text"))
    # Parsing costs more than storing the text, which is read twice.
    return drop_site_boilerplate(written(read, "page-text"), site="host").select("page_id", "host", "n_lines", "n_dropped", "text")


def without_source_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with each source's boilerplate lines taken out of the texts; ``n_chars`` follows if there is one."""
    cleaned = drop_site_boilerplate(docs, ratio=SOURCE_RATIO)
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return cleaned.select(*[size.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])
