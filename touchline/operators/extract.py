"""Candidate extraction from flat (primary-tier) search pages, JVM-side.

A page is cut into its table-row records once.  Each record is cut into its
links, images and cells, and every field is picked from those.  Only records that
hold '&' have character references to decode; the decoder sees NULL for all
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import WS_CLASS, html_unescape_array, py_trim, repair_money, strip_tags
from touchline.schemas import PRIMARY
from touchline.site import DEFAULT_SITE, SiteLayout, attributes, content, elements, origin
from touchline.sources.pages import good_pages, spread_pages

# A record: '<tr ...>' up to the nearest '</tr>', any case, across lines.
ROW_RE = r"(?is)<tr[^>]*>(.*?)</tr>"

# Money text anywhere in a row: sign, digits with separators, scale letter.
MONEY_RE = r"(?U)[€$£]" + WS_CLASS + r"*[\d.,]+" + WS_CLASS + r"*[mkMK]?"


def split_rows(pages: DataFrame) -> DataFrame:
    """``request_key, pos, row_html, origin`` for every record of every good primary page.

    ``origin`` is the site's address, from the page's own URL.
    """
    primary = spread_pages(good_pages(pages, PRIMARY).select("request_key", "url", "html"))
    return primary.select(
        "request_key",
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(ROW_RE), 1)).alias("pos", "row_html"),
        origin(F.col("url")).alias("origin"),
    ).withColumn("pos", F.col("pos").cast("int"))


def absolute_url(href: Column, site_origin: Column) -> Column:
    return F.when(href.startswith("/"), F.concat(site_origin, href)).otherwise(href)


def flat_candidates(records: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """All candidate fields of the records that have a profile link.

    * name and url: text and address of the first profile link
    * labels: texts of the club links, then one label for each image, its last
      filled title or alternative text; empty ones are dropped
    * value_raw: text of the first value cell; without one, or if it is empty, the
      first money text of the whole repaired record
    """
    row = F.col("row_html")
    cut = records.where(row.contains("<")).select(
        "request_key", "pos", "origin", row, elements(row, "a").alias("links"), elements(row, "img").alias("images"), elements(row, "td").alias("cells")
    )
    profile = F.get(F.filter("links", lambda link: site.leads_to(link, site.profile_path)), F.lit(0))
    cell = F.get(F.filter("cells", site.is_value_cell), F.lit(0))
    picked = cut.withColumn("profile", profile).withColumn("cell", F.coalesce(strip_tags(content(cell, "td")), F.lit("")))
    clubs = F.transform(F.filter("links", lambda link: site.leads_to(link, site.club_path)), lambda link: strip_tags(content(link, "a")))
    titles = F.transform("images", lambda image: F.try_element_at(F.filter(attributes(image.head, "title", "alt"), lambda v: v != ""), F.lit(-1)))
    # A cell that holds a reference may turn out to be blank.
    no_cell = (py_trim("cell") == "") | F.col("cell").contains("&")
    href = F.get(F.filter(attributes(F.col("profile.head"), "href"), lambda v: v.contains(site.profile_path)), F.lit(0))
    fixed = F.array(href, strip_tags(content(F.col("profile"), "a")), F.col("cell"), F.when(no_cell, strip_tags(row)).otherwise(""))
    # Records without a profile link are dropped after the decoding: a filter before it would look for the links twice.
    found = F.when(F.col("profile").isNotNull(), F.concat(fixed, clubs, F.filter(titles, lambda t: t.isNotNull())))
    raw = picked.select("request_key", "pos", "origin", found.alias("raw"))
    read = raw.select("request_key", "pos", "origin", F.transform(html_unescape_array("raw"), py_trim).alias("texts")).where("texts IS NOT NULL")

    def text(i: int) -> Column:
        return F.get("texts", F.lit(i))

    money = F.coalesce(py_trim(F.regexp_substr(repair_money(F.get("texts", F.lit(3))), F.lit(MONEY_RE))), F.lit(""))
    labels = F.filter(F.slice("texts", F.lit(5), F.size("texts")), lambda label: label != "")
    return read.select(
        "request_key",
        F.lit(PRIMARY).alias("tier"),
        "pos",
        text(1).alias("name"),
        absolute_url(text(0), F.col("origin")).alias("url"),
        labels.alias("labels"),
        F.when(text(2) != "", text(2)).otherwise(money).alias("value_raw"),
    )


def extract_links(records: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    return flat_candidates(records, site).select("request_key", "pos", "name", "url")


def extract_labels(records: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    return flat_candidates(records, site).select("request_key", "pos", "labels")


def extract_values(records: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    return flat_candidates(records, site).select("request_key", "pos", "value_raw")
