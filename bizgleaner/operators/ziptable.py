"""The ZIP-code dimension, read from one stored ZIP listing page per state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.operators import pages, relational
from bizgleaner.operators.pages import latest_version


def latest_zip_pages(zip_pages: DataFrame) -> DataFrame:
    """Per url the fetch with the latest fetched_at, ties by greater page_id."""
    return latest_version(zip_pages, "url", ["fetched_at"], "page_id")


def zip_table_rows(zip_pages: DataFrame) -> DataFrame:
    """Every row of each page's ``table.inner_table``, first three cells named, headings included."""
    parsed = pages.extract(latest_zip_pages(zip_pages), ["table_rows"], keep=["url"])
    rows = parsed.select("url", F.posexplode("table_rows").alias("row_pos", "cells"))
    return rows.select(
        "url",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.get("cells", 0).alias("zip_code"),
        F.get("cells", 1).alias("city"),
        F.get("cells", 2).alias("county"),
    )


def skip_rows(rows: DataFrame, n: int = 2, pos: str = "row_pos") -> DataFrame:
    """Drop the first ``n`` rows of each page (the headings), counted per page."""
    return rows.where(F.col(pos) >= n)


def page_state_name(url: str = "url"):
    """The state name in a ZIP page URL: its first path segment, percent-escapes decoded."""
    segment = F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/?#]*)", 1)
    return F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def build_zip_table(zip_pages: DataFrame, state_codes: DataFrame) -> DataFrame:
    """ZIP, city and county rows per state (lower-case code); nothing is deduplicated.

    A page whose URL names no known state is skipped. The code table is a fixed
    57-row dimension, broadcast behind a row-count check.
    """
    rows = skip_rows(zip_table_rows(zip_pages))
    codes = state_codes.select("state_name", F.lower("state_code").alias("state"))
    named = rows.withColumn("state_name", page_state_name())
    return named.join(relational.broadcast_bounded(codes), "state_name", "inner").select(
        "state", "row_pos", "zip_code", "city", "county"
    )
