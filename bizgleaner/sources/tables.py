"""Readers for the stored tables, with their declared schemas (nothing inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

KEYWORD_SHEET = T.StructType([
    T.StructField("sheet_id", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("industry", T.StringType()),
])

STATE_CODES = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

INDUSTRY_TERMS = T.StructType([
    T.StructField("industry_pos", T.IntegerType()),
    T.StructField("industry", T.StringType()),
    T.StructField("sub_industries", T.ArrayType(T.StringType())),
])

ZIP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LISTING_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REDIRECT_HOPS = T.StructType([
    T.StructField("hop_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

SCHEMAS = {
    "web_pages": WEB_PAGES,
    "keyword_sheet": KEYWORD_SHEET,
    "state_codes": STATE_CODES,
    "industry_terms": INDUSTRY_TERMS,
    "zip_pages": ZIP_PAGES,
    "listing_exports": LISTING_EXPORTS,
    "redirect_hops": REDIRECT_HOPS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def web_pages(spark, folder):
    return read_table(spark, folder, "web_pages")


def keyword_sheet(spark, folder):
    return read_table(spark, folder, "keyword_sheet")


def state_codes(spark, folder):
    return read_table(spark, folder, "state_codes")


def industry_terms(spark, folder):
    return read_table(spark, folder, "industry_terms")


def zip_pages(spark, folder):
    return read_table(spark, folder, "zip_pages")


def listing_exports(spark, folder):
    return read_table(spark, folder, "listing_exports")


def redirect_hops(spark, folder):
    return read_table(spark, folder, "redirect_hops")
