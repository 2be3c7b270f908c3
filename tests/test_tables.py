"""Jobs on the stored tables: DuckDB statements that state the same results, laws the
results must satisfy, and checks on the physical plans."""

import duckdb
import pytest
from pyspark.sql import functions as F

from bizgleaner.operators import pages
from bizgleaner.plans import cleaner, collector
from bizgleaner.sources import tables

SQL_JOBS = {
    "latest_pages": (collector.latest_pages, collector.LATEST_PAGES_SQL),
}


def _norm(value):
    return None if value is None else str(value)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_duckdb(spark, folder, name):
    job, sql = SQL_JOBS[name]
    con = duckdb.connect()
    for table in ("web_pages", "keyword_sheet", "state_codes", "industry_terms"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables.table_path(folder, table)}')")
    expected = con.execute(sql).fetchall()
    got = job(spark, folder)
    assert got.columns == [d[0] for d in con.description]
    width = 3 if name == "latest_pages" else len(got.columns)

    def key(r):
        return tuple((v is None, _norm(v)) for v in r[:width])

    assert sorted((tuple(r)[:width] for r in got.collect()), key=key) == sorted(
        (tuple(r)[:width] for r in expected), key=key
    )


def test_latest_pages_laws(spark, folder):
    raw = tables.web_pages(spark, folder)
    latest = pages.latest_pages(raw)
    assert latest.count() == raw.select("url").distinct().count()
    older = raw.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "page_id", F.col("page_id") + F.lit(10**12)
    )
    again = pages.latest_pages(raw.unionByName(older))
    assert sorted(again.select("page_id").collect()) == sorted(latest.select("page_id").collect())


def test_report_laws(spark, folder):
    report = cleaner.state_report(spark, folder)
    marked = report.groupBy("state").agg(F.count_if("is_duplicate_address").alias("m"))
    review = cleaner.duplicate_address_review(spark, folder).groupBy("state").agg(F.sum("n").alias("m"))
    assert sorted(marked.where("m > 0").collect()) == sorted(review.collect())
    dup = cleaner.duplicate_rows(spark, folder)
    assert dup.groupBy("state", "address").count().where("count < 2").count() == 0


def test_extract_zip_keeps_leading_zeros(spark, folder):
    rows = cleaner.extract_zip(spark, folder).where("zip_code is not null").collect()
    assert all(len(r["zip_code"]) in (5, 10) and r["address"].endswith(r["zip_code"]) for r in rows)


def test_report_plan_is_native_and_window_free(spark):
    from bizgleaner.operators import cleaning

    listings = spark.createDataFrame(
        [("fl", "Retail", "A", "1 Main St X, FL 14511", None, "(1)", None, [], None)],
        "state string, industry string, business_name string, address string, external_link string, "
        "phone_number string, additional_info string, emails array<string>, business_hours string",
    )
    zips = spark.createDataFrame([("fl", 0, "14511", "c", "k")],
                                 "state string, row_pos int, zip_code string, city string, county string")
    report = cleaning.clean_listings(listings, zips)
    text = report._jdf.queryExecution().executedPlan().toString()
    for node in ("Window", "MapInArrow", "ArrowEvalPython", "BatchEvalPython"):
        assert node not in text
    assert report.count() == 1
