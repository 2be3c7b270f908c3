"""The cleaner as jobs over a table folder: exports in, per-state reports and audits out.

Each function takes a SparkSession and the folder holding the stored tables and returns
a DataFrame. Functions that write files put them under the session's output folder
(see :func:`bizgleaner.session.output_dir`).
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizgleaner import session as sessions
from bizgleaner.functions import columns
from bizgleaner.operators import cleaning, relational, ziptable
from bizgleaner.sources import exports, sinks, tables

CleanerRun = namedtuple("CleanerRun", "report written zip_audit invalid_zips missing_zips duplicates address_counts")


# -- reading ---------------------------------------------------------------------

def read_listing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows of the current export folder, each file bound by its own header."""
    return exports.read_listing_exports(tables.listing_exports(spark, folder), tables.state_codes(spark, folder))


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every file version and record the export reader skips or leaves out, and why."""
    return exports.export_findings(tables.listing_exports(spark, folder), tables.state_codes(spark, folder))


def union_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every current .csv export, whatever its header or naming style, aligned by column name."""
    return exports.union_listings(tables.listing_exports(spark, folder))


def parsed_listing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed export rows, parsed once and written as a table in the shared folder.

    Jobs that read the rows in several branches (the report's count and its rows, the
    audits) scan this columnar copy instead of parsing every CSV body again per branch.
    """
    return relational.reuse(read_listing_exports(spark, folder), "listing_rows")


def _kept(spark, folder, listings=None):
    listings = read_listing_exports(spark, folder) if listings is None else listings
    return cleaning.drop_missing_address(cleaning.drop_unidentified(listings))


# -- projections and filters -----------------------------------------------------

def select_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exported listings projected to the eight report columns in their fixed order."""
    return cleaning.select_listing_columns(read_listing_exports(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exported listings without the optional teaser and bullets-container columns."""
    dropped = cleaning.drop_columns(read_listing_exports(spark, folder), ["teaser", "bullets-container"])
    return dropped.select("export_id", "record_pos", "extra")


def drop_unidentified(spark: SparkSession, folder: str) -> DataFrame:
    """Exported listings with a business name or a phone number."""
    kept = cleaning.drop_unidentified(read_listing_exports(spark, folder))
    return kept.select("export_id", "record_pos", "state", "business_name", "phone_number")


def drop_missing_address(spark: SparkSession, folder: str) -> DataFrame:
    """Identified exported listings that have an address."""
    return _kept(spark, folder).select("export_id", "record_pos", "state", "address")


def extract_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP code at the end of each exported address, as a string."""
    rows = read_listing_exports(spark, folder)
    return rows.select("export_id", "record_pos", "address", columns.extract_zip("address").alias("zip_code"))


def invalid_zips(spark: SparkSession, folder: str, prefix: str = "9") -> DataFrame:
    """Audit: kept listings whose ZIP is not five characters starting with ``prefix``."""
    rows = cleaning.invalid_zips(cleaning.with_zip(_kept(spark, folder)), prefix)
    return rows.select("export_id", "record_pos", "state", "address", "zip_code")


def missing_zip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Audit: per state, kept listings and those whose address has no trailing ZIP."""
    return cleaning.missing_zip_count(_kept(spark, folder))


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Kept listings with the mark of an address that occurs more than once in its state."""
    kept = _kept(spark, folder, parsed_listing_exports(spark, folder))
    rows = cleaning.flag_duplicates(kept, keys_present=True)
    return rows.select("export_id", "record_pos", "state", "address", "is_duplicate_address")


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's unioned exported listings numbered from 0 in file and record order."""
    current = exports.current_names(tables.listing_exports(spark, folder))
    rows = parsed_listing_exports(spark, folder).select("export_id", "record_pos", "state")
    named = rows.join(current, "export_id", "inner")
    return cleaning.number_rows(named).select("export_id", "record_pos", "state", "row_no")


# -- the ZIP dimension -----------------------------------------------------------

def zip_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the ZIP table on each stored ZIP page, headings included."""
    return ziptable.zip_table_rows(tables.zip_pages(spark, folder))


def skip_rows(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """ZIP table rows without the first ``n`` (heading) rows of each page."""
    return ziptable.skip_rows(zip_table_rows(spark, folder), n)


def build_zip_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP-code dimension: state, row_pos, zip_code, city, county."""
    return ziptable.build_zip_table(tables.zip_pages(spark, folder), tables.state_codes(spark, folder))


def enrich_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Kept listings joined to their own state's ZIP rows, adding city and county."""
    joined = cleaning.enrich_by_zip(cleaning.with_zip(_kept(spark, folder)), build_zip_table(spark, folder))
    return joined.select("export_id", "record_pos", "state", "zip_code", "city", "county")


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept listings with city and county, state name and industry details from three lookup tables."""
    states = tables.state_codes(spark, folder).select(F.lower("state_code").alias("state"), "state_name")
    industries = tables.industry_terms(spark, folder).withColumn("industry", columns.strip_ws("industry"))
    joined = cleaning.enrich_in_turn(cleaning.with_zip(_kept(spark, folder)), [
        (build_zip_table(spark, folder).drop("row_pos"), ["state", "zip_code"]),
        (relational.broadcast_bounded(states), ["state"]),
        (relational.broadcast_bounded(industries), ["industry"]),
    ])
    return joined.select("export_id", "record_pos", "state", "zip_code", "city", "county", "state_name",
                         "industry", "industry_pos", "sub_industries")


def zip_audit(spark: SparkSession, folder: str, prefix: str = "9") -> DataFrame:
    """Per-state ZIP audit of kept listings: missing, ZIP+4, unmatched and off-prefix counts."""
    return cleaning.zip_audit(cleaning.with_zip(_kept(spark, folder)), build_zip_table(spark, folder), prefix)


# -- the report ------------------------------------------------------------------

def state_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned report rows of every state (only the parsed export rows are written)."""
    return cleaning.clean_listings(parsed_listing_exports(spark, folder), build_zip_table(spark, folder))


def run_cleaner(listings: DataFrame, zips: DataFrame, path: str, prefix: str = "9") -> CleanerRun:
    """The cleaner end to end for all states in one plan, writing one report per state.

    The audits are returned beside the report and never filter it. ``listings`` is read
    by every one of them: pass a materialised table (see :func:`parsed_listing_exports`).
    """
    kept = cleaning.with_zip(cleaning.drop_missing_address(cleaning.drop_unidentified(listings)))
    report = relational.reuse(cleaning.clean_listings(listings, zips))
    written = sinks.write_state_reports(report, path, materialized=True)
    return CleanerRun(
        report=report,
        written=written,
        zip_audit=cleaning.zip_audit(kept, zips, prefix),
        invalid_zips=cleaning.invalid_zips(kept, prefix),
        missing_zips=cleaning.missing_zip_count(kept),
        duplicates=cleaning.duplicate_rows(report),
        address_counts=cleaning.address_counts(report),
    )


def clean_state_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Union the city exports per state, drop incomplete rows, add city and county by ZIP,
    mark shared addresses and write sorted per-state reports; returns the report rows."""
    run = run_cleaner(parsed_listing_exports(spark, folder), build_zip_table(spark, folder),
                      sessions.run_dir(spark, "state_reports"))
    return run.report


def clean_reports_with_options(spark: SparkSession, folder: str) -> DataFrame:
    """The state reports with both options of the cleaner on: texts such as ``N/A`` are read as
    missing, and ZIP+4 codes match by their first five digits. Writes the sorted reports."""
    report = relational.reuse(cleaning.clean_listings(
        parsed_listing_exports(spark, folder), build_zip_table(spark, folder), cleaning.MISSING_TEXTS,
        five_digit_zips=True,
    ))
    sinks.write_state_reports(report, sessions.run_dir(spark, "state_reports"), materialized=True)
    return report


def write_state_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write each state's cleaned report sorted by address; one row per state written."""
    return sinks.write_state_reports(state_report(spark, folder), sessions.run_dir(spark, "state_reports"))


def state_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the state reports, then read the written files back and check, per state
    written by this run, that file-name order and row order within each file give the
    report order. States the folder holds from other runs are not reported."""
    path = sessions.run_dir(spark, "state_reports")
    written = sinks.write_state_reports(state_report(spark, folder), path).select("state")
    return sinks.report_file_order(spark, path).join(written, "state", "left_semi")


def address_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per address in each state, most frequent first."""
    return cleaning.address_counts(state_report(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Only the report rows whose address is shared within their state."""
    return cleaning.duplicate_rows(state_report(spark, folder))


def duplicate_address_review(spark: SparkSession, folder: str) -> DataFrame:
    """One line per shared address with its row count and business names."""
    return cleaning.duplicate_address_review(state_report(spark, folder))


def sort_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's report rows ranked by address as a string sort."""
    ranked = cleaning.sort_by_address(state_report(spark, folder))
    return ranked.select("state", "address", "business_name", "phone_number", "zip_code",
                         "is_duplicate_address", "address_rank")
