"""The cleaner's steps: projection, the two row filters, ZIP extraction, the ZIP join,
the shared-address mark and the audits. All are native expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.functions.columns import extract_zip
from bizgleaner.operators import relational
from bizgleaner.sources.exports import LISTING_COLUMNS

ZIP_COLUMNS = ["zip_code", "city", "county"]
# Texts that spreadsheets and CSV tools write for a missing value; case and spaces count.
MISSING_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]


def select_listing_columns(df: DataFrame, leading: list[str] = ("export_id", "record_pos", "state")) -> DataFrame:
    """The eight report columns in their fixed order; a column the input lacks is null."""
    cols = [F.col(c) for c in leading if c in df.columns]
    for name in LISTING_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("array<string>" if name == "emails" else "string").alias(name))
    return df.select(*cols)


def drop_columns(df: DataFrame, names: list[str], extra: str = "extra") -> DataFrame:
    """Remove named optional columns, whether they are columns or keys of the ``extra`` map.

    Matching is exact; names the input lacks are ignored.
    """
    out = df.drop(*[n for n in names if n in df.columns])
    if extra in out.columns:
        drop = F.array(*[F.lit(n) for n in names])
        out = out.withColumn(extra, F.map_filter(extra, lambda k, v: ~F.array_contains(drop, k)))
    return out


def drop_unidentified(df: DataFrame) -> DataFrame:
    """Drop rows that have neither a business name nor a phone number."""
    return df.where(F.col("business_name").isNotNull() | F.col("phone_number").isNotNull())


def drop_missing_address(df: DataFrame) -> DataFrame:
    """Keep rows that have an address (no other test is made on it)."""
    return df.where(F.col("address").isNotNull())


def blank_missing(df: DataFrame, texts: list[str] = MISSING_TEXTS) -> DataFrame:
    """Null every listing field whose whole text is one of ``texts``.

    E-mails need no such step: a text that is not a list literal is null already.
    """
    names = [n for n in LISTING_COLUMNS if n != "emails" and n in df.columns]
    return df.withColumns({n: F.when(~F.col(n).isin(list(texts)), F.col(n)) for n in names})


def with_zip(df: DataFrame, five_digits: bool = False) -> DataFrame:
    """Add ``zip_code``: the ZIP or ZIP+4 at the end of the address, as a string.

    ``five_digits=True`` cuts a ZIP+4 to its first five digits, so that it meets the ZIP table.
    """
    code = extract_zip("address")
    return df.withColumn("zip_code", F.left(code, F.lit(5)) if five_digits else code)


def enrich_by_zip(df: DataFrame, zips: DataFrame) -> DataFrame:
    """Inner equi join on ``(state, zip_code)`` adding city and county.

    A listing meets only its own state's ZIP rows; a ZIP listed k times gives k rows.
    The ZIP table is small, and adaptive execution broadcasts it once its real size is
    known; a large table takes the shuffle join instead. Rows with a null key never
    match, so they are filtered out before the shuffle.
    """
    dim = zips.select("state", *ZIP_COLUMNS)
    keyed = df.where(F.col("state").isNotNull() & F.col("zip_code").isNotNull())
    return keyed.join(dim, ["state", "zip_code"], "inner")


def enrich_in_turn(df: DataFrame, lookups: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Inner equi joins with several lookup tables, one after the other.

    Each lookup is a table and its key columns, which ``df`` holds under the same names. A
    row without a match in any table drops out, a null key matches nothing, and a key that a
    table lists k times gives k rows, so the order of the lookups does not change the rows.
    """
    for table, keys in lookups:
        df = df.join(table, keys, "inner")
    return df


def flag_duplicates(df: DataFrame, keys: list[str] = ("state", "address"), keys_present: bool = False) -> DataFrame:
    """Mark every row whose address occurs on two or more rows of its state; remove nothing.

    ``keys_present=True`` when no row can have a null state or address.
    """
    return relational.mark_shared(df, list(keys), "is_duplicate_address", keys_present=keys_present)


def duplicate_rows(report: DataFrame) -> DataFrame:
    """Only the rows marked as sharing their address, every one of them."""
    return report.where(F.col("is_duplicate_address"))


def address_counts(report: DataFrame) -> DataFrame:
    """Rows per ``(state, address)``, most frequent first."""
    return report.groupBy("state", "address").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "state", "address"
    )


def duplicate_address_review(report: DataFrame) -> DataFrame:
    """One line per shared address: row count and the distinct business names sharing it.

    The names are made distinct first, partitioned by (state, address, name), so a hot
    address is spread over many tasks; the task that builds its list then receives each
    of its distinct names once, the size of the line it returns.
    """
    keys = ["state", "address"]
    counts = report.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    names = report.where(F.col("business_name").isNotNull()).select(*keys, "business_name").distinct()
    lists = names.groupBy(*keys).agg(F.array_sort(F.collect_list("business_name")).alias("business_names"))
    empty = F.array().cast("array<string>")
    joined = counts.join(lists, [counts[k].eqNullSafe(lists[k]) for k in keys], "left")
    return joined.select(
        *[counts[k] for k in keys], "n", F.coalesce(lists["business_names"], empty).alias("business_names")
    )


def invalid_zips(df: DataFrame, prefix: str = "9") -> DataFrame:
    """Audit: rows whose ZIP is not five characters starting with ``prefix`` (null included)."""
    z = F.col("zip_code")
    ok = F.coalesce((F.length(z) == 5) & z.startswith(prefix), F.lit(False))
    return df.where(~ok)


def missing_zip_count(df: DataFrame) -> DataFrame:
    """Audit: per state, rows and rows whose address has no trailing ZIP."""
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(extract_zip("address").isNull()).alias("n_missing_zip"),
    )


def zip_audit(df: DataFrame, zips: DataFrame, prefix: str = "9") -> DataFrame:
    """Per-state ZIP audit: missing, ZIP+4, unmatched and off-prefix counts.

    ``df`` holds kept listings with ``zip_code``. Nothing is filtered out of the report.
    """
    known = zips.select("state", "zip_code").distinct().withColumn("_known", F.lit(True))
    z = F.col("zip_code")
    joined = relational.left_join_on(
        df.select("state", "zip_code").withColumn("_key", F.when(z.isNotNull(), F.concat_ws("\u0000", "state", "zip_code"))),
        known.select(F.concat_ws("\u0000", "state", "zip_code").alias("_kkey"), "_known"),
        "_key",
        "_kkey",
    )
    ok_prefix = F.coalesce((F.length(z) == 5) & z.startswith(prefix), F.lit(False))
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(z.isNull()).alias("n_no_zip"),
        F.count_if(F.length(z) == 10).alias("n_zip4"),
        F.count_if(z.isNotNull() & F.col("_known").isNull()).alias("n_unmatched"),
        F.count_if(~ok_prefix).alias("n_not_prefix"),
    )


def sort_by_address(report: DataFrame) -> DataFrame:
    """Rank each state's rows by address as a string sort, ties by name then phone, nulls first."""
    return relational.rank_within(
        report, ["state"], ["address", "business_name", "phone_number"], rank_col="address_rank"
    )


def number_rows(df: DataFrame, order: list[str] = ("file_name", "record_pos")) -> DataFrame:
    """Number a state's rows from 0 in ``order`` (a label only; no result depends on it)."""
    ranked = relational.rank_within(df, ["state"], list(order), rank_col="_rank")
    return ranked.withColumn("row_no", F.col("_rank") - 1).drop("_rank")


def report_rows(listings: DataFrame, zips: DataFrame, missing_texts: list[str] = (),
                five_digit_zips: bool = False) -> DataFrame:
    """Project, drop incomplete rows, extract the ZIP and join the ZIP table.

    ``missing_texts`` are read as missing before any row is dropped (see
    :func:`blank_missing`); ``five_digit_zips`` matches a ZIP+4 by its first five digits.
    """
    rows = select_listing_columns(listings, leading=("state",))
    if missing_texts:
        rows = blank_missing(rows, missing_texts)
    return enrich_by_zip(with_zip(drop_missing_address(drop_unidentified(rows)), five_digit_zips), zips)


def clean_listings(listings: DataFrame, zips: DataFrame, missing_texts: list[str] = (),
                   five_digit_zips: bool = False) -> DataFrame:
    """The rows of :func:`report_rows` with the addresses that a state's rows share marked."""
    joined = report_rows(listings, zips, missing_texts, five_digit_zips)
    # the address passed drop_missing_address and the state is a key of the inner join
    return flag_duplicates(joined, keys_present=True).select(
        "state", *LISTING_COLUMNS, "zip_code", "city", "county", "is_duplicate_address"
    )
