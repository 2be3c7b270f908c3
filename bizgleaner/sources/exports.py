"""The export folder: per-city CSV files of earlier collection runs, stored as file versions.

A file's columns are bound by its own header, never by position, because the runs wrote
six different headers in different column orders. Each file is split into records in
one task (a file is the unit of work, as with any CSV reader); everything after that is
native Spark: binding, typing, e-mail parsing and the findings of the validator.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner.functions import csv_records
from bizgleaner.functions.columns import is_email_list, parse_emails
from bizgleaner.operators import relational
from bizgleaner.operators.pages import latest_version

cloudpickle.register_pickle_by_value(csv_records)

# CSV header -> listing column, in report order.
LISTING_FIELDS = [
    ("industry", "industry"),
    ("business name", "business_name"),
    ("address", "address"),
    ("external link", "external_link"),
    ("phone number", "phone_number"),
    ("additional_info", "additional_info"),
    ("emails", "emails"),
    ("business hours", "business_hours"),
]
LISTING_COLUMNS = [name for _, name in LISTING_FIELDS]
# Every header the runs wrote, including the optional ones the cleaner removes.
KNOWN_HEADERS = [h for h, _ in LISTING_FIELDS] + ["teaser", "bullets-container"]
# Records that a task gathers before it passes them on; a file is never cut.
RECORDS_AT_ONCE = 10_000
# '<search city>_<st>.csv', st a two-letter lower-case state code.
LISTING_NAME = r"^(.*)_([a-z]{2})\.csv$"

RECORDS_SCHEMA = T.StructType([
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("problem", T.StringType()),
])


def current_exports(exports: DataFrame) -> DataFrame:
    """The folder as it stands: per file_name the latest written_at, ties by greater export_id."""
    return latest_version(exports, "file_name", ["written_at"], "export_id")


def current_names(exports: DataFrame) -> DataFrame:
    """``export_id`` and ``file_name`` of the current files, found without reading their bodies."""
    return current_exports(exports.select("export_id", "file_name", "written_at")).select("export_id", "file_name")


def with_listing_state(files: DataFrame, state_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``state`` and ``search_city`` from a ``<city>_<st>.csv`` name whose st is a state code.

    The code table is a fixed, small dimension, broadcast behind a row-count check.
    """
    codes = state_codes.select(F.lower("state_code").alias("state")).distinct()
    named = files.withColumn("_st", F.regexp_extract("file_name", LISTING_NAME, 2)).withColumn(
        "_city", F.regexp_extract("file_name", LISTING_NAME, 1)
    )
    joined = named.join(relational.broadcast_bounded(codes), named["_st"] == codes["state"], how)
    return joined.withColumn("search_city", F.when(F.col("state").isNotNull(), F.col("_city"))).drop("_st", "_city")


def split_files(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per data record of each file: record_pos, header, values and problem.

    ``values`` is aligned to ``header`` (short records padded with null, empty fields
    null). ``problem`` is null, ``too_many_fields`` or ``unterminated``. Other columns of
    ``files`` are carried along.
    """
    keep = [c for c in files.columns if c != body]
    src = files.select(*keep, F.col(body).alias("_body"))
    out_schema = T.StructType([f for f in src.schema.fields if f.name in keep] + list(RECORDS_SCHEMA.fields))
    return src.mapInArrow(record_batches(keep), out_schema)


def record_batches(keep: list[str], at_once: int = RECORDS_AT_ONCE):
    """The task of :func:`split_files`: once it has ``at_once`` records, it passes them on before the next file."""
    split, names = csv_records.file_records, keep + RECORDS_SCHEMA.fieldNames()

    def run(batches):
        import pyarrow as pa

        list_type = pa.list_(pa.string())

        def gathered(batch, take, positions, headers, values, problems):
            idx = pa.array(take, type=pa.int64())
            arrays = [batch.column(c).take(idx) for c in keep]
            arrays += [
                pa.array(positions, type=pa.int32()),
                pa.array(headers, type=list_type),
                pa.array(values, type=list_type),
                pa.array(problems, type=pa.string()),
            ]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            take, positions, headers, values, problems = [], [], [], [], []
            for i, text in enumerate(batch.column("_body")):
                if len(take) >= at_once:
                    yield gathered(batch, take, positions, headers, values, problems)
                    take, positions, headers, values, problems = [], [], [], [], []
                text = text.as_py()
                if text is None:
                    continue
                header, rows = split(text)
                for pos, vals, problem in rows:
                    take.append(i)
                    positions.append(pos)
                    headers.append(header)
                    values.append(vals)
                    problems.append(problem)
            yield gathered(batch, take, positions, headers, values, problems)

    return run


def bound_fields(header: str = "header", values: str = "values"):
    """A record's fields as a map from its own header's names to its values."""
    return F.map_from_arrays(F.col(header), F.col(values))


def readable_files(exports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Current files with a listing name of a known state and a body of more than two bytes."""
    files = with_listing_state(current_exports(exports), state_codes)
    return files.where(F.octet_length("body") > 2)


def read_listing_exports(exports: DataFrame, state_codes: DataFrame, include_problems: bool = False) -> DataFrame:
    """Typed listing rows of the current export folder, bound by each file's own header.

    Left out: files not named ``<city>_<st>.csv`` for a state code, bodies of two bytes
    or fewer, records with more fields than the header and an unterminated last record
    (see :func:`export_findings`). Empty fields are null; ``emails`` is parsed from its
    list literal; columns beyond the eight listing fields go to ``extra`` (non-null only).
    """
    return bind_listings(readable_files(exports, state_codes), include_problems)


def bind_listings(files: DataFrame, include_problems: bool = False) -> DataFrame:
    """The typed listing rows of ``files`` (see :func:`readable_files`)."""
    records = split_files(files)
    if not include_problems:
        records = records.where(F.col("problem").isNull())
    fields = bound_fields()
    cols = [F.col("export_id"), F.col("record_pos"), F.col("state"), F.col("search_city")]
    for header, name in LISTING_FIELDS:
        value = fields.getItem(header)
        cols.append((parse_emails(value) if name == "emails" else value).alias(name))
    known = F.array(*[F.lit(h) for h, _ in LISTING_FIELDS])
    cols.append(
        F.map_filter(fields, lambda k, v: ~F.array_contains(known, k) & v.isNotNull()).alias("extra")
    )
    if include_problems:
        cols += [F.col("file_name"), F.col("problem"), fields.getItem("emails").alias("emails_text")]
    return records.select(*cols)


def union_listings(exports: DataFrame) -> DataFrame:
    """Every current ``.csv`` export, whatever its header or naming style, aligned by column name.

    Columns are the ten known headers with spaces and ``-`` as ``_``; ``emails`` stays raw text.
    """
    files = current_exports(exports).where(F.col("file_name").endswith(".csv") & (F.octet_length("body") > 2))
    records = split_files(files.select("export_id", "body")).where(F.col("problem").isNull())
    fields = bound_fields()
    cols = [F.col("export_id"), F.col("record_pos")]
    for header in KNOWN_HEADERS:
        cols.append(fields.getItem(header).alias(header.replace(" ", "_").replace("-", "_")))
    return records.select(*cols)


def export_findings(exports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every file version and record the reader skips or leaves out, with the reason.

    File reasons (record_pos null): ``superseded``, ``not_listing_name``, ``empty``.
    Record reasons, for files the reader reads: ``too_many_fields``, ``unterminated``,
    ``bad_emails`` (a non-empty emails field that is not a list of quoted strings).
    """
    current_ids = current_names(exports).select("export_id", F.lit(True).alias("_current"))
    # the length is all that these findings need of a body, so no join carries the text
    sizes = exports.select("export_id", "file_name", F.octet_length("body").alias("_bytes"))
    named = with_listing_state(sizes, state_codes, "left")
    files = named.join(current_ids, "export_id", "left").select(
        "export_id",
        "file_name",
        F.col("_current").isNull().alias("superseded"),
        F.col("state").isNull().alias("not_listing_name"),
        (F.col("_bytes") <= 2).alias("empty"),
    )
    file_findings = files.select(
        "export_id",
        "file_name",
        F.lit(None).cast("int").alias("record_pos"),
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("superseded"), F.lit("superseded")),
                    F.when(F.col("not_listing_name"), F.lit("not_listing_name")),
                    F.when(F.col("empty"), F.lit("empty")),
                ),
                lambda r: r.isNotNull(),
            )
        ).alias("reason"),
    )
    records = read_listing_exports(exports, state_codes, include_problems=True)
    bad_emails = F.col("emails_text").isNotNull() & ~is_email_list("emails_text")
    record_findings = records.select(
        "export_id",
        "file_name",
        "record_pos",
        F.explode(
            F.filter(
                F.array(F.col("problem"), F.when(bad_emails, F.lit("bad_emails"))),
                lambda r: r.isNotNull(),
            )
        ).alias("reason"),
    )
    return file_findings.unionByName(record_findings)
