"""The export reader on the stored export folders, against Python's csv module: the latest
version per file name, files named <city>_<st>.csv for a known state, bodies over two bytes,
each record bound by its own file's header, empty fields as null, records wider than the
header and a last record left inside an open quote dropped. The state report is then
rebuilt from those records with plain filters, the ZIP pattern, a dict lookup of the ZIP
table and a counter of shared addresses, and its address ranks by counting the rows that
sort before each row."""

import collections
import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from bizgleaner.plans import cleaner
from bizgleaner.sources.exports import LISTING_NAME


def bound_records(folder):
    """(export_id, state, fields by header) for every record the reader keeps."""
    exports = pq.read_table(os.path.join(folder, "listing_exports.parquet")).to_pylist()
    codes = {r["state_code"].lower() for r in pq.read_table(os.path.join(folder, "state_codes.parquet")).to_pylist()}
    current = {}
    for e in exports:
        best = current.get(e["file_name"])
        if best is None or (e["written_at"], e["export_id"]) > (best["written_at"], best["export_id"]):
            current[e["file_name"]] = e
    out = []
    for name, e in current.items():
        m = re.match(LISTING_NAME, name)
        body = e["body"]
        if not m or m.group(2) not in codes or len(body.encode("utf-8")) <= 2:
            continue
        records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, data = records[0], records[1:]
        if body.count('"') % 2 == 1:
            data = data[:-1]  # the last record runs into the end inside a quoted field
        for rec in data:
            if len(rec) > len(header):
                continue
            fields = {h: (v or None) for h, v in zip(header, rec)}
            out.append((e["export_id"], m.group(2), fields))
    return out


def brute_force(folder):
    return collections.Counter(
        (eid, st, f.get("business name"), f.get("address"), f.get("phone number"))
        for eid, st, f in bound_records(folder)
    )


ZIP = re.compile(r"\d{5}(?:-\d{4})?$", re.ASCII)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_state_report_equals_plain_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    zips = collections.defaultdict(list)
    for z in cleaner.build_zip_table(spark, folder).collect():
        zips[(z["state"], z["zip_code"])].append((z["city"], z["county"]))
    joined = []
    for _, st, f in bound_records(folder):
        name_, phone, address = f.get("business name"), f.get("phone number"), f.get("address")
        if (name_ is None and phone is None) or address is None:
            continue
        m = ZIP.search(address)
        if m is None:
            continue
        for city, county in zips.get((st, m.group()), []):
            joined.append((st, name_, address, phone, m.group(), city, county))
    per_address = collections.Counter((r[0], r[2]) for r in joined)
    expected = collections.Counter(r + (per_address[(r[0], r[2])] >= 2,) for r in joined)
    got = collections.Counter(
        (r["state"], r["business_name"], r["address"], r["phone_number"], r["zip_code"], r["city"], r["county"],
         r["is_duplicate_address"])
        for r in cleaner.state_report(spark, folder).collect()
    )
    assert got == expected
    assert sum(got.values()) > 0


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_read_listing_exports_equals_csv_module(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = collections.Counter(
        (r["export_id"], r["state"], r["business_name"], r["address"], r["phone_number"])
        for r in cleaner.read_listing_exports(spark, folder).collect()
    )
    assert got == brute_force(folder)
    assert sum(got.values()) > 0


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_validate_exports_equals_plain_checks(spark, data_dir, name):
    from bizgleaner.functions.columns import EMAIL_LIST_PATTERN

    folder = os.path.join(data_dir, name)
    exports = pq.read_table(os.path.join(folder, "listing_exports.parquet")).to_pylist()
    codes = {r["state_code"].lower() for r in pq.read_table(os.path.join(folder, "state_codes.parquet")).to_pylist()}
    latest = {}
    for e in exports:
        best = latest.get(e["file_name"])
        if best is None or (e["written_at"], e["export_id"]) > (best["written_at"], best["export_id"]):
            latest[e["file_name"]] = e
    email_list = re.compile(EMAIL_LIST_PATTERN, re.ASCII)
    files, records = collections.Counter(), collections.Counter()
    for e in exports:
        m = re.match(LISTING_NAME, e["file_name"])
        reasons = []
        if latest[e["file_name"]]["export_id"] != e["export_id"]:
            reasons.append("superseded")
        if not m or m.group(2) not in codes:
            reasons.append("not_listing_name")
        if len(e["body"].encode("utf-8")) <= 2:
            reasons.append("empty")
        for reason in reasons:
            files[(e["export_id"], e["file_name"], reason)] += 1
        if reasons:
            continue
        rows = [r for r in csv.reader(io.StringIO(e["body"], newline="")) if r]
        header, data = rows[0], rows[1:]
        open_quote = e["body"].count('"') % 2 == 1
        for i, rec in enumerate(data):
            if open_quote and i == len(data) - 1:
                records[(e["export_id"], e["file_name"], "unterminated")] += 1
            elif len(rec) > len(header):
                records[(e["export_id"], e["file_name"], "too_many_fields")] += 1
            emails = dict(zip(header, rec)).get("emails")
            if emails and not email_list.match(emails):
                records[(e["export_id"], e["file_name"], "bad_emails")] += 1
    got_files, got_records = collections.Counter(), collections.Counter()
    for r in cleaner.validate_exports(spark, folder).collect():
        target = got_files if r["record_pos"] is None else got_records
        target[(r["export_id"], r["file_name"], r["reason"])] += 1
    assert got_files == files
    assert got_records == records
    assert sum(files.values()) + sum(records.values()) > 0


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_sort_by_address_ranks_equal_counting(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    report = [(r["state"], r["address"], r["business_name"], r["phone_number"], r["zip_code"], r["is_duplicate_address"])
              for r in cleaner.state_report(spark, folder).collect()]

    def key(row):
        return tuple((v is not None, v or "") for v in row[1:4])  # nulls first, then code points

    expected = collections.Counter(
        row + (1 + sum(1 for other in report if other[0] == row[0] and key(other) < key(row)),) for row in report
    )
    got = collections.Counter(
        (r["state"], r["address"], r["business_name"], r["phone_number"], r["zip_code"], r["is_duplicate_address"],
         r["address_rank"])
        for r in cleaner.sort_by_address(spark, folder).collect()
    )
    assert got == expected
