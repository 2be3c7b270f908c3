"""Jobs that reshape the results of others, and restarts of the collector, against plain Python."""

import collections

import pytest
from bizgleaner.plans import cleaner, collector
from bizgleaner.sources import tables

FOLDERS = ["sf0.01", "odd"]
KEYS = ["business-name", "address", "external-links-container", "phone-trigger", "business-hours", "teaser", "bullets-container"]


def counted(df, *names):
    """The rows as a multiset; lists and maps become tuples."""
    plain = lambda v: tuple(v) if isinstance(v, list) else tuple(sorted(v.items())) if isinstance(v, dict) else v
    return collections.Counter(tuple(map(plain, row)) for row in (df.select(*names) if names else df).collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_profile_columns(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    profiles = {r["url"]: r["fields"] for r in collector.profile_fields(spark, folder).collect()}
    assert counted(collector.widen_fields(spark, folder)) == collections.Counter(
        (url, *map(fields.get, KEYS)) for url, fields in profiles.items())
    renamed = ["business-name", "external-links-container", "phone-trigger", "business-hours"]
    assert counted(collector.rename_fields(spark, folder)) == collections.Counter(
        (url, *map(fields.get, renamed)) for url, fields in profiles.items())
    panels = {r["url"]: r["additional_info"] for r in collector.additional_info(spark, folder).collect()}
    want = collections.Counter()
    for r in collector.latest_pages(spark, folder).select("url").collect():
        if "/biz/" in r["url"]:
            fields = profiles.get(r["url"], {})
            values = [fields.get(k) or None for k in ("business-name", "address", *renamed[1:])]
            want[r["url"], not fields, *values, panels.get(r["url"]) or None] += 1
    assert want and counted(collector.blank_failed_profiles(spark, folder)) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_dropped_columns_and_address_counts(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    want = collections.Counter()
    for r in cleaner.read_listing_exports(spark, folder).select("export_id", "record_pos", "extra").collect():
        kept = {k: v for k, v in r["extra"].items() if k not in ("teaser", "bullets-container")}
        want[r["export_id"], r["record_pos"], tuple(sorted(kept.items()))] += 1
    assert want and counted(cleaner.drop_columns(spark, folder)) == want
    rows = collections.Counter((r["state"], r["address"]) for r in cleaner.state_report(spark, folder).collect())
    assert counted(cleaner.address_counts(spark, folder)) == {(*k, n): 1 for k, n in rows.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_search_grid(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    terms = [(r["industry_pos"], r["industry"].strip()) for r in tables.industry_terms(spark, folder).collect()]
    want = collections.Counter()
    for r in collector.links_by_state(spark, folder).collect():
        parts = r["href"].removeprefix(r["url"]).split("/") if r["href"].startswith(r["url"]) else []
        if len(parts) == 2:
            want.update((r["url"], r["pos"], r["state"], parts[1], *term) for term in terms)
    assert want and counted(collector.search_grid(spark, folder)) == want
