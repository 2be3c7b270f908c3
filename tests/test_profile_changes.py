"""Field changes between each profile's two latest fetches, against a plain Python version
that parses every chosen fetch on the driver."""

import os

import pyarrow.parquet as pq
import pytest

from bizgleaner.plans import collector

import page_reader
import sample_tables as st


def brute_force_changes(rows):
    """rows: dicts with page_id, url, final_url, fetched_at, html."""
    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], {})[r["page_id"]] = r  # copies share a page_id
    out = []
    for url, fetches in by_url.items():
        ranked = sorted(fetches.values(), key=lambda r: (r["fetched_at"], r["page_id"]), reverse=True)
        if len(ranked) < 2:
            continue
        latest, previous = ranked[0], ranked[1]
        parts = ["is_profile", "fields", "additional_info"]
        got = {}
        for name, r in (("latest", latest), ("previous", previous)):
            got[name] = page_reader.extract(r["html"], r["final_url"] or r["url"], parts)
        if not (got["latest"]["is_profile"] or got["previous"]["is_profile"]):
            continue
        lf = {e["key"]: e["value"] for e in got["latest"]["fields"]}
        pf = {e["key"]: e["value"] for e in got["previous"]["fields"]}
        for key in set(lf) | set(pf):
            if lf.get(key) != pf.get(key):
                out.append((url, previous["page_id"], latest["page_id"], key, pf.get(key), lf.get(key)))
        li, pi = got["latest"]["additional_info"], got["previous"]["additional_info"]
        if li != pi:
            out.append((url, previous["page_id"], latest["page_id"], "additional_info", pi, li))
    return sorted(out, key=_key)


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def spark_changes(spark, folder):
    got = collector.profile_changes(spark, folder).collect()
    return sorted((tuple(r) for r in got), key=_key)


def test_profile_changes_on_sample_pages(spark, scratch):
    folder = st.write_folder(spark, os.path.join(scratch, "tables"))
    got = spark_changes(spark, folder)
    by_field = {r[3]: (r[4], r[5]) for r in got}
    assert {r[0] for r in got} == {st.HOME + "biz/p1"}
    assert {(r[1], r[2]) for r in got} == {(8, 7)}
    assert by_field["business-name"] == ("Old Name", "Alder Diner")
    assert by_field["business-hours"] == (None, "Business Hours: Mon")
    assert by_field["additional_info"] == (None, "Diners")
    rows = pq.read_table(os.path.join(folder, "web_pages.parquet")).to_pylist()
    assert got == brute_force_changes(rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profile_changes_equal_brute_force_on_stored_pages(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = pq.read_table(os.path.join(folder, "web_pages.parquet")).to_pylist()
    assert spark_changes(spark, folder) == brute_force_changes(rows)
