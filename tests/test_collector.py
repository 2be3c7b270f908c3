"""The collector's jobs on the sample crawl store, checked against the values the pages were built from."""

import pytest

from bizgleaner.plans import collector
from bizgleaner.sources.exports import read_listing_exports
from bizgleaner.sources import tables

import sample_tables as st


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return st.write_folder(spark, str(tmp_path_factory.mktemp("site")))


def by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_latest_pages_one_row_per_url(spark, folder):
    rows = by(collector.latest_pages(spark, folder), "url")
    assert len(rows) == 12
    assert rows[(st.HOME + "biz/p1",)]["page_id"] == 7


def test_city_links_and_state_assignment(spark, folder):
    links = [r["href"] for r in collector.city_links(spark, folder).orderBy("pos").collect()]
    assert links[:2] == [st.HOME + "tx/waco", st.HOME + "TX/dallas"]
    states = sorted((r["pos"], r["state"]) for r in collector.links_by_state(spark, folder).collect())
    assert states == [(0, "tx"), (1, "tx"), (3, "tx"), (5, "ca")]


def test_plan_directory_searches(spark, folder):
    rows = collector.plan_directory_searches(spark, folder).collect()
    assert len(rows) == 8
    urls = {(r["state"], r["city_pos"], r["industry_pos"]): r["search_url"] for r in rows}
    assert urls[("tx", 1, 0)] == st.search("Food%20and%20Beverage", "dallas,%20TX")
    assert {r["industry"] for r in rows} == {"Food and Beverage", "Retail"}


def test_first_seen_resets_per_state(spark, folder):
    rows = by(collector.first_seen(spark, folder), "state", "profile_url")
    p1, p2, p3 = (st.HOME + f"biz/{p}" for p in ("p1", "p2", "p3"))
    assert set(rows) == {("tx", p1), ("tx", p2), ("tx", p3), ("ca", p1)}
    assert (rows[("tx", p1)]["city_pos"], rows[("tx", p1)]["card_pos"]) == (0, 0)
    assert (rows[("tx", p2)]["industry_pos"], rows[("tx", p2)]["card_pos"]) == (0, 1)
    cross = collector.cross_state_profiles(spark, folder).collect()
    assert [(r["profile_url"], r["states"]) for r in cross] == [(p1, ["ca", "tx"])]


def test_collect_listings_fields_failed_profiles_and_emails(spark, folder):
    rows = by(collector.collect_listings(spark, folder), "state", "profile_url")
    p1 = rows[("tx", st.HOME + "biz/p1")]
    assert p1["business_name"] == "Alder Diner"
    assert p1["external_link"] == "https://trk.example/c?q=1"
    assert p1["emails"] == ["A@alder.example", "a@alder.example", "b@alder.example", "logo@2x.png"]
    assert p1["extra"] == {"bullets-container": "b"}
    assert p1["industry"] == "Food and Beverage" and p1["additional_info"] == "Diners"
    p2 = rows[("tx", st.HOME + "biz/p2")]
    assert p2["industry"] is None and p2["business_name"] is None and p2["emails"] == []
    assert p2["additional_info"] == "Couriers" and p2["extra"] == {}
    p3 = rows[("tx", st.HOME + "biz/p3")]
    assert p3["business_name"] == "Birch & Co" and p3["external_link"] is None and p3["emails"] == []


def test_harvest_follows_one_contact_hop(spark, folder):
    rows = by(collector.merge_emails(spark, folder), "url")
    p1 = rows[(st.HOME + "biz/p1",)]
    assert p1["home_emails"] == ["A@alder.example", "b@alder.example", "logo@2x.png"]
    assert p1["contact_emails"] == ["a@alder.example", "b@alder.example"]
    contact = by(collector.harvest_emails(spark, folder), "url")[(st.HOME + "biz/p1",)]["contact_url"]
    assert contact == "https://www.alder.example/Contact-us"


def test_empty_searches(spark, folder):
    got = sorted((r["search_url"], r["reason"]) for r in collector.empty_searches(spark, folder).collect())
    assert (st.search("Retail", "fresno,%20ca"), "no_cards") in got
    assert (st.search("Retail", "dallas,%20TX"), "no_page") in got


def test_listing_export_versions_make_collected_cities_current(spark, folder):
    refreshed = collector.listing_export_versions(spark, folder)
    stored = tables.listing_exports(spark, folder)
    assert refreshed.count() == stored.count() + 2
    added = {r["file_name"]: r["export_id"] for r in refreshed.join(stored, "export_id", "left_anti").collect()}
    assert added == {"fresno_ca.csv": 9, "waco_tx.csv": 10}
    codes = tables.state_codes(spark, folder)
    rows = read_listing_exports(refreshed, codes).collect()
    names = {}
    for r in rows:
        names.setdefault((r["state"], r["search_city"]), []).append(r["business_name"])
    collected = collector.listings(spark, folder).collect()
    want = {}
    for r in collected:
        want.setdefault((r["state"], r["search_city"]), []).append(r["business_name"])
    for city in (("tx", "waco"), ("ca", "fresno")):
        assert sorted(names[city], key=str) == sorted(want[city], key=str)
    old = read_listing_exports(stored, codes).collect()
    untouched = sorted((r["business_name"] or "") for r in old if r["search_city"] == "dallas")
    assert sorted((n or "") for n in names[("tx", "dallas")]) == untouched
