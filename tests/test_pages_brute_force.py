"""E-mail extraction, harvesting, first sightings and crawl reachability on the stored
pages, against plain Python: the latest fetch per URL picked by comparison, the plain
e-mail pattern run with ``re``, home, contact and results pages looked up in a dict, the
first sighting as a minimum over the planned searches, and a breadth-first search over
the anchors. Only the HTML parsing is shared with the library."""

import collections
import os
import re

import page_reader
import pyarrow.parquet as pq
import pytest

from bizgleaner.functions.columns import EMAIL_PATTERN
from bizgleaner.plans import collector


def latest_facts(folder):
    best = _latest_rows(folder)
    parts = ["is_profile", "external_link", "text", "contact_href"]
    return {url: page_reader.extract(r["html"], r["final_url"] or r["url"], parts) for url, r in best.items()}


def found(facts, url):
    page = facts.get(url) if url is not None else None
    if page is None or page["text"] is None:
        return []
    return re.findall(EMAIL_PATTERN, page["text"])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_extract_emails_equals_plain_pattern(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    facts = latest_facts(folder)
    got = {r["url"]: r["emails"] for r in collector.extract_emails(spark, folder).collect()}
    expected = {url: (None if f["text"] is None else re.findall(EMAIL_PATTERN, f["text"])) for url, f in facts.items()}
    assert got == expected
    assert any(v for v in got.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_harvest_emails_equals_nested_lookups(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    facts = latest_facts(folder)
    expected = set()
    for url, f in facts.items():
        if not f["is_profile"]:
            continue
        link = f["external_link"]
        home = facts.get(link) if link is not None else None
        contact_url = home["contact_href"] if home is not None else None
        merged = sorted(set(found(facts, link)) | set(found(facts, contact_url)))
        expected.add((url, link, contact_url, tuple(merged)))
    got = {(r["url"], r["external_link"], r["contact_url"], tuple(r["emails"]))
           for r in collector.harvest_emails(spark, folder).collect()}
    assert got == expected
    assert any(row[3] for row in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_first_seen_equals_minimum_over_searches(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    best = _latest_rows(folder)
    cards = {url: page_reader.extract(r["html"], r["final_url"] or r["url"], ["result_links"])["result_links"]
             for url, r in best.items()}
    first = {}
    for s in collector.plan_directory_searches(spark, folder).collect():
        for pos, href in enumerate(cards.get(s["search_url"], [])):
            key = (s["city_pos"], s["industry_pos"], pos)
            if (s["state"], href) not in first or key < first[(s["state"], href)][0]:
                first[(s["state"], href)] = (key, s["search_city"], s["industry"], s["search_url"])
    expected = {(st, href, city, ind, k[0], k[1], k[2], url) for (st, href), (k, city, ind, url) in first.items()}
    got = {(r["state"], r["profile_url"], r["search_city"], r["industry"], r["city_pos"], r["industry_pos"],
            r["card_pos"], r["search_url"]) for r in collector.first_seen(spark, folder).collect()}
    assert got == expected
    assert got


PROFILE_KEYS = {"business-name": "business_name", "address": "address",
                "external-links-container": "external_link", "phone-trigger": "phone_number",
                "business-hours": "business_hours"}


def _latest_rows(folder):
    best = {}
    for r in pq.read_table(os.path.join(folder, "web_pages.parquet")).to_pylist():
        if r["url"] not in best or (r["fetched_at"], r["page_id"]) > (best[r["url"]]["fetched_at"], best[r["url"]]["page_id"]):
            best[r["url"]] = r
    return best


def _first_sightings(spark, folder, facts):
    first = {}
    for s in collector.plan_directory_searches(spark, folder).collect():
        page = facts.get(s["search_url"])
        for pos, href in enumerate(page["result_links"] if page else []):
            key = (s["city_pos"], s["industry_pos"], pos)
            if (s["state"], href) not in first or key < first[(s["state"], href)][0]:
                first[(s["state"], href)] = (key, s["search_city"], s["industry"])
    return first


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_listings_equal_plain_lookups(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    parts = ["is_profile", "fields", "additional_info", "external_link", "text", "contact_href", "result_links"]
    facts = {url: page_reader.extract(r["html"], r["final_url"] or r["url"], parts)
             for url, r in _latest_rows(folder).items()}

    def harvested(page):
        link = page["external_link"]
        home = facts.get(link) if link is not None else None
        contact_url = home["contact_href"] if home is not None else None
        return tuple(sorted(set(found(facts, link)) | set(found(facts, contact_url))))

    expected = set()
    for (state, href), (_, city, industry) in _first_sightings(spark, folder, facts).items():
        page = facts.get(href)
        ok = bool(page and page["is_profile"])
        fields = {e["key"]: e["value"] for e in page["fields"]} if page else {}
        values = {col: (fields.get(key) or None) if ok else None for key, col in PROFILE_KEYS.items()}
        info = (page["additional_info"] or None) if page else None
        expected.add((state, href, city, industry if ok else None, values["business_name"], values["address"],
                      values["external_link"], values["phone_number"], info,
                      harvested(page) if ok else (), values["business_hours"]))
    got = {(r["state"], r["profile_url"], r["search_city"], r["industry"], r["business_name"], r["address"],
            r["external_link"], r["phone_number"], r["additional_info"], tuple(r["emails"]), r["business_hours"])
           for r in collector.listings(spark, folder).collect()}
    assert got == expected
    assert any(row[9] for row in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_zip_table_equals_plain_table_reading(spark, data_dir, name):
    from urllib.parse import unquote, urlsplit

    from bizgleaner.plans import cleaner

    folder = os.path.join(data_dir, name)
    codes = {r["state_name"]: r["state_code"].lower()
             for r in pq.read_table(os.path.join(folder, "state_codes.parquet")).to_pylist()}
    best = {}
    for r in pq.read_table(os.path.join(folder, "zip_pages.parquet")).to_pylist():
        if r["url"] not in best or (r["fetched_at"], r["page_id"]) > (best[r["url"]]["fetched_at"], best[r["url"]]["page_id"]):
            best[r["url"]] = r
    expected = collections.Counter()
    for url, r in best.items():
        path = urlsplit(url).path.split("/")
        segment = path[1] if len(path) > 1 else ""
        state = codes.get(unquote(segment))
        if state is None:
            continue
        table = page_reader.extract(r["html"], url, ["table_rows"])["table_rows"]
        for pos, cells in enumerate(table):
            if pos >= 2:
                zip_code, city, county = (list(cells) + ["", "", ""])[:3]
                expected[(state, pos, zip_code, city, county)] += 1
    got = collections.Counter((r["state"], r["row_pos"], r["zip_code"], r["city"], r["county"])
                              for r in cleaner.build_zip_table(spark, folder).collect())
    assert got == expected
    assert sum(got.values()) > 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_follow_links_equals_dict_lookup(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    best = _latest_rows(folder)
    expected = collections.Counter()
    for url, r in best.items():
        links = page_reader.extract(r["html"], r["final_url"] or r["url"], ["result_links"])["result_links"]
        for pos, href in enumerate(links):
            target = best.get(href)
            expected[(url, pos, href, target["page_id"] if target else None,
                      target["http_status"] if target else None, target is not None)] += 1
    got = collections.Counter((r["url"], r["pos"], r["href"], r["page_id"], r["http_status"], r["has_page"])
                              for r in collector.follow_links(spark, folder).collect())
    assert got == expected
    assert any(k[5] for k in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_empty_searches_equal_dict_lookup(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    cards = {url: page_reader.extract(r["html"], r["final_url"] or r["url"], ["result_links"])["result_links"]
             for url, r in _latest_rows(folder).items()}
    expected = collections.Counter()
    for s in collector.plan_directory_searches(spark, folder).collect():
        page = cards.get(s["search_url"])
        reason = "no_page" if page is None else ("no_cards" if not page else None)
        if reason:
            expected[(s["state"], s["search_url"], s["city_pos"], s["industry_pos"], reason)] += 1
    got = collections.Counter((r["state"], r["search_url"], r["city_pos"], r["industry_pos"], r["reason"])
                              for r in collector.empty_searches(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cross_state_profiles_equal_grouping(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    states = collections.defaultdict(list)
    for r in collector.first_seen(spark, folder).collect():
        states[r["profile_url"]].append(r["state"])
    expected = {url: (len(s), sorted(s)) for url, s in states.items() if len(s) >= 2}
    got = {r["profile_url"]: (r["n_states"], list(r["states"]))
           for r in collector.cross_state_profiles(spark, folder).collect()}
    assert got == expected
