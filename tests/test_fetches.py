"""Planned fetches and followed redirects against plain Python."""

import math
import random
from urllib.parse import urljoin

import pytest

from bizgleaner.operators import planning


def followed(hops):
    latest = {}
    for h in sorted(hops, key=lambda h: (h["seen_at"], h["hop_id"])):
        latest[h["url"]] = urljoin(h["url"], h["location"]) if h["location"] else None
    out = set()
    for url in latest:
        at, seen = url, set()
        while at in latest and at not in seen:
            seen.add(at)
            at = latest[at]
        outcome = "broken" if at is None else "loop" if at in seen else "ok"
        out.add((url, outcome, at, len(seen)) if outcome == "ok" else (url, outcome, None, None))
    return out


def covering(found):
    """Searches chosen one after another, always the one with the most profiles that none before it has."""
    for state in {s for s, _, _ in found}:
        profiles = {}
        for s, url, href in found:
            if s == state:
                profiles.setdefault(url, set()).add(href)
        seen = set()
        while True:
            new, url = min((-len(p - seen), url) for url, p in profiles.items())
            if not new:
                break
            seen |= profiles[url]
            yield state, url, -new, len(profiles[url])


def test_fewest_searches_of_overlapping_pages(spark):
    r = random.Random(3)
    found = {(s, f"u{r.randrange(30):02}", f"p{r.randrange(60)}") for s in ("ca", "tx") for _ in range(250)}
    chosen = planning.fewest_searches(spark.createDataFrame(sorted(found), "state string, search_url string, href string"))
    assert sorted(map(tuple, chosen.collect())) == sorted(covering(found))
    assert planning.fewest_searches(spark.createDataFrame([], "state string, search_url string, href string")).count() == 0


def likeliest_rate(changed, unchanged):
    """By bisection on the logarithm of the rate."""
    low, high = -40.0, 40.0
    for _ in range(200):
        middle = (low + high) / 2
        rate = math.exp(middle)
        slope = sum(t / math.expm1(rate * t) if rate * t < 700 else 0.0 for t in changed) - sum(unchanged)
        low, high = (middle, high) if slope > 0 else (low, middle)
    return math.exp(low)


def rates(fetched):
    """{url: (n_fetches, change_rate, p_changed)} of (url, time in days, page_id, html)."""
    pages = {}
    for url, t, page_id, html in sorted(fetched, key=lambda f: f[:3]):
        pages.setdefault(url, {})[t] = html
    now = max(t for times in pages.values() for t in times)
    for url, times in pages.items():
        steps = list(zip(sorted(times), sorted(times)[1:]))
        changed = [b - a for a, b in steps if times[a] != times[b]]
        rate = likeliest_rate([30.0, *changed], [30.0, *[b - a for a, b in steps if times[a] == times[b]]])
        yield url, (len(times), rate, -math.expm1(-rate * (now - max(times))))
