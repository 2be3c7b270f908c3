"""The collector's page work as joins: following links to stored pages, reading profiles,
and harvesting e-mail addresses from business home and contact pages.

All page lookups go through one narrow table of facts extracted from the latest fetch
of every URL (see :func:`page_facts`), so HTML is parsed once per job. It crosses one shuffle, which keeps the latest fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.functions import columns
from bizgleaner.operators import pages, relational

# Profile detail classes that become listing columns; other classes go to ``extra``.
PROFILE_KEYS = {
    "business-name": "business_name",
    "address": "address",
    "external-links-container": "external_link",
    "phone-trigger": "phone_number",
    "business-hours": "business_hours",
}
# The classes the listing CSV renames, and their names.
RENAMED_KEYS = {
    "business-name": "business_name",
    "external-links-container": "external_link",
    "phone-trigger": "phone_number",
    "business-hours": "business_hours",
}
WIDE_KEYS = [
    "business-name",
    "address",
    "external-links-container",
    "phone-trigger",
    "business-hours",
    "teaser",
    "bullets-container",
]

COLLECT_PARTS = [
    "is_home",
    "city_links",
    "result_links",
    "has_details",
    "is_profile",
    "fields",
    "link_text",
    "external_link",
    "has_panel",
    "additional_info",
    "text",
    "contact_href",
]


def page_facts(latest: DataFrame, parts: list[str] = COLLECT_PARTS) -> DataFrame:
    """Extracted facts of every latest page: the requested parts plus ``emails`` of its text.

    The page text is reduced to its e-mail addresses right after parsing, so only
    narrow columns leave the stage.
    """
    facts = pages.extract(latest, parts, keep=["url", "page_id", "http_status"])
    if "text" in parts:
        facts = facts.withColumn("emails", columns.extract_emails("text")).drop("text")
    return facts


def result_cards(facts: DataFrame) -> DataFrame:
    """``(url, pos, href)`` for every profile card of every results page."""
    return facts.select("url", F.posexplode("result_links").alias("pos", "href"))


def home_city_links(facts: DataFrame) -> DataFrame:
    """``(url, pos, href)`` for the city links of every directory home page."""
    return facts.where(F.col("is_home")).select("url", F.posexplode("city_links").alias("pos", "href"))


def follow_links(links: DataFrame, latest: DataFrame, href: str = "href") -> DataFrame:
    """Look each link up in the latest pages by exact url, as a browser visit would.

    Adds page_id, http_status and has_page; a null href is never followed.
    """
    found = latest.select(F.col("url").alias("_target"), "page_id", "http_status")
    joined = relational.left_join_on(links, found, href, "_target")
    return joined.withColumn("has_page", F.col("_target").isNotNull()).drop("_target")


def profile_columns(fields: str = "fields_map") -> dict:
    """Listing columns read from a profile's field map ('' as null)."""
    m = F.col(fields)
    return {name: columns.empty_to_null(m.getItem(key)) for key, name in PROFILE_KEYS.items()}


def harvest_emails(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """E-mails of each profile's website: its home page plus the one contact page it links to.

    ``profiles`` has ``url`` and ``external_link``. The home page is the latest page at
    the link, the contact page the latest page at the home page's contact link. Adds
    contact_url, home_emails, contact_emails (each distinct and sorted; ``[]`` when a
    page, its text or the link is missing) and their merged, sorted ``emails``.
    """
    home = facts.select(
        F.col("url").alias("_home"),
        F.col("emails").alias("_home_found"),
        F.col("contact_href").alias("contact_url"),
    )
    with_home = relational.left_join_on(profiles, home, "external_link", "_home")
    contact = facts.select(F.col("url").alias("_contact"), F.col("emails").alias("_contact_found"))
    with_contact = relational.left_join_on(with_home, contact, "contact_url", "_contact")
    return with_contact.select(
        *profiles.columns,
        "contact_url",
        columns.distinct_sorted("_home_found").alias("home_emails"),
        columns.distinct_sorted("_contact_found").alias("contact_emails"),
        columns.merge_emails("_home_found", "_contact_found").alias("emails"),
    )


def profile_pages(facts: DataFrame) -> DataFrame:
    """Profile pages (with a child of ``div.business-details``) and their external link."""
    return facts.where(F.col("is_profile")).select("url", F.col("external_link"))


def read_profiles(cards: DataFrame, facts: DataFrame, href: str = "profile_url") -> DataFrame:
    """Join each card to the page its profile link points to and read the listing fields.

    A missing page, or one without a details block, is a failed profile: it keeps only
    additional_info and ``emails = []``; every other field, industry included, is null
    and ``extra`` is empty. Empty strings become null.
    """
    profile = facts.select(
        F.col("url").alias("_page"),
        "is_profile",
        pages.fields_map().alias("fields_map"),
        "additional_info",
    )
    joined = relational.left_join_on(cards, profile, href, "_page")
    ok = F.coalesce(F.col("is_profile"), F.lit(False))
    fields = profile_columns()
    known = F.array(*[F.lit(k) for k in PROFILE_KEYS])
    extra = F.map_filter(F.col("fields_map"), lambda k, v: ~F.array_contains(known, k))
    empty_map = F.create_map().cast("map<string,string>")
    return joined.select(
        *[c for c in cards.columns if c != "industry"],
        F.when(ok, F.col("industry")).alias("industry"),
        *[F.when(ok, fields[name]).alias(name) for name in ("business_name", "address", "external_link",
                                                           "phone_number", "business_hours")],
        columns.empty_to_null("additional_info").alias("additional_info"),
        F.when(ok, F.coalesce(extra, empty_map)).otherwise(empty_map).alias("extra"),
        ok.alias("_ok"),
    )


def build_listings(first: DataFrame, facts: DataFrame) -> DataFrame:
    """One listing per first sighting: profile fields, info panel and harvested e-mails.

    E-mails are harvested once per profile page and joined to its sightings.
    """
    read = read_profiles(first, facts)
    mails = harvest_emails(profile_pages(facts), facts).select(
        F.col("url").alias("_mail_url"), F.col("emails").alias("_emails")
    )
    joined = relational.left_join_on(read, mails, "profile_url", "_mail_url")
    empty = F.array().cast("array<string>")
    return joined.select(
        "state",
        "profile_url",
        "search_city",
        "industry",
        "business_name",
        "address",
        "external_link",
        "phone_number",
        "additional_info",
        F.when(F.col("_ok"), F.coalesce("_emails", empty)).otherwise(empty).alias("emails"),
        "business_hours",
        "extra",
    )
