"""The collector as jobs over a table folder: stored pages in, listings per state out.

Every function takes a SparkSession and the folder of stored tables. The full collector
(:func:`collect_listings`) parses each latest page once into a table of page facts,
materialises it in the shared folder, and answers every link, profile and e-mail lookup
with joins against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizgleaner import session as sessions
from bizgleaner.functions import columns
from bizgleaner.operators import collection, pages, planning, relational
from bizgleaner.sources import sinks, tables

LISTING_OUTPUT = [
    "state", "profile_url", "search_city", "industry", "business_name", "address", "external_link",
    "phone_number", "additional_info", "emails", "business_hours", "extra",
]


def latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored URL: the fetch every page lookup by URL uses."""
    return pages.latest_pages(tables.web_pages(spark, folder))


def _extract(spark, folder, parts, keep=("url",)):
    return pages.extract(latest_pages(spark, folder), parts, keep=list(keep))


# -- page extraction ---------------------------------------------------------------

def city_links(spark: SparkSession, folder: str) -> DataFrame:
    """City links of each directory home page, in page order, state headings skipped."""
    return _extract(spark, folder, ["city_links"]).select("url", F.posexplode("city_links").alias("pos", "href"))


def category_links(spark: SparkSession, folder: str) -> DataFrame:
    """Popular-category links of each city page, in page order, with their labels."""
    rows = _extract(spark, folder, ["category_links"]).select("url", F.posexplode("category_links").alias("pos", "link"))
    return rows.select("url", "pos", "link.href", "link.label")


def result_links(spark: SparkSession, folder: str) -> DataFrame:
    """Profile links on each results page, in card order."""
    return collection.result_cards(_extract(spark, folder, ["result_links"]))


def profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """A profile's details as a map from each detail element's class to its text."""
    rows = _extract(spark, folder, ["is_profile", "fields"]).where(F.col("is_profile"))
    return rows.select("url", pages.fields_map().alias("fields"))


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile URL, each field whose value differs between the URL's two latest fetches.

    The two latest fetches are by fetched_at, ties by page_id; copies of one fetch count
    once. Fields are the classes of the details block (the link container's value is its
    link) and ``additional_info``, the info panel's text. A field present in only one
    fetch is a change from or to null. URLs with one fetch, and URLs neither of whose two
    fetches is a profile page, give no rows.
    """
    web = tables.web_pages(spark, folder)
    # both narrow tables are read by several branches, so each is computed once
    pairs = relational.reuse(
        pages.two_latest(web, "url", ["fetched_at"], "page_id").where(F.col("previous_id").isNotNull()), "fetch_pairs"
    )
    ids = pairs.select(F.col("latest_id").alias("page_id")).unionByName(
        pairs.select(F.col("previous_id").alias("page_id"))
    )
    fetched = web.join(ids.distinct().hint("shuffle_hash"), "page_id", "left_semi")
    parsed = pages.extract(fetched, ["is_profile", "fields", "additional_info"], keep=["page_id"])
    # copies of a fetch are identical rows, so their parsed rows are equal: keep one
    parsed = relational.reuse(parsed.dropDuplicates(["page_id"]), "profile_fetches")

    def side(prefix):
        return parsed.select(
            F.col("page_id").alias(f"{prefix}_id"),
            F.col("is_profile").alias(f"_{prefix}_profile"),
            pages.fields_map().alias(f"_{prefix}_fields"),
            F.col("additional_info").alias(f"_{prefix}_info"),
        )

    joined = pairs.join(side("latest"), "latest_id", "inner").join(side("previous"), "previous_id", "inner")
    joined = joined.where(F.col("_latest_profile") | F.col("_previous_profile"))
    latest_map, previous_map = F.col("_latest_fields"), F.col("_previous_fields")
    compared = F.concat(
        F.transform(
            F.array_union(F.map_keys(previous_map), F.map_keys(latest_map)),
            lambda k: F.struct(k.alias("field"), previous_map[k].alias("previous_value"),
                               latest_map[k].alias("latest_value")),
        ),
        F.array(F.struct(F.lit("additional_info").alias("field"), F.col("_previous_info").alias("previous_value"),
                         F.col("_latest_info").alias("latest_value"))),
    )
    changed = F.filter(compared, lambda c: ~c["previous_value"].eqNullSafe(c["latest_value"]))
    rows = joined.select("url", "previous_id", "latest_id", F.explode(changed).alias("_c"))
    return rows.select(
        "url",
        F.col("previous_id").alias("previous_page_id"),
        F.col("latest_id").alias("latest_page_id"),
        "_c.field",
        "_c.previous_value",
        "_c.latest_value",
    )


def rename_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The four renamed profile classes as listing columns, null where a page lacks them."""
    m = F.col("fields")
    return profile_fields(spark, folder).select(
        "url", *[m.getItem(k).alias(v) for k, v in collection.RENAMED_KEYS.items()]
    )


def widen_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One column per known detail class, null where a page lacks it."""
    m = F.col("fields")
    return profile_fields(spark, folder).select(
        "url", *[m.getItem(k).alias(k.replace("-", "_")) for k in collection.WIDE_KEYS]
    )


def external_link(spark: SparkSession, folder: str) -> DataFrame:
    """The website link of each business profile page (pages with a details block)."""
    rows = _extract(spark, folder, ["has_details", "external_link"]).where(F.col("has_details"))
    return rows.select("url", "external_link")


def additional_info(spark: SparkSession, folder: str) -> DataFrame:
    """The free-text info panel of each profile page that has one."""
    rows = _extract(spark, folder, ["has_panel", "additional_info"]).where(F.col("has_panel"))
    return rows.select("url", "additional_info")


def blank_failed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``/biz/`` page as a listing row; a page without a details block keeps only its info panel."""
    latest = latest_pages(spark, folder).where(F.col("url").contains("/biz/"))
    rows = pages.extract(latest, ["is_profile", "fields", "additional_info"], keep=["url"])
    ok = F.col("is_profile")
    m = pages.fields_map()
    return rows.select(
        "url",
        (~ok).alias("failed"),
        *[F.when(ok, columns.empty_to_null(m.getItem(k))).alias(v) for k, v in
          [("business-name", "business_name"), ("address", "address"),
           ("external-links-container", "external_link"), ("phone-trigger", "phone_number"),
           ("business-hours", "business_hours")]],
        columns.empty_to_null("additional_info").alias("additional_info"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The plain text of each stored page's body (null without a body)."""
    return _extract(spark, folder, ["text"]).select("url", "text")


def extract_emails(spark: SparkSession, folder: str) -> DataFrame:
    """All e-mail-shaped strings in each page's text, by the collector's pattern."""
    return page_text(spark, folder).select("url", columns.extract_emails("text").alias("emails"))


def contact_link(spark: SparkSession, folder: str) -> DataFrame:
    """The contact-page link of each page that has one, one hop only."""
    rows = _extract(spark, folder, ["contact_href"]).where(F.col("contact_href").isNotNull())
    return rows.select("url", F.col("contact_href").alias("contact_url"))


def follow_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each result card's link resolved to the stored page it points to."""
    web = tables.web_pages(spark, folder)
    cards = collection.result_cards(pages.extract(pages.latest_pages(web), ["result_links"], keep=["url"]))
    # the lookup needs no HTML: the latest fetch per URL is taken from the narrow columns alone
    found = pages.latest_version(web.select("url", "fetched_at", "page_id", "http_status"), "url", ["fetched_at"],
                                 "page_id")
    return collection.follow_links(cards, found).select("url", "pos", "href", "page_id", "http_status", "has_page")


# -- e-mails -----------------------------------------------------------------------

def _facts(spark, folder):
    return relational.reuse(collection.page_facts(latest_pages(spark, folder)))


def _harvest(spark, folder):
    facts = _facts(spark, folder)
    return collection.harvest_emails(collection.profile_pages(facts), facts)


def harvest_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails of each profile's website: home page plus the one contact page it links to."""
    return _harvest(spark, folder).select("url", "external_link", "contact_url", "emails")


def merge_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's home-page and contact-page e-mails and their sorted distinct union."""
    return _harvest(spark, folder).select("url", "home_emails", "contact_emails", "emails")


def format_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's harvested e-mails rendered as the list literal written to CSV."""
    return _harvest(spark, folder).select("url", columns.format_emails("emails").alias("emails_text"))


# -- city links and searches -------------------------------------------------------

def links_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each home-page city link with the states whose code is a path segment of it."""
    return planning.links_by_state(city_links(spark, folder), tables.state_codes(spark, folder))


def location_from_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each home-page city link split into its state and city path segments."""
    return planning.with_location(city_links(spark, folder))


def where_param(spark: SparkSession, folder: str) -> DataFrame:
    """The search location parameter ``city,%20st`` of each state/city link."""
    rows = location_from_url(spark, folder).where(F.col("state_seg").isNotNull())
    return rows.select("url", "pos", columns.where_param("city_seg", "state_seg").alias("where"))


def search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every state city link crossed with the nine industries."""
    return planning.search_grid(links_by_state(spark, folder), tables.industry_terms(spark, folder))


def _searches(spark, folder, facts=None):
    links = city_links(spark, folder) if facts is None else collection.home_city_links(facts)
    return planning.plan_directory_searches(
        tables.keyword_sheet(spark, folder), tables.state_codes(spark, folder),
        tables.industry_terms(spark, folder), links,
    )


def plan_directory_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Every search URL the collector runs."""
    return _searches(spark, folder).drop("home_url")


def output_name(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV file name of each searched city."""
    pairs = _searches(spark, folder).select("state", "search_city").distinct()
    return pairs.withColumn("file_name", columns.output_name("search_city", "state"))


def _first_seen(spark, folder, facts):
    return planning.first_seen(_searches(spark, folder, facts), collection.result_cards(facts))


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first sighting of each business profile within a state, in search order."""
    latest = latest_pages(spark, folder)
    facts = pages.extract(latest, ["is_home", "city_links", "result_links"], keep=["url"])
    return _first_seen(spark, folder, relational.reuse(facts))


def cross_state_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles the collector keeps in more than one state."""
    first = first_seen(spark, folder)
    grouped = first.groupBy("profile_url").agg(
        F.count(F.lit(1)).alias("n_states"), F.array_sort(F.collect_list("state")).alias("states")
    )
    return grouped.where(F.col("n_states") >= 2)


def empty_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Planned searches whose results page is missing or lists no cards."""
    latest = latest_pages(spark, folder)
    facts = relational.reuse(pages.extract(latest, ["is_home", "city_links", "result_links"], keep=["url"]))
    searches = _searches(spark, folder, facts)
    found = facts.select(F.col("url").alias("_page"), F.size("result_links").alias("_cards"))
    joined = searches.join(found, searches["search_url"] == found["_page"], "left")
    reason = F.when(F.col("_page").isNull(), F.lit("no_page")).when(F.col("_cards") == 0, F.lit("no_cards"))
    return joined.where(reason.isNotNull()).select(
        "state", "search_url", "city_pos", "search_city", "industry_pos", reason.alias("reason")
    )


# -- the collector -----------------------------------------------------------------

def listings(spark: SparkSession, folder: str, states=None, facts: DataFrame | None = None) -> DataFrame:
    """Collected listings (nothing written): one row per first sighting of a profile per state.

    ``states`` limits the run to those lower-case state codes. ``facts`` is the parsed
    page table when the caller already has it (see :func:`_facts`).
    """
    facts = _facts(spark, folder) if facts is None else facts
    first = _first_seen(spark, folder, facts)
    if states is not None:
        first = first.where(F.col("state").isin(list(states)))
    return collection.build_listings(first, facts).select(*LISTING_OUTPUT)


def collect_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The collector end to end: listings per state, written as one CSV per searched city."""
    rows = relational.reuse(listings(spark, folder))
    sinks.write_city_listings(rows, sessions.run_dir(spark, "city_listings"), materialized=True)
    return rows


def write_city_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write collected listings as one headed CSV per state and city; one row per file written."""
    return sinks.write_city_listings(listings(spark, folder), sessions.run_dir(spark, "city_listings"))


LATEST_PAGES_SQL = """
SELECT url, page_id, final_url, fetched_at, http_status, html
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM web_pages)
WHERE rn = 1
"""


# -- comparisons, refreshes and restarts --------------------------------------------

def search_city_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Each collected listing's searched city beside the city its ZIP code names."""
    from bizgleaner.plans import cleaner

    rows = listings(spark, folder).withColumn("zip_code", columns.extract_zip("address"))
    zips = cleaner.build_zip_table(spark, folder).select("state", "zip_code", F.col("city").alias("zip_city"))
    joined = rows.where(F.col("zip_code").isNotNull()).join(zips, ["state", "zip_code"], "inner")
    searched = F.replace(F.col("search_city"), F.lit("%20"), F.lit(" "))
    return joined.select(
        "state",
        "profile_url",
        searched.alias("search_city"),
        "zip_city",
        (columns.fold_case(columns.strip_ws(searched)) == columns.fold_case(columns.strip_ws("zip_city"))).alias(
            "same_city"
        ),
    )


def refresh_city_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a new collection into the export folder: every city searched again replaces its
    old file as a whole, other cities keep theirs.

    The refreshed cities' new files are written (replacing their earlier output); a
    refreshed city without new rows gets a header-only file. Returns the merged listing
    rows with their source.
    """
    from bizgleaner.sources import exports

    raw = tables.listing_exports(spark, folder)
    current = exports.current_names(raw)
    old = exports.read_listing_exports(raw, tables.state_codes(spark, folder)).join(current, "export_id", "inner")
    # pages are parsed once; the listings and the searched cities both read the facts
    facts = _facts(spark, folder)
    new = relational.reuse(listings(spark, folder, facts=facts))
    searched = relational.reuse(_searches(spark, folder, facts).select(
        "state", columns.output_name("search_city", "state").alias("file_name")
    ).distinct(), "searched_cities")
    kept_old = old.join(searched, ["state", "file_name"], "left_anti").withColumn("source", F.lit("old"))
    fresh = new.withColumn("file_name", columns.output_name("search_city", "state")).withColumn("source", F.lit("new"))
    out = sessions.output_dir(spark, "city_listings")
    sinks.write_city_files(sinks.city_file_frame(new), out)
    # a city searched again without new rows is left empty: its file becomes header-only
    emptied = searched.join(fresh.select("state", "file_name").distinct(), ["state", "file_name"], "left_anti")
    sinks.write_empty_city_files(emptied, out)
    cols = ["state", "file_name", "source", "industry", "business_name", "address", "external_link",
            "phone_number", "emails"]
    return fresh.select(*cols).unionByName(kept_old.select(*cols))


def listing_export_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The export folder after a collection: each city file this run writes becomes a new
    version of its file name, so the cleaner reads the refreshed cities from it.

    Rows are those of ``listing_exports`` plus one per written city file: export_id above
    the stored ids (in file name order), the written file's time as written_at, and the
    file's text as body. Files in the output folder from other runs are not added.
    """
    raw = tables.listing_exports(spark, folder)
    rows = relational.reuse(listings(spark, folder))
    path = sessions.run_dir(spark, "city_listings")
    sinks.write_city_files(sinks.city_file_frame(rows), path)
    names = rows.select(columns.output_name("search_city", "state").alias("file_name")).distinct()
    written = sinks.read_city_files(spark, path).join(names, "file_name", "left_semi")
    top = raw.agg(F.max("export_id")).first()[0]
    ranked = relational.rank_within(written, [], ["file_name", "written_at"], rank_col="_n")
    versions = ranked.select(
        (F.lit(top if top is not None else 0).cast("long") + F.col("_n")).alias("export_id"),
        "file_name",
        "written_at",
        "body",
    )
    return raw.unionByName(versions)


def resume_collection(spark: SparkSession, folder: str, finished=()) -> DataFrame:
    """Restart the collector after a stop: collect only the states not in ``finished``.

    Each collected state's listings (Parquet, by state) and city files replace whatever
    partial output it has; a city file that the stopped run left and this one has no rows for
    becomes header-only. Finished states are neither recomputed nor rewritten. The
    returned rows are the listings output of every wanted state, which equals one
    uninterrupted run.
    """
    out = sessions.output_dir(spark, "listings")
    facts = _facts(spark, folder)
    wanted = _searches(spark, folder, facts).select("state").distinct()
    rows = listings(spark, folder, facts=facts)
    todo = rows.where(~F.col("state").isin(list(finished))) if finished else rows
    todo = relational.reuse(todo)
    todo.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("state").parquet(out)
    path = sessions.output_dir(spark, "city_listings")
    frame = sinks.city_file_frame(todo)
    sinks.write_city_files(frame, path)
    left = sinks.written_cities(spark, path).where(~F.col("state").isin(list(finished)))
    left = left.join(frame.select("state", "file_name").distinct(), ["state", "file_name"], "left_anti")
    sinks.write_empty_city_files(relational.reuse(left, "emptied_cities"), path)
    # the wanted states are searched states, bounded by the checked code table
    done = todo.select("state").distinct()
    if finished:
        done = done.union(spark.createDataFrame([(state,) for state in finished], "state string"))
    # partial output of a state that ended without rows is not part of the result
    wanted = wanted.join(done, "state", "left_semi")
    written = spark.read.parquet(out).join(F.broadcast(wanted), "state", "left_semi")
    return written.select(*LISTING_OUTPUT)


# -- the trial collectors -----------------------------------------------------------

TRIAL_FIELDS = [("business-name", "business_name"), ("address", "address"),
                ("phone-trigger", "phone_number"), ("business-hours", "business_hours")]


def _trial_profiles(cards: DataFrame, facts: DataFrame, href: str = "profile_url") -> DataFrame:
    """Profile fields as the trials stored them: raw values ('' kept), the link container's text."""
    profile = facts.select(F.col("url").alias("_page"), pages.fields_map().alias("_m"), "link_text")
    joined = relational.left_join_on(cards, profile, href, "_page")
    return joined.select(
        *cards.columns,
        *[F.col("_m").getItem(k).alias(v) for k, v in TRIAL_FIELDS[:2]],
        F.col("link_text").alias("external_link"),
        *[F.col("_m").getItem(k).alias(v) for k, v in TRIAL_FIELDS[2:]],
    )


def _trial_facts(spark, folder):
    parts = ["city_links", "category_links", "result_links", "fields", "link_text"]
    return relational.reuse(pages.extract(latest_pages(spark, folder), parts, keep=["url"]))


def first_n(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` profile cards of each keyword search, as the trial runs kept them."""
    return _first_n(spark, folder, n).select("sheet_id", "city_row", "industry_row", "card_pos", "profile_url")


def _first_n(spark, folder, n=5, facts=None):
    from bizgleaner.plans import keywords

    facts = _trial_facts(spark, folder) if facts is None else facts
    searches = keywords.plan_keyword_searches(spark, folder)
    pagecards = facts.select(F.col("url").alias("search_url"), F.slice("result_links", 1, n).alias("_cards"))
    joined = searches.join(pagecards, "search_url", "inner")
    return joined.select(
        "sheet_id", "city_row", "industry_row", "state", "city", "industry",
        F.posexplode("_cards").alias("card_pos", "profile_url"),
    )


def prototype_keyword_collect(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword-driven trial collector: first five profiles of each sheet search,
    no deduplication and no e-mails; writes ``<st>_<city>.csv`` files."""
    facts = _trial_facts(spark, folder)
    cards = _first_n(spark, folder, 5, facts)
    rows = relational.reuse(_trial_profiles(cards, facts).select(
        "sheet_id", "city_row", "industry_row", "card_pos", "state", "city", "industry", "profile_url",
        "business_name", "address", "external_link", "phone_number", "business_hours",
    ))
    frame = rows.select(
        "state",
        F.lower(F.concat("state", F.lit("_"), "city", F.lit(".csv"))).alias("file_name"),
        F.col("business_name").alias("business name"),
        "address",
        F.col("external_link").alias("external link"),
        F.col("phone_number").alias("phone number"),
        "industry",
        F.col("business_hours").alias("business hours"),
    )
    sinks.write_city_files(frame, sessions.output_dir(spark, "trial_listings"))
    return rows


def category_browse_collect(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest trial: each home page's first city, its first popular category, and the
    first five profiles of that category's results page."""
    facts = _trial_facts(spark, folder)
    homes = facts.select(F.col("url").alias("home_url"), F.get("city_links", 0).alias("city_url"))
    cities = facts.select(F.col("url").alias("city_url"), F.get("category_links", 0).getField("href").alias("category_url"))
    results = facts.select(F.col("url").alias("category_url"), F.slice("result_links", 1, 5).alias("_cards"))
    chain = homes.where(F.col("city_url").isNotNull()).join(cities, "city_url", "inner")
    chain = chain.where(F.col("category_url").isNotNull()).join(results, "category_url", "inner")
    cards = chain.select("home_url", "city_url", "category_url", F.posexplode("_cards").alias("card_pos", "profile_url"))
    return _trial_profiles(cards, facts).select(
        "home_url", "city_url", "category_url", "card_pos", "profile_url",
        "business_name", "address", "external_link", "phone_number", "business_hours",
    )
