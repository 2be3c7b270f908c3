"""Search planning: the keyword sheet, state codes, city links and industries become the
list of search URLs the collector runs, with their positions in the collector's order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.functions import columns
from bizgleaner.operators import relational

UNITED_STATES = "United States"
KEYWORD_BASE = "https://www.metroguide.example"


# -- the keyword sheet -------------------------------------------------------------

def forward_fill(sheet: DataFrame) -> DataFrame:
    """Fill blank country and state cells from the nearest value above, per sheet, in row order.

    Only null is blank; values keep their text as typed. Leading blanks stay null.
    """
    return relational.fill_forward(sheet, ["country", "state_name"], ["sheet_id"], ["row_no"])


def filter_country(sheet: DataFrame, country: str = UNITED_STATES) -> DataFrame:
    """The rows of one country, after the blank merged cells are filled."""
    filled = forward_fill(sheet.select("sheet_id", "row_no", "country", "state_name", "city", "industry"))
    return filled.where(F.col("country") == F.lit(country))


def distinct_states(rows: DataFrame) -> DataFrame:
    """Distinct non-null state names with their 0-based position in code-point order."""
    names = rows.select("state_name").where(F.col("state_name").isNotNull()).distinct()
    ranked = relational.rank_within(names, [], ["state_name"], rank_col="_rank")
    return ranked.select("state_name", (F.col("_rank") - 1).cast("int").alias("state_pos"))


def state_code_table(state_codes: DataFrame) -> DataFrame:
    """The fixed name-to-code dimension (57 rows), broadcast behind a row-count check."""
    return relational.broadcast_bounded(state_codes.select("state_name", "state_code"))


def with_state_code(filled: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add ``state``: the upper-case code of the exactly matching state name, else null."""
    joined = filled.join(state_code_table(state_codes), "state_name", "left")
    return joined.withColumnRenamed("state_code", "state")


def wanted_states(sheet: DataFrame, state_codes: DataFrame, country: str = UNITED_STATES) -> DataFrame:
    """Lower-case codes of the states the sheet names under ``country`` (unknown names ignored)."""
    names = filter_country(sheet, country).select("state_name").where(F.col("state_name").isNotNull()).distinct()
    return names.join(state_code_table(state_codes), "state_name", "inner").select(
        F.lower("state_code").alias("state")
    ).distinct()


def keyword_grid(rows: DataFrame) -> DataFrame:
    """Within each (sheet, state) block, every listed city paired with every listed industry.

    Cities and industries on the same row are unrelated; repeats give repeated pairs.
    """
    block = rows.where(F.col("state_name").isNotNull())
    cities = block.where(F.col("city").isNotNull()).select(
        "sheet_id", "state_name", F.col("row_no").alias("city_row"), "city"
    )
    inds = block.where(F.col("industry").isNotNull()).select(
        "sheet_id", "state_name", F.col("row_no").alias("industry_row"), "industry"
    )
    return cities.join(inds, ["sheet_id", "state_name"], "inner").select(
        "sheet_id", "state_name", "city_row", "industry_row", "city", "industry"
    )


def plan_keyword_searches(grid: DataFrame, state_codes: DataFrame, base: str = KEYWORD_BASE) -> DataFrame:
    """Search URLs of the keyword-driven variant, one per grid pair of a known state."""
    coded = grid.join(state_code_table(state_codes), "state_name", "inner").withColumnRenamed("state_code", "state")
    where = F.concat(F.replace(F.col("city"), F.lit(" "), F.lit("%20")), F.lit(",%20"), F.col("state"))
    url = F.concat(F.lit(base.rstrip("/") + "/"), F.lit("results?term="), columns.search_term("industry"),
                   F.lit("&where="), where)
    return coded.select("sheet_id", "city_row", "industry_row", "state", "city", "industry", url.alias("search_url"))


# -- city links ----------------------------------------------------------------------

def links_by_state(city_links: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each city link with every state whose code appears as a ``/<code>/`` segment in it.

    The two-character segments of the lower-cased href are found with an overlapping
    lookahead and joined to the fixed code table, so no link is compared with every code.
    """
    segments = F.array_distinct(F.regexp_extract_all(F.lower("href"), F.lit("/(?=([^/]{2})/)"), 1))
    cand = city_links.select("url", "pos", "href", F.explode(segments).alias("state"))
    codes = state_codes.select(F.lower("state_code").alias("state")).distinct()
    return cand.join(relational.broadcast_bounded(codes), "state", "inner").select("url", "pos", "href", "state")


def with_location(links: DataFrame) -> DataFrame:
    """Add ``state_seg`` and ``city_seg``: the href minus the home page's url, split on ``/``."""
    loc = columns.location_from_url("href", "url")
    return links.withColumn("_loc", loc).select(
        *links.columns, F.col("_loc.state_seg").alias("state_seg"), F.col("_loc.city_seg").alias("city_seg")
    )


def industry_table(industry_terms: DataFrame) -> DataFrame:
    """The nine search industries, trimmed of white space, broadcast behind a row-count check."""
    return relational.broadcast_bounded(
        industry_terms.select("industry_pos", columns.strip_ws("industry").alias("industry"))
    )


def search_grid(links: DataFrame, industry_terms: DataFrame) -> DataFrame:
    """Every state city link crossed with the industry list, in list order.

    The industry list is a fixed dimension of nine rows; the product multiplies the
    links by that fixed size and is computed against its broadcast copy (a list past the
    row bound is joined as a partitioned product instead).
    """
    located = with_location(links).where(F.col("city_seg").isNotNull())
    grid = located.crossJoin(industry_table(industry_terms))
    return grid.select("url", "pos", "state", "city_seg", "industry_pos", "industry")


def plan_directory_searches(sheet: DataFrame, state_codes: DataFrame, industry_terms: DataFrame,
                            city_links: DataFrame, country: str = UNITED_STATES) -> DataFrame:
    """Every search the collector runs: each city link of each wanted state, on each home page,
    crossed with the industries.

    ``city_links`` has ``url`` (the home page), ``pos`` and ``href``. Columns: state,
    search_city, city_pos, industry, industry_pos, search_url (and ``home_url``).
    """
    wanted = wanted_states(sheet, state_codes, country)
    # wanted states come out of the join with the checked code table, so share its bound
    links = links_by_state(city_links, state_codes).join(F.broadcast(wanted), "state", "inner")
    located = with_location(links).where(F.col("city_seg").isNotNull())
    grid = located.crossJoin(industry_table(industry_terms))
    where = columns.where_param("city_seg", "state_seg")
    url = columns.search_url(F.col("url"), columns.search_term("industry"), where)
    return grid.select(
        "state",
        F.col("city_seg").alias("search_city"),
        F.col("pos").alias("city_pos"),
        "industry",
        "industry_pos",
        url.alias("search_url"),
        F.col("url").alias("home_url"),
    )


def first_seen(searches: DataFrame, result_links: DataFrame) -> DataFrame:
    """The first sighting of each profile link per state, in the collector's search order.

    Cards are the result links of the page at each search_url. Among a state's cards
    with the same href the one first by city_pos, industry_pos, card_pos, search_url
    is kept; the sighting resets per state.
    """
    cards = searches.join(
        result_links.select(F.col("url").alias("search_url"), F.col("pos").alias("card_pos"), "href"),
        "search_url",
        "inner",
    )
    first = relational.first_by(
        cards,
        ["state", "href"],
        ["city_pos", "industry_pos", "card_pos", "search_url"],
        ["search_city", "industry"],
    )
    return first.select(
        "state",
        F.col("href").alias("profile_url"),
        "search_city",
        "industry",
        "city_pos",
        "industry_pos",
        "card_pos",
        "search_url",
    )


def fewest_searches(found: DataFrame) -> DataFrame:
    """A short list of searches per state that finds every profile: state, search_url, n_new, n_profiles.

    ``found`` has the distinct (state, search_url, href). The list is that of choosing, again
    and again, the search with the most profiles not found yet, ties by the smallest URL. A
    search that beats every other one with which it shares such a profile is chosen before
    any of those whatever happens elsewhere, and keeps its profiles until then. So each round
    chooses all such searches at once, and the rounds are far fewer than the searches.
    """
    sizes = found.groupBy("state", "search_url").agg(F.count(F.lit(1)).alias("n_profiles"))
    left, chosen = found, []
    while not left.isEmpty():
        gains = left.groupBy("state", "search_url").agg(F.count(F.lit(1)).alias("n_new"))
        best = left.join(gains, ["state", "search_url"]).groupBy("state", "href").agg(
            F.min(F.struct((-F.col("n_new")).alias("rank"), "search_url")).alias("best"))
        won = best.groupBy("state", "best").agg(F.count(F.lit(1)).alias("n_new")).where(F.col("n_new") == -F.col("best.rank"))
        chosen.append(relational.reuse(won.select("state", "best.search_url", "n_new"), "chosen"))
        covered = left.join(chosen[-1], ["state", "search_url"], "left_semi").select("state", "href").distinct()
        left = relational.reuse(left.join(covered, ["state", "href"], "left_anti"), "uncovered")
    if not chosen:
        return sizes.select("state", "search_url", F.lit(0).cast("long").alias("n_new"), "n_profiles")
    return reduce(DataFrame.unionByName, chosen).join(sizes, ["state", "search_url"])
