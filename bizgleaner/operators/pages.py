"""Stored pages: the latest fetch per URL, and typed columns chosen from the elements of each page.

Every "visit this URL" of the collector is a lookup in :func:`latest_pages`. Pages are
parsed once per job in a narrow ``mapInArrow`` stage; only the extracted, narrow
columns travel through later joins and shuffles, never the HTML.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner.functions import markup
from bizgleaner.operators import relational

# Ship the parser to executors by value: tasks need no installed copy of this package.
cloudpickle.register_pickle_by_value(markup)

ELEMENT = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lines", T.StringType()),
    T.StructField("raw_href", T.StringType()),
])

# Pages whose elements a task holds at once; a page has hundreds.
PAGES_AT_ONCE = 64

# The elements whose texts a part needs, as markup.page_elements names them.
TEXTS = {"category_links": "a", "fields": "business-details", "link_text": "business-details",
         "additional_info": "panel-container", "table_rows": "td th", "text": "body"}


def latest_version(df: DataFrame, key: str, order: list[str], id_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, ties by greater ``id_col``.

    Rows equal in ``id_col`` are copies and count once. The winner is found on the
    narrow columns with a partial (map-side) aggregate, so a key that holds a large
    share of all rows is collapsed before the shuffle; the full rows are then kept by
    a semi join on the id, which is evenly spread.
    """
    winners = (
        df.select(key, *order, id_col)
        .groupBy(key)
        .agg(F.max(F.struct(*order, id_col)).alias("_winner"))
        .select(F.col(f"_winner.{id_col}").alias(id_col))
    )
    kept = df.join(winners.hint("shuffle_hash"), id_col, "left_semi")
    if any(isinstance(f.dataType, T.MapType) for f in kept.schema.fields):
        return kept.dropDuplicates([id_col])
    # Copies are identical rows: a hash distinct removes them without sorting the rows,
    # and the join's partitioning by id already co-locates them.
    return kept.distinct()


def two_latest(df: DataFrame, key: str, order: list[str], id_col: str) -> DataFrame:
    """Per ``key``: ``latest_id``, the id of its greatest row by ``order`` (ties by greater
    id), and ``previous_id``, the same over its rows with another id (null if none).

    Both are partial aggregates on the narrow columns; the second joins the rows to their
    key's latest id. The latest ids are written first, so that both sides are shuffled for
    the join and adaptive execution can split the partition of a key with very many fetches.
    """
    narrow = df.select(key, *order, id_col)
    firsts = relational.reuse(narrow.groupBy(key).agg(F.max(F.struct(*order, id_col)).alias("_first")).select(
        key, F.col(f"_first.{id_col}").alias("latest_id")
    ), "latest_ids")
    rest = narrow.join(firsts, key, "inner").where(F.col(id_col) != F.col("latest_id"))
    seconds = rest.groupBy(key).agg(F.max(F.struct(*order, id_col)).alias("_second")).select(
        key, F.col(f"_second.{id_col}").alias("previous_id")
    )
    return firsts.join(seconds, key, "left")


def latest_pages(web_pages: DataFrame) -> DataFrame:
    """One row per distinct url: its fetch with the greatest fetched_at, ties by page_id.

    A kept fetch with null html or a non-200 status stays: it is the page as last seen.
    """
    return latest_version(web_pages, "url", ["fetched_at"], "page_id").select(
        "url", "page_id", "final_url", "fetched_at", "http_status", "html"
    )


def base_url(final_url: str = "final_url", url: str = "url") -> Column:
    """The URL links on a page resolve against: where the fetch ended, else where it started."""
    return F.coalesce(F.col(final_url), F.col(url))


def page_elements(pages: DataFrame, texts: list[str], html: str, base: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with the ``_elements`` of each page (see ``ELEMENT``) and the text of its ``_body``.

    ``texts`` says which elements' texts are read.
    """
    src = pages.select(*keep, F.col(html).alias("_html"), base.alias("_base"))
    schema = T.StructType([f for f in src.schema.fields if f.name in keep] + [
        T.StructField("_elements", T.ArrayType(ELEMENT)), T.StructField("_body", T.StringType())])
    return src.mapInArrow(element_batches(texts, keep), schema)


def element_batches(texts: list[str], keep: list[str], at_once: int = PAGES_AT_ONCE):
    """The task of :func:`page_elements`: it passes on the elements of ``at_once`` pages before it reads more."""
    read, names = markup.page_elements, ELEMENT.names
    numbers = {"parent", "end"}

    def run(batches):
        import pyarrow as pa

        for batch in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
            found, ends, bodies = [], [0], []
            for page, link_base in zip(batch.column("_html").to_pylist(), batch.column("_base").to_pylist()):
                elements, body = read(page, link_base, texts)
                found += elements
                ends.append(len(found))
                bodies.append(body)
            columns = zip(*found) if found else [()] * len(names)
            elements = pa.StructArray.from_arrays(
                [pa.array(c, pa.int32() if name in numbers else pa.string()) for name, c in zip(names, columns)], names)
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), elements), pa.array(bodies, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "_elements", "_body"])

    return run


def _is_div(element: Column, name: str) -> Column:
    return (element["tag"] == "div") & F.coalesce(element["class"].rlike(rf"(^|\s){name}(\s|$)"), F.lit(False))


def _above(element: Column) -> Column:
    """The element's parent; null at the top."""
    return F.get("_elements", element["parent"])


def _yes(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _all(condition) -> Column:
    """The page's elements that meet ``condition``, in document order."""
    return F.filter("_elements", lambda e: _yes(condition(e)))


def _within(name: str, condition) -> Column:
    """The elements that meet ``condition`` inside the first div of class ``name``."""
    places = F.transform("_elements", lambda e, i: F.when(_is_div(e, name), F.struct(i.alias("at"), e["end"].alias("end"))))
    first = F.get(F.filter(places, lambda x: x.isNotNull()), F.lit(0))
    return F.flatten(F.transform(F.array(first), lambda c: F.filter(
        "_elements", lambda e, i: _yes((i > c["at"]) & (i < c["end"]) & condition(e)))))


def _city_link(e: Column) -> Column:
    above = _above(e)
    return (e["tag"] == "a") & (above["tag"] == "li") & ~F.coalesce(above["class"], F.lit("")).contains("state")


def _category_link(e: Column) -> Column:
    item = _above(e)
    return ((e["tag"] == "a") & (item["tag"] == "li") & (_above(item)["tag"] == "ul")
            & _is_div(_above(_above(item)), "categories-wrapper"))


def _result_link(e: Column) -> Column:
    return (e["tag"] == "a") & _is_div(_above(e), "card") & _is_div(_above(_above(e)), "list-container")


def _panel(e: Column) -> Column:
    return _is_div(e, "panel-details") & _is_div(_above(e), "panel-container")


def _contact(e: Column) -> Column:
    return (e["tag"] == "a") & e["raw_href"].rlike("contact|Contact|CONTACT")


def _zip_row(e: Column) -> Column:
    above = _above(e)
    table = F.when(above["tag"].isin("tbody", "thead", "tfoot"), _above(above)).otherwise(above)
    return (e["tag"] == "tr") & (table["tag"] == "table") & table["class"].rlike(r"(^|\s)inner_table(\s|$)")


def _row_cells() -> Column:
    """The first three cells of each ZIP table row; a row's next cell begins where the one before ends."""
    rows = F.filter(F.transform("_elements", lambda e, i: F.when(_yes(_zip_row(e)), i)), lambda i: i.isNotNull())

    def cell(place, row):
        found = F.get("_elements", place)
        return F.when((found["parent"] == row) & found["tag"].isin("td", "th"), found["text"])

    def cells(row):
        second = F.get("_elements", row + 1)["end"]
        third = F.get("_elements", second)["end"]
        return F.array(*[F.coalesce(cell(place, row), F.lit("")) for place in (row + 1, second, third)])

    return F.transform(rows, cells)


LINKS = "external-links-container"


def _fields() -> Column:
    """Each class among a profile's details with the text of its last element; for the link container, the link."""
    classes = F.array_distinct(F.filter(F.transform("_details", lambda e: e["class"]), lambda c: c.isNotNull()))
    return F.transform(classes, lambda c: F.struct(c.alias("key"), F.when(c == LINKS, F.col("_link")).otherwise(
        _last_detail(c)["lines"]).alias("value")))


def _last_detail(name: Column) -> Column:
    return F.get(F.reverse(F.filter("_details", lambda e: _yes(e["class"] == name))), F.lit(0))


def _hrefs(elements: Column) -> Column:
    return F.transform(elements, lambda e: e["href"])


def _first(elements: Column) -> Column:
    return F.get(elements, F.lit(0))


# How each part is chosen from a page's elements. ``_details`` are the children of its details block,
# ``_link`` is the first link in a link container.
PARTS = {
    "is_home": lambda: F.exists("_elements", lambda e: _is_div(e, "cities-container")),
    "city_links": lambda: F.coalesce(_hrefs(_within("cities-container", _city_link)), F.array().cast("array<string>")),
    "category_links": lambda: F.transform(_all(_category_link), lambda e: F.struct(e["href"], e["text"].alias("label"))),
    "result_links": lambda: _hrefs(_all(_result_link)),
    "has_details": lambda: F.exists("_elements", lambda e: _is_div(e, "business-details")),
    "is_profile": lambda: F.size("_details") > 0,
    "fields": _fields,
    "link_text": lambda: _last_detail(F.lit(LINKS))["text"],
    "external_link": lambda: F.when(F.exists("_elements", lambda e: _is_div(e, "business-details")), F.col("_link")),
    "has_panel": lambda: F.size(_all(_panel)) > 0,
    "additional_info": lambda: _first(_all(_panel))["text"],
    "text": lambda: F.col("_body"),
    "contact_href": lambda: _first(_all(_contact))["href"],
    "anchors": lambda: _hrefs(_all(lambda e: e["raw_href"].isNotNull())),
    "table_rows": _row_cells,
}


def extract(pages: DataFrame, parts: list[str], html: str = "html", base: Column | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Parse each page once and add the requested ``parts`` (see ``PARTS``) as typed columns.

    ``keep`` lists the columns carried through unchanged (default: all but the HTML).
    ``base`` is the URL that hrefs resolve against (default: final_url, else url).
    List parts hold ``[]`` for a page without matches or without HTML.
    """
    parts = list(dict.fromkeys(parts))
    unknown = [p for p in parts if p not in PARTS]
    if unknown:
        raise ValueError(f"unknown extraction parts: {unknown}")
    if base is None:
        base = base_url() if "final_url" in pages.columns else F.col("url")
    if keep is None:
        keep = [c for c in pages.columns if c != html]
    texts = " ".join(TEXTS[p] for p in parts if p in TEXTS).split()
    found = page_elements(pages, texts, html, base, keep)
    if {"is_profile", "fields", "link_text"} & set(parts):
        found = found.withColumn("_details", _all(lambda e: _is_div(_above(e), "business-details")))
    if {"fields", "external_link"} & set(parts):
        # several containers are rare, so each link is looked up among them
        inside = F.filter(F.transform("_elements", lambda e, i: F.when(
            _is_div(e, LINKS), F.struct(i.alias("at"), e["end"].alias("end")))), lambda x: x.isNotNull())
        found = found.withColumn("_containers", inside).withColumn("_link", _first(F.filter(
            "_elements", lambda e, i: (e["tag"] == "a") & F.exists(
                "_containers", lambda c: (i > c["at"]) & (i < c["end"]))))["href"])
    return found.select(*keep, *[PARTS[p]().alias(p) for p in parts])


def fields_map(col: str = "fields") -> Column:
    """The extracted ``fields`` entries as a ``map<string,string>``."""
    return F.map_from_entries(F.col(col))


def explode_links(df: DataFrame, links: str, keep: list[str], pos: str = "pos", value: str = "href") -> DataFrame:
    """One row per element of the array column ``links`` with its 0-based position."""
    return df.select(*keep, F.posexplode(links).alias(pos, value))
