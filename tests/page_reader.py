"""Choosing links, fields and texts of one page in plain Python, which tests compare the Spark jobs with."""

from bizgleaner.functions.markup import (CELLS, TABLE_SECTIONS, Element, element_text, line_text, parse, resolve,
                                         text_nodes)


def iter_elements(node):
    """Elements under ``node`` in document order (pre-order), ``node`` excluded."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if type(child) is Element:
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def has_class(el, name):
    value = el.attrs.get("class")
    return value is not None and name in value.split()


def is_div_with(el, name):
    return el is not None and el.tag == "div" and has_class(el, name)


PARTS = (
    "is_home",
    "city_links",
    "category_links",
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
    "anchors",
    "table_rows",
)


def extract(html, base, parts):
    """All requested extractions of one page, as a dict of plain Python values.

    ``base`` is the URL links resolve against. A missing page or one that fails to
    parse gives the empty value of every part.
    """
    out = empty_parts(parts)
    if html is None:
        return out
    try:
        doc = parse(html)
    except Exception:
        return out
    want = set(parts)
    elements = list(iter_elements(doc.root))

    if "is_home" in want or "city_links" in want:
        container = next((e for e in elements if is_div_with(e, "cities-container")), None)
        out["is_home"] = container is not None
        if container is not None and "city_links" in want:
            links = []
            for e in iter_elements(container):
                if e.tag == "a" and e.parent.tag == "li" and "state" not in e.parent.attrs.get("class", ""):
                    links.append(resolve(base, e.attrs.get("href")))
            out["city_links"] = links

    if "category_links" in want:
        cats = []
        for e in elements:
            p = e.parent
            if (
                e.tag == "a"
                and p.tag == "li"
                and p.parent is not None
                and p.parent.tag == "ul"
                and is_div_with(p.parent.parent, "categories-wrapper")
            ):
                cats.append({"href": resolve(base, e.attrs.get("href")), "label": element_text(e)})
        out["category_links"] = cats

    if "result_links" in want:
        cards = []
        for e in elements:
            p = e.parent
            if e.tag == "a" and is_div_with(p, "card") and is_div_with(p.parent, "list-container"):
                cards.append(resolve(base, e.attrs.get("href")))
        out["result_links"] = cards

    need_link = want & {"external_link", "fields"}
    link = None
    if need_link:
        for e in elements:
            if e.tag != "a":
                continue
            anc = e.parent
            while anc is not None and not is_div_with(anc, "external-links-container"):
                anc = anc.parent
            if anc is not None:
                link = resolve(base, e.attrs.get("href"))
                break

    if want & {"has_details", "is_profile", "fields", "link_text", "external_link"}:
        has_details = False
        children = []
        for e in elements:
            if e.tag == "div" and has_class(e, "business-details"):
                has_details = True
            if is_div_with(e.parent, "business-details"):
                children.append(e)
        out["has_details"] = has_details
        out["is_profile"] = bool(children)
        if "external_link" in want:
            out["external_link"] = link if has_details else None
        if want & {"fields", "link_text"}:
            fields = {}
            link_text = None
            for child in children:
                key = child.attrs.get("class")
                if key is None:
                    continue
                if key == "external-links-container":
                    fields[key] = link
                    link_text = element_text(child)
                else:
                    fields[key] = line_text(child)
            out["fields"] = [{"key": k, "value": v} for k, v in fields.items()]
            out["link_text"] = link_text

    if "has_panel" in want or "additional_info" in want:
        for e in elements:
            if is_div_with(e, "panel-details") and is_div_with(e.parent, "panel-container"):
                out["has_panel"] = True
                out["additional_info"] = element_text(e)
                break
        else:
            out["has_panel"] = False

    if "text" in want:
        out["text"] = None if doc.body is None else " ".join(text_nodes(doc.body)).strip()

    if "contact_href" in want:
        for e in elements:
            href = e.attrs.get("href") if e.tag == "a" else None
            if href is not None and ("contact" in href or "Contact" in href or "CONTACT" in href):
                out["contact_href"] = resolve(base, href)
                break

    if "anchors" in want:
        out["anchors"] = [
            resolve(base, e.attrs["href"]) for e in elements if e.tag == "a" and "href" in e.attrs
        ]

    if "table_rows" in want:
        rows = []
        for e in elements:
            if e.tag != "tr":
                continue
            owner = e.parent
            if owner is not None and owner.tag in TABLE_SECTIONS:
                owner = owner.parent
            if owner is None or owner.tag != "table" or not has_class(owner, "inner_table"):
                continue
            cells = [element_text(c) for c in e.children if type(c) is Element and c.tag in CELLS]
            cells = (cells + ["", "", ""])[:3]
            rows.append(cells)
        out["table_rows"] = rows
    return out


_LIST_PARTS = frozenset(("city_links", "category_links", "result_links", "fields", "anchors", "table_rows"))
_BOOL_PARTS = frozenset(("is_home", "has_details", "is_profile", "has_panel"))


def empty_parts(parts):
    out = {}
    for p in parts:
        if p in _LIST_PARTS:
            out[p] = []
        elif p in _BOOL_PARTS:
            out[p] = False
        else:
            out[p] = None
    return out
