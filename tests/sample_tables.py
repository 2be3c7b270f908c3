"""A small crawl store and export folder made up for the tests (invented sites, names and
addresses), written as the stored tables a job reads."""

from datetime import datetime, timedelta

from bizgleaner.sources import tables

HOME = "https://www.dir.example/"
T0 = datetime(2026, 4, 1, 12, 0, 0)


def page(body, head="<title>x</title>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def search(term, where):
    return f"{HOME}results?term={term}&where={where}"


def cards(*hrefs):
    inner = "".join(f'<div class="card"><a href="{h}"><h4>n</h4></a><p>t</p></div>' for h in hrefs)
    return page(f'<div class="list-container">{inner}<div class="card"><div><a href="/biz/promo">Ad</a></div></div></div>')


def profile(name, address, phone, link=None, hours=None, info=None, extra=""):
    link_html = f'<a href="{link}">Website</a>' if link else "<span>No website</span>"
    hours_html = f'<div class="business-hours">{hours}</div>' if hours else ""
    info_html = f'<div class="panel-container"><div class="panel-details">{info}</div></div>' if info else ""
    return page(
        f'<main><div class="business-details"><h1 class="business-name">{name}</h1>'
        f'<div class="address">{address}</div><div class="external-links-container">{link_html}</div>'
        f'<a class="phone-trigger" href="tel:1">{phone}</a>{hours_html}{extra}</div>{info_html}</main>'
    )


WEB_PAGES = [
    (1, HOME, None, 0, 200, page(
        '<div class="cities-container"><ul><li class="state-heading">Texas</li>'
        '<li><a href="/tx/waco">Waco</a></li><li><a href="/TX/dallas">Dallas</a></li>'
        '<li><a href="/zz/nowhere">Nowhere</a></li><li><a href="/tx/waco">Waco</a></li>'
        '<li><a href="/all-cities">All</a></li><li><a href="/ca/fresno">Fresno</a></li></ul></div>')),
    (2, search("Food%20and%20Beverage", "waco,%20tx"), None, 1, 200, cards("/biz/p1", "/biz/p2")),
    (3, search("Retail", "waco,%20tx"), None, 1, 200, cards("/biz/p2", "/biz/p3")),
    (4, search("Food%20and%20Beverage", "dallas,%20TX"), None, 1, 200, cards("/biz/p1")),
    (5, search("Food%20and%20Beverage", "fresno,%20ca"), None, 1, 200, cards("/biz/p1")),
    (6, search("Retail", "fresno,%20ca"), None, 1, 200, page("<p>No results</p>")),
    (7, HOME + "biz/p1", None, 2, 200, profile("Alder Diner", "1 Main St Waco, TX 76701", "(254) 555-0101",
                                              link="https://trk.example/c?q=1", hours="Business Hours: Mon",
                                              info="Diners", extra='<ul class="bullets-container"><li>b</li></ul>')),
    (8, HOME + "biz/p1", None, 1, 200, profile("Old Name", "x", "y")),
    (9, HOME + "biz/p2", None, 2, 200, page('<div class="panel-container"><div class="panel-details">Couriers</div></div>')),
    (10, HOME + "biz/p3", None, 2, 200, profile("Birch &amp; Co", "9 Elm Ave Waco, TX 76702-1234", "(254) 555-0102")),
    (11, "https://trk.example/c?q=1", "https://www.alder.example/", 3, 200, page(
        '<p>Write to b@alder.example or A@alder.example</p><a href="/Contact-us">Contact</a><p>logo@2x.png</p>')),
    (12, "https://www.alder.example/Contact-us", None, 3, 200, page("<p>b@alder.example a@alder.example</p>")),
    (12, "https://www.alder.example/Contact-us", None, 3, 200, page("<p>b@alder.example a@alder.example</p>")),
    (13, HOME + "TX/dallas", None, 1, 200, page(
        '<div class="categories-wrapper"><h3>Popular</h3><ul>'
        '<li><a href="/results?term=Food%20and%20Beverage&amp;where=dallas,%20TX">Food</a></li></ul></div>')),
]

KEYWORDS = [
    ("kw", 0, None, None, None, None),
    ("kw", 1, "United States", "Texas", "Waco", " Food and Beverage\t"),
    ("kw", 2, None, None, "Dallas", "Retail"),
    ("kw", 3, None, "California", "Fresno", None),
    ("kw", 4, "Canada", None, "Toronto", "Retail"),
    ("kw", 5, "United States", "Texass", "Austin", "Retail"),
]

STATES = [("Texas", "TX"), ("California", "CA"), ("New Jersey", "NJ")]
INDUSTRIES = [(0, " Food and Beverage\t", ["Diners"]), (1, "Retail", [])]

ZIP_PAGES = [
    (1, "https://www.zips.example/Texas/", 0, page(
        '<table class="inner_table"><tr><td colspan="4">ZIPs</td></tr><tr><td>Zip</td><td>City</td></tr>'
        "<tr><td>76701</td><td>Waco</td><td>McLennan County</td><td>Standard</td></tr>"
        "<tr><td>76701</td><td> Waco East&nbsp;</td><td>McLennan County</td></tr>"
        "<tr><td>76702</td><td>Waco</td></tr></table>")),
    (2, "https://www.zips.example/New%20Jersey/", 0, page(
        '<table class="inner_table"><tbody><tr><td>h</td></tr><tr><td>h</td></tr>'
        "<tr><td>07001</td><td>Avenel</td><td>Middlesex County</td></tr></tbody></table>")),
    (3, "https://www.zips.example/Atlantis/", 0, page('<table class="inner_table"><tr><td>1</td></tr></table>')),
]

H1 = "industry,business name,address,external link,phone number,additional_info,emails,business hours\n"
H4 = "business name,address,external link,phone number,industry,additional_info,emails,business hours\n"
H5 = ("industry,business name,address,external link,phone number,business hours,teaser,bullets-container,"
      "additional_info,emails\n")
EXPORTS = [
    (1, "waco_tx.csv", 0, H1
     + 'Retail,Alder Gifts,"1 Main St Waco, TX 76701",,(254) 555-0101,"Gifts, cards",[],\n'
     + 'Retail,Alder Gifts,"1 Main St Waco, TX 76701",,(254) 555-0101,"Gifts, cards",[],\n'
     + 'Retail,Birch,"1 main st Waco, TX 76701",,,"say ""hi""","[\'a@b.example\', \'c@b.example\']",Hours\n'
     + ",,,,,Couriers,[],\n"
     + ',,"2 Oak Rd Waco, TX 76701",,,,[],\n'
     + 'Food,Cedar,"3 Elm Waco, TX 76701-1234",,(1),,[],,x\n'
     + 'Food,Dune,"4 Elm Waco, TX 1276702",,(2),"multi\nline",[],\n'),
    (2, "waco_tx.csv", -1, H1 + "Food,Old,\"9 Old Waco, TX 76701\",,(9),,[],\n"),
    (3, "dallas_tx.csv", 0, H4 + 'Elm Co,"5 Elm Dallas, TX 76701",,(3),Food,,[],\r\n'),
    (4, "fresno_tx.csv", 0, H5 + 'Food,Fig,"6 Fig Fresno, TX 99999",,(4),Hours,tease,,,bad\n'),
    (5, "empty_tx.csv", 0, "\n"),
    (6, "tx_waco.csv", 0, H1 + "Food,Proto,x,,(5),,[],\n"),
    (7, "notes.txt", 0, "notes\n"),
    (8, "avenel_nj.csv", 0, H1 + 'Food,Gum,"7 Gum Avenel, NJ 07001",,(6),,[],\n' + 'Food,Cut,"8 Gum Avenel, NJ 07001",,"(7'),
]


def _ts(offset):
    return T0 + timedelta(days=offset)


def write_folder(spark, folder):
    """Write every sample table as ``<folder>/<name>.parquet``."""
    data = {
        "web_pages": [(pid, url, fu, _ts(d), st, html) for pid, url, fu, d, st, html in WEB_PAGES],
        "keyword_sheet": KEYWORDS,
        "state_codes": STATES,
        "industry_terms": INDUSTRIES,
        "zip_pages": [(pid, url, _ts(d), html) for pid, url, d, html in ZIP_PAGES],
        "listing_exports": [(eid, name, _ts(d), body) for eid, name, d, body in EXPORTS],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.parquet(tables.table_path(folder, name))
    return folder
