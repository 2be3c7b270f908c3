"""HTML reading: tree building, text, and each selector, on small pages made up for the tests."""

import page_reader as m

BASE = "https://www.dir.example/"


def ext(html, parts, base=BASE):
    return m.extract(html, base, parts)


def test_city_links_skip_state_headings_and_later_containers():
    html = (
        '<div class="cities-container"><ul><li class="state-heading">Texas</li>'
        '<li><a href="/tx/waco">Waco</a></li><li class="more"><a href="/all">All</a></li>'
        '<li class="x-state"><a href="/tx/skip">no</a></li><li><a href="/tx/waco">again</a></li></ul></div>'
        '<div class="cities-container"><ul><li><a href="/ca/later">Later</a></li></ul></div>'
    )
    got = ext(html, ["is_home", "city_links"])
    assert got["is_home"] is True
    assert got["city_links"] == [BASE + "tx/waco", BASE + "all", BASE + "tx/waco"]


def test_result_cards_only_direct_anchors_of_card_divs():
    html = (
        '<div class="list-container">'
        '<div class="card"><a href="/biz/a">A</a></div>'
        '<div class="card featured"><a href="https://other.example/biz/b">B</a></div>'
        '<div class="card"><div class="inner"><a href="/biz/promo">Sponsored</a></div></div>'
        '<div class="ad-card"><a href="/biz/ad">Ad</a></div>'
        "</div>"
    )
    assert ext(html, ["result_links"])["result_links"] == [BASE + "biz/a", "https://other.example/biz/b"]


def test_profile_fields_last_value_wins_and_link_is_href():
    html = (
        '<div class="business-details"><h1 class="business-name">Alder &amp; Sons</h1>'
        '<div class="address">1 Main St Town, TX 75001</div>'
        '<div class="address">2 Main St Town, TX 75002</div>'
        '<div class="address verified">3 Elm</div>'
        '<div>no class</div>'
        '<div class="external-links-container"><span>Visit</span> <a href="https://trk.example/c?q=1">Website</a></div>'
        '<a class="phone-trigger" href="tel:1">(201)&nbsp;555-0101</a></div>'
    )
    got = ext(html, ["is_profile", "fields", "link_text", "external_link"])
    fields = {e["key"]: e["value"] for e in got["fields"]}
    assert fields == {
        "business-name": "Alder & Sons",
        "address": "2 Main St Town, TX 75002",
        "address verified": "3 Elm",
        "external-links-container": "https://trk.example/c?q=1",
        "phone-trigger": "(201) 555-0101",
    }
    assert got["link_text"] == "Visit Website"
    assert got["external_link"] == "https://trk.example/c?q=1"


def test_profile_without_link_container_gives_null_link():
    got = ext('<div class="business-details"><div class="business-name">X</div></div>', ["fields", "external_link"])
    assert got["external_link"] is None
    assert got["fields"] == [{"key": "business-name", "value": "X"}]


def test_failed_profile_keeps_info_panel():
    html = '<main><div class="panel-container"><div class="panel-details">  Couriers\n </div></div></main>'
    got = ext(html, ["is_profile", "has_details", "has_panel", "additional_info"])
    assert got == {"is_profile": False, "has_details": False, "has_panel": True, "additional_info": "Couriers"}


def test_page_text_joins_nodes_and_skips_scripts_comments_and_attributes():
    html = (
        "<html><head><title>T</title><script>var a='x@y.example';</script></head>"
        "<body><p>Mail <b>a@x.example</b> now</p><!-- c@x.example --><style>p{}</style>"
        '<a href="mailto:hidden@x.example">write</a> <p>split a@<i>b.example</i></p></body></html>'
    )
    text = ext(html, ["text"])["text"]
    assert text == "Mail  a@x.example  now write   split a@ b.example"
    assert ext("<p>no body element</p>", ["text"])["text"] is None
    assert ext(None, ["text"])["text"] is None


def test_text_after_closing_body_still_belongs_to_body():
    assert ext("<body><p>one</p></body> two", ["text"])["text"] == "one  two"


def test_contact_link_is_first_matching_raw_href():
    html = (
        '<a href="https://contact-host.example/about">About</a>'
        '<a href="/ConTact">no</a><a href="/Contact-us">yes</a><a href="/contact">later</a>'
    )
    got = ext(html, ["contact_href"], base="https://www.biz.example/")
    assert got["contact_href"] == "https://contact-host.example/about"
    html2 = '<a href="/about">About</a><a href="/ConTact">no</a><a href="/Contact-us">yes</a><a href="/contact">x</a>'
    assert ext(html2, ["contact_href"], base="https://www.biz.example/")["contact_href"] == (
        "https://www.biz.example/Contact-us"
    )


def test_zip_rows_with_and_without_tbody():
    html = (
        '<table class="inner_table"><tr><td>head</td></tr><tr><td>Zip</td><td>City</td></tr>'
        "<tr><td>07001</td><td> Avenel&nbsp;</td><td>Middlesex County</td><td>Standard</td></tr>"
        "<tr><td>07002</td><td>Bayonne</td></table>"
        '<table class="inner_table"><tbody><tr><th>07003</th><td>Bloomfield</td><td>Essex</td></tr></tbody></table>'
        '<table class="other"><tr><td>99999</td></tr></table>'
    )
    rows = ext(html, ["table_rows"])["table_rows"]
    assert rows == [
        ["head", "", ""],
        ["Zip", "City", ""],
        ["07001", "Avenel", "Middlesex County"],
        ["07002", "Bayonne", ""],
        ["07003", "Bloomfield", "Essex"],
    ]


def test_implied_end_tags_keep_lists_and_paragraphs_apart():
    html = (
        '<div class="categories-wrapper"><ul><li><a href="/c/1">One<li><a href="/c/2">Two</ul></div>'
        "<p>para<div>block</div>"
    )
    got = ext(html, ["category_links"])
    assert [c["href"] for c in got["category_links"]] == [BASE + "c/1", BASE + "c/2"]
    assert [c["label"] for c in got["category_links"]] == ["One", "Two"]


def test_broken_markup_never_raises():
    for html in ["<", "<div", "</p></div></table>", "<table><td>x", "<a href='x'><a href='y'>", "&#xZZ;"]:
        got = ext(html, list(m.PARTS))
        assert set(got) == set(m.PARTS)


def test_anchors_resolve_against_base():
    got = ext('<a href=" /x ">x</a><a>none</a><a href="">self</a>', ["anchors"], base="https://h.example/d/p")
    assert got["anchors"] == ["https://h.example/x", "https://h.example/d/p"]


def test_profile_text_keeps_the_lines_a_browser_shows():
    def fields(inner):
        html = f'<div class="business-details"><div class="x">{inner}</div></div>'
        return m.extract(html, "https://www.dir.example/", ["fields"])["fields"][0]["value"]

    assert fields("<ul>\n <li>one</li>\n <li> two <b>bold</b></li></ul>") == "one\ntwo bold"
    assert fields("a<br>b<br><br>c<br>") == "a\nb\n\nc"
    assert fields("<div><div>a</div></div>tail<p>b<br></p>c") == "a\ntail\nb\nc"
    assert fields("<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>") == "ab\nc"
    assert fields("<span>a</span><script>x</script> <i>b</i>") == "a b"
    assert fields(" <br> <p> </p>") == ""
