"""Extraction from hand-built pages (made up for the test) with odd markup."""

import datetime as dt

import pytest

from immolake import schemas
from immolake.functions.html import parse, parse_page
from immolake.operators import extract

HOST = "https://www.annonces-a.example"
BATCH = "2025-01-01T08-00-00+00-00.json"

HEAD = '<html><head><title>t</title><!-- <p>comment</p> --><script>var tpl = "</p><b>";</script></head><body>'


def card_a(href, spans):
    inner = "".join(f'<span class="sc-1s278lr-0 kx"><svg></svg>{s}</span>' for s in spans)
    return f'<a href="{href}"><div><img src="data:image/webp;base64,AAAA"></div><div><p>T<p>P</div><div>{inner}</div></a>'


RESULT_A = (
    HEAD
    + '<div class="sc-1nre5ec-1">'
    + card_a(f"{HOST}/fr/x/annonce_1.htm", ["3", "2", "120 m²"])
    + card_a(f"{HOST}/fr/x/annonce_2.htm", ["1", "80 m²"])
    + card_a(f"{HOST}/fr/x/annonce_3.htm", ["4", "2"])
    + card_a("https://immo.annonces-a.example/fr/x/annonce_4.htm", ["1"])
    + card_a("/fr/x/annonce_5.htm", ["1"])
    + card_a(f"{HOST}/fr/x/annonce_6.htm", [])
    + card_a(f"{HOST}/fr/x/annonce_7.htm", ["2", "1", "70 m²", "x"])
    + card_a(f"{HOST}/fr/x/annonce_8.htm", ["&nbsp;5&amp; ", "3"])
    + '</div><div class="sc-2y0ggl-0"><a href="?o=1" class="x">1</a><a href="?o=2" class="y activePage">2</a></div></body></html>'
)

DETAIL_A = (
    HEAD
    + '<div class="sc-1g3sn3w-8"><div><h1>Appartement &agrave; vendre </h1><p>830 000 DH<br>extra</div>'
    + "<div><span>Rabat</span><time>il y a 2 jours</time></div></div>"
    + '<div class="sc-1g3sn3w-2"><p>Agence X<p>Voir</div>'
    + '<div class="sc-1g3sn3w-3"><ul><li><span>Étage</span><span>2</span></li><li><span>Secteur</span><span>Agdal</span></li>'
    + "<li><span>Étage</span><span>5</span></li><li><span>a</span><span>b</span><span>c</span></li></ul></div>"
    + '<div class="sc-1g3sn3w-15"><div><div><span>Ascenseur</span></div><div><svg></svg></div></div>'
    + "<div><div><span>Cuisine &eacute;quip&eacute;e</span></div></div></div></body></html>"
)

RESULT_B = (
    HEAD
    + '<div class="mui-4oo2hv">'
    + '<a href="/fr-ma/achat/a-BK1"><div><div></div><div><p>Appartement</p><p><b>Prix : </b>1 000 000 DH</p><p>Hay Riad - Rabat</p></div></div></a>'
    + '<a href="/fr-ma/achat/a-BK2"><div><div>Neuf</div><div><p>Appartement</p><p><b>Prix : </b>1 DH</p><p>X - Y</p></div></div></a>'
    + '<a href="/fr-ma/achat/a-BK3"><div><div>Bientôt disponible</div><div><p>Villa</p><p><b>Prix : </b>2 DH</p><p>X</p></div></div></a>'
    + '<a href="/fr-ma/achat/a-BK4"><div><div>Exclusif</div><div><p>Studio</p><p><b>Prix : </b>3 DH</p><p>Sala Al Jadida</p></div></div></a>'
    + '<a href="/fr-ma/achat/a-BK5"><div><div></div><div><p>Duplex</p><p><b>Prix : </b>4 DH</p><p>Cité - Nord - Agadir</p></div></div></a>'
    + '</div><nav class="mui-0"><a href="?page=1">1</a><a href="?page=2" aria-disabled="true">›</a></nav></body></html>'
)

DETAIL_B = (
    HEAD
    + '<div class="mui-6k8xca"><div><img src="data:,"></div><div><h1>Appartement à vendre</h1></div>'
    + '<div><h2>Informations générales</h2><div class="mui-1ov46kg"><div><div><svg></svg></div><div>'
    + "<div><p>Nb. de chambres</p><p>3</p></div><div><p>Surface totale</p><p>90 m²</p></div><div><p>Nb. de chambres</p><p>4</p></div>"
    + "</div></div></div></div>"
    + "<div><h2>Caractéristiques du bien</h2><p>Balcon</p><p>Agent de s&eacute;curit&eacute;</p></div>"
    + "<div><h2>Description</h2><p>texte</p></div></div></body></html>"
)


def test_tree_closes_paragraphs_and_keeps_script_text():
    root = parse('<div><p>a<p>b<div>c</div></div><script>x = "</p>";</script>')
    div = next(root.find_all("div"))
    assert [p.texts() for p in div.find_all("p")] == [["a"], ["b"]]
    assert next(root.find_all("script")).texts() == ['x = "</p>";']


def test_parse_page_detail_a():
    out = parse_page("avito", "detail", DETAIL_A)
    assert out["title"] == "Appartement à vendre "
    assert out["price"] == "830 000 DH"
    assert (out["city"], out["time"], out["seller"]) == ("Rabat", "il y a 2 jours", "Agence X")
    assert [(p["key"], p["value"]) for p in out["pairs"]] == [("Étage", "2"), ("Secteur", "Agdal"), ("Étage", "5")]
    assert out["equipments"] == ["Ascenseur", "Cuisine équipée"]
    assert len(out["errors"]) == 1


def pages_frame(spark, pages):
    """Stored pages made up for the test."""
    rows = [
        (i + 1, src, kind, url, BATCH, dt.datetime(2025, 1, 1, 8, 0, i), html)
        for i, (src, kind, url, html) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, schemas.PAGES)


@pytest.fixture()
def parsed(spark):
    pages = [
        ("avito", "result", f"{HOST}/fr/maroc?o=1", RESULT_A),
        ("avito", "detail", f"{HOST}/fr/x/annonce_1.htm", DETAIL_A.replace("830 000", "700 000")),
        ("avito", "detail", f"{HOST}/fr/x/annonce_1.htm", DETAIL_A),
        ("yakeey", "result", "https://immo-b.example/fr-ma/achat?page=1", RESULT_B),
        ("yakeey", "detail", "https://immo-b.example/fr-ma/achat/a-BK1", DETAIL_B),
        ("avito", "result", f"{HOST}/fr/maroc?o=9", HEAD + "<p>no cards"),
    ]
    return extract.parse_pages(pages_frame(spark, pages)).cache()


def test_cards_a(parsed):
    rows = {r["position"]: r for r in extract.cards_a(parsed).collect()}
    assert sorted(rows) == [1, 2, 3, 6, 7, 8]
    assert (rows[1]["n_bedrooms"], rows[1]["n_bathrooms"], rows[1]["total_area"]) == ("3", "2", "120 m²")
    assert (rows[2]["n_bathrooms"], rows[2]["total_area"]) == (None, "80 m²")
    assert (rows[3]["n_bathrooms"], rows[3]["total_area"]) == ("2", None)
    assert (rows[6]["n_bedrooms"], rows[6]["n_bathrooms"]) == ("", None)
    assert (rows[7]["n_bedrooms"], rows[7]["n_bathrooms"], rows[7]["total_area"]) == ("2", None, None)
    assert rows[8]["n_bedrooms"] == "5&"


def test_cards_b(parsed):
    rows = {r["position"]: r for r in extract.cards_b(parsed).collect()}
    assert sorted(rows) == [1, 4, 5]
    assert (rows[1]["type"], rows[1]["price"], rows[1]["neighborhood"], rows[1]["city"]) == (
        "Appartement", "1 000 000 DH", "Hay Riad", "Rabat"
    )
    assert rows[1]["url"] == "https://immo-b.example/fr-ma/achat/a-BK1"
    assert (rows[4]["neighborhood"], rows[4]["city"]) == ("", "Sala Al Jadida")
    assert (rows[5]["neighborhood"], rows[5]["city"]) == ("Cité - Nord", "Agadir")


def test_next_page_links(parsed):
    got = {r["url"]: (r["next_url"], r["error"]) for r in extract.next_page_links(parsed).collect()}
    assert got[f"{HOST}/fr/maroc?o=1"] == (None, None)
    assert got["https://immo-b.example/fr-ma/achat?page=1"] == (None, None)
    assert got[f"{HOST}/fr/maroc?o=9"] == (None, "no pager")


def test_attributes_and_errors(parsed):
    attrs = {(r["page_id"], r["key"]): r["value"] for r in extract.detail_attributes(parsed).collect()}
    assert attrs[(3, "Étage")] == "5" and attrs[(3, "Secteur")] == "Agdal"
    assert attrs[(5, "Nb. de chambres")] == "4" and attrs[(5, "Surface totale")] == "90 m²"
    errors = {r["page_id"]: r["error"] for r in extract.page_errors(parsed).collect()}
    assert set(errors) == {2, 3, 6}
    equipment = {r["page_id"]: r["equipments"] for r in extract.detail_equipment(parsed).collect()}
    assert equipment[5] == ["Balcon", "Agent de sécurité"]


def test_listings_join_latest_detail(parsed):
    a = extract.listings_a(parsed).collect()
    assert [r["url"] for r in a] == [f"{HOST}/fr/x/annonce_1.htm"]
    assert a[0]["price"] == "830 000 DH" and a[0]["user"] == "Agence X"
    assert [(p["key"], p["value"]) for p in a[0]["attributes"]] == [("Secteur", "Agdal"), ("Étage", "5")]
    b = extract.listings_b(parsed).collect()
    assert len(b) == 1 and b[0]["reference"] == "BK1" and b[0]["title"] == "Appartement à vendre"
    assert b[0]["fetched_at"] == dt.datetime(2025, 1, 1, 8, 0, 4)


def test_deeply_nested_markup_is_extracted():
    # Made up for the test: thousands of unclosed bold tags nest the tree deeply.
    deep = "<b>" * 5000
    html = DETAIL_A.replace("<h1>Appartement", deep + "<h1>Appartement")
    out = parse_page("avito", "detail", html)
    assert out["title"] == "Appartement à vendre "
    assert not any(e.startswith("parse failure") for e in out["errors"])


def test_traversal_order():
    root = parse("<div><p>a<b>b</b>c</p><p>d</p></div><span>e</span>")
    assert root.texts() == ["a", "b", "c", "d", "e"]
    assert [n.tag for n in root.descendants()] == ["div", "p", "b", "p", "span"]


def test_stray_end_tags_stay_fast():
    import time

    # Made up for the test: a long run of end tags that match nothing.
    html = "<div class='sc-1g3sn3w-8'><div><h1>T</h1></div></div>" + "<b>" * 20000 + "</span>" * 20000
    start = time.perf_counter()
    out = parse_page("avito", "detail", html)
    assert out["title"] == "T"
    assert time.perf_counter() - start < 5
