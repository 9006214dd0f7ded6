"""Selectors learned from pages of known listings; all pages and listings here are made up for the tests."""

from immolake.functions.page_places import agreement, placed_texts
from immolake.operators import selectors

RAW = (
    "batch_file string, url string, title string, price string, city string, time string, user string, "
    "attributes array<struct<key: string, value: string>>, equipments array<string>"
)


def page(i, extra=""):
    return (
        f'<head><title>Flat {i}</title></head><body><script>"<p>x</p>"</script>{extra}<div class="a b"><div><h1>Flat {i}</h1><p>{i}00 DH</p></div>'
        f'<div><span>City {i}</span><time>{i} days</time></div></div><div class="c"><p>Seller {i}</p><p>Profile</p></div>'
        f'<ul class="d"><li><span>Area</span><span>{i}</span></li><li><span>Age</span><span>new</span></li><li><span>Odd</span></li></ul>'
        f'<div class="e"><h2>Offers</h2><p>Lift {i % 3}</p><p>Parking</p></div><div class="e"><h2>About</h2><p>Nice</p></div></body>'
    )


def known(i, **other):
    row = dict(title=f"Flat {i}", price=f"{i}00 DH", city=f"City {i}", time=f"{i} days", user=f"Seller {i}")
    lists = ([("Area", str(i)), ("Age", "new")], [f"Lift {i % 3}", "Parking"])
    return ("b", f"u{i}", *(row | other).values(), *lists)


def learned(spark, rows, pages):
    lessons = spark.createDataFrame(pages, "source string, batch_file string, url string, html string")
    return selectors.learn_selectors(lessons, selectors.known_values(spark.createDataFrame(rows, RAW), "avito"))


def test_places_name_class_path_position_and_heading():
    places = {t: names for t, _, names in placed_texts('<div class="x y"><div><h2>Top</h2><p>a</p></div></div><p>b</p>')}
    assert {".x > div > p", ".y > div > p", ".x > div[1] > p[2]", '.x > div > p under "Top"'} <= set(places["a"])
    assert places["b"] == [". > p", ". > p[2]"]
    assert placed_texts("") == placed_texts(None) == []


def test_agreement():
    assert agreement(["a", "b"], ["a"], single=True) == 1 and agreement(["b"], ["a"], single=True) == 0
    assert agreement(["a", "a"], ["a", "b"], single=False) == 0.5
    assert agreement(["a"], [], single=False) == -1


def test_new_pages_are_read_though_some_known_values_are_wrong(spark):
    rows = [known(i) for i in range(10)] + [known(3, price="1 DH"), known(10, title=None, city="elsewhere")]
    found = learned(spark, rows, [("avito", "b", f"u{i}", page(i)) for i in range(11)])
    pages = [(1, "avito", "u", page(77, extra='<p class="ad">New</p>')), (2, "avito", "v", None), (3, "other", "w", page(1))]
    read = {r["page_id"]: r.asDict(True) for r in selectors.read_pages(spark.createDataFrame(pages, "page_id long, source string, url string, html string"), found).collect()}
    pairs = [{"key": "Area", "value": "77"}, {"key": "Age", "value": "new"}]
    values = dict(title="Flat 77", price="7700 DH", city="City 77", time="77 days", user="Seller 77", attributes=pairs, equipments=["Lift 2", "Parking"])
    assert read[1] == dict(page_id=1, source="avito", url="u") | values
    nothing = dict.fromkeys(values) | dict(attributes=[], equipments=[])
    assert read[2] == dict(page_id=2, source="avito", url="v") | nothing
    assert read[3] == dict(page_id=3, source="other", url="w") | nothing


def test_fields_not_on_the_pages_are_reported(spark):
    rows = [known(i, user=f"Hidden {i}") for i in range(6)]
    found = {r["field"]: r["selector"] for r in learned(spark, rows, [("avito", "b", f"u{i}", page(i)) for i in range(6)]).collect()}
    assert found["user"] is None and found["equipments"] == '.e > p under "Offers"' and len(found) == 8
    assert learned(spark, rows, [("avito", "b", "unknown", page(1))]).collect() == []


def test_pages_are_read_without_batches_of_thousands(spark):
    rows = [known(i) for i in range(3)]
    found = learned(spark, rows, [("avito", "b", f"u{i}", page(i)) for i in range(3)])
    pages = spark.createDataFrame([(1, "avito", "u", page(7))], "page_id long, source string, url string, html string")
    for frame in (found, selectors.read_pages(pages, found)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan
