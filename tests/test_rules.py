"""Value tables for the parsing and classification rules, with odd inputs."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolake import schemas
from immolake.functions import listings as L
from immolake.functions.text import attribute, last_per_key, to_int
from immolake.operators import conform
from immolake.profiles import SOURCE_A, SOURCE_B

NBSP = " "
NNBSP = " "


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, values, expr):
    df = one_col(spark, values)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3", 3), ("+5", 5), ("-2", -2), (" 12 ", 12), (f"{NBSP}7{NNBSP}", 7), ("12.7", 12), ("12.", 12),
        (".5", None), ("1 000", None), ("abc", None), ("", None), (None, None), ("99999999999", None),
        ("2147483647", 2147483647), ("2147483648", None), ("٣", None),
    ],
)
def test_to_int(spark, text, expected):
    assert evaluate(spark, [text], to_int) == [expected]


def test_bathrooms_and_bedrooms_a(spark):
    assert evaluate(spark, ["7", "7+", None, "x"], L.bathrooms_a) == [7, 7, None, None]
    assert evaluate(spark, ["3", "2", None, ""], L.bedrooms_a) == [3, 2, None, None]


def test_total_area_a(spark):
    assert evaluate(spark, ["100 m²", "m²", None, "80"], L.total_area_a) == [100, None, None, 80]


def test_price_a(spark):
    values = ["830 000 DH", f"1{NNBSP}250{NNBSP}000 DH", f"527{NBSP}000 DH", "Prix non spécifié", None, "900000DH", "DH 5"]
    assert evaluate(spark, values, L.price_a) == [830000, 1250000, 527000, None, None, 900000, None]


def test_price_b(spark):
    values = ["200 000 DH", "150000 DH", f"1{NNBSP}000{NBSP}000DH", "Prix sur demande", None]
    assert evaluate(spark, values, L.price_b) == [200000, 150000, 1000000, None, None]


def pairs_frame(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "a " + schemas.ATTRIBUTE_PAIRS.simpleString())


def test_attribute_last_wins_and_missing(spark):
    rows = [
        [{"key": "Étage", "value": "1"}, {"key": "Étage", "value": "3"}],
        [{"key": "étage", "value": "2"}],
        [],
        None,
    ]
    df = pairs_frame(spark, rows)
    got = [r[0] for r in df.select(attribute("a", "Étage")).collect()]
    assert got == ["3", None, None, None]


def test_floor_rules(spark):
    rows = [
        [{"key": "Étage", "value": v}] for v in ["1", "Rez de chaussée", "+7", "x"]
    ] + [None]
    df = pairs_frame(spark, rows)
    assert [r[0] for r in df.select(L.floor_a("a")).collect()] == [1, 0, 7, None, None]
    rows_b = [[{"key": "Étage du bien", "value": v}] for v in ["Rez-de-chaussée", "Rez de chaussée", "4"]]
    df_b = pairs_frame(spark, rows_b)
    assert [r[0] for r in df_b.select(L.floor_b("a")).collect()] == [0, None, 4]


def test_fees(spark):
    df = pairs_frame(spark, [[{"key": "Frais de syndic / mois", "value": "200"}], [{"key": "x", "value": "1"}]])
    assert [r[0] for r in df.select(L.monthly_fee_a("a")).collect()] == [200.0, None]
    df_b = pairs_frame(spark, [[{"key": "Frais de syndic (DH/an)", "value": "1 200 DH"}], [{"key": "Frais de syndic (DH/an)", "value": "1000"}]])
    got = [r[0] for r in df_b.select(L.monthly_fee_b("a")).collect()]
    assert got[0] == 100.0 and abs(got[1] - 1000 / 12) < 1e-12


def test_type_a(spark):
    df = spark.createDataFrame(
        [("Studio", []), ("Appartement", ["Duplex"]), ("Appartement", []), (None, None), ("STUDIO meublé", ["duplex"])],
        "title string, equipments array<string>",
    )
    assert [r[0] for r in df.select(L.type_a()).collect()] == ["studio", "duplex/triplex", "apartment", "apartment", "studio"]


def test_type_b(spark):
    got = evaluate(spark, ["Triplex", "Appartement", "Studio", "Duplex", "Appartement Duplex", "Villa", None, ""], L.type_b)
    assert got == ["duplex/triplex", "apartment", "studio", "duplex/triplex", "apartment duplex/triplex", "Villa", None, ""]


def test_flags(spark):
    df = spark.createDataFrame(
        [(["Sécurité", "unknown"],), (None,), (["Chauffage électrique", "Place de parking en sous-sol"],), (["ascenseur"],)],
        "equipments array<string>",
    )
    a = df.select(*L.amenity_flags(SOURCE_A)).collect()
    assert a[0]["bool_security"] == 1 and sum(a[0]) == 1
    assert list(a[1]) == [0] * 10
    assert list(a[3]) == [0] * 10
    b = df.select(*L.amenity_flags(SOURCE_B)).collect()
    assert list(b[1]) == [None] * 10
    assert b[2]["bool_heating"] == 1 and b[2]["bool_parking"] == 1 and sum(b[2]) == 2


def test_flags_of_lists_with_null_labels(spark):
    df = spark.createDataFrame([([None, "Ascenseur"],), ([None],), ([],)], "equipments array<string>")
    for profile in (SOURCE_A, SOURCE_B):
        rows = df.select(*L.amenity_flags(profile)).collect()
        assert [r["bool_elevator"] for r in rows] == [1, 0, 0] and [sum(r) for r in rows] == [1, 0, 0]


@pytest.mark.parametrize("clean, schema", [(conform.clean_source_a, schemas.RAW_A), (conform.clean_source_b, schemas.RAW_B)])
def test_cleaning_compiles_to_methods_within_the_jit_limit(spark, tmp, clean, schema):
    spark.createDataFrame([], schema).write.parquet(f"{tmp}/raw")
    plan = clean(spark.read.schema(schema).parquet(f"{tmp}/raw"))._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    # Longer methods are never compiled by the JVM and run interpreted.
    assert all(stages.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(stages.size()))


def test_relative_time(spark):
    anchor = dt.datetime(2024, 11, 30, 14, 44, 37)
    texts = ["il y a 10 mois", "il y a 5 ans", "il y a 6 minutes", "il y a 1 heure et plus", "hier", "Il y a 3 jours", "", None,
             "il y a quelques minutes", "il y a 2 jours"]
    df = spark.createDataFrame([(t, anchor) for t in texts], "time string, fetched_at timestamp_ntz")
    got = [r[0] for r in df.select(L.relative_time()).collect()]
    minute = dt.datetime(2024, 11, 30, 14, 44)
    assert got[0] == minute - dt.timedelta(days=310)
    assert got[1] == minute - dt.timedelta(days=1825)
    assert got[2] == dt.datetime(2024, 11, 30, 14, 38)
    assert got[3] == dt.datetime(2024, 11, 30, 13, 44)
    assert got[4:9] == [None] * 5
    assert got[9] == minute - dt.timedelta(days=2)


def test_batch_year_month(spark):
    df = spark.createDataFrame([("2024-11-14T08-00-00+00-00.json",), ("bad",)], "batch_file string")
    y, m = L.batch_year_month()
    assert [tuple(r) for r in df.select(y, m).collect()] == [(2024, 11), (None, None)]


def test_last_per_key_keeps_order_of_last(spark):
    rows = [[{"key": "a", "value": "1"}, {"key": "b", "value": "2"}, {"key": "a", "value": "3"}], [], None]
    df = pairs_frame(spark, rows)
    got = [r[0] for r in df.select(last_per_key("a")).collect()]
    assert [(p["key"], p["value"]) for p in got[0]] == [("b", "2"), ("a", "3")]
    assert got[1] == [] and got[2] is None


def _to_int_brute_force(text):
    """The lenient integer rule written out in plain Python."""
    if text is None:
        return None
    t = text.strip(" \u00a0\u202f")
    sign = ""
    if t[:1] in "+-" and t[:1] != "":
        sign, t = t[0], t[1:]
    whole, dot, frac = t.partition(".")
    if not whole or not all(c in "0123456789" for c in whole) or not all(c in "0123456789" for c in frac):
        return None
    value = int(sign + whole)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. \n\r\u00a0\u202fx\u00e9", max_size=12), min_size=1, max_size=40))
def test_to_int_matches_brute_force(spark, texts):
    got = evaluate(spark, texts, to_int)
    assert got == [_to_int_brute_force(t) for t in texts]


_UNIT_DAYS = {"minute": 1 / 1440, "minutes": 1 / 1440, "heure": 1 / 24, "heures": 1 / 24, "jour": 1, "jours": 1,
              "mois": 31, "an": 365, "ans": 365}


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=1500),
            st.sampled_from(sorted(_UNIT_DAYS)),
            st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 12, 31)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_relative_time_matches_datetime_arithmetic(spark, cases):
    rows = [(f"il y a {n} {unit}", anchor) for n, unit, anchor in cases]
    df = spark.createDataFrame(rows, "time string, fetched_at timestamp_ntz")
    got = [r[0] for r in df.select(L.relative_time()).collect()]
    expected = []
    for n, unit, anchor in cases:
        if unit.startswith("minute"):
            age = dt.timedelta(minutes=n)
        elif unit.startswith("heure"):
            age = dt.timedelta(hours=n)
        else:
            age = dt.timedelta(days=n * _UNIT_DAYS[unit])
        expected.append((anchor - age).replace(second=0, microsecond=0))
    assert got == expected


def test_relative_time_before_year_one_is_null(spark):
    df = spark.createDataFrame([("il y a 3000 ans", dt.datetime(2025, 1, 1))], "time string, fetched_at timestamp_ntz")
    assert df.select(L.relative_time()).first()[0] is None
