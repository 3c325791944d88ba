import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from funnelkit.functions import (
    cents_to_amount,
    clean_phone,
    entries_to_count_map,
    first_item_name,
    keyword_category,
    normalize_name,
    parse_decimal_comma,
    parse_wall_clock,
    split_phones,
    sum_map_keys,
    whole_days_between,
)
from funnelkit.functions.phones import contained_keys
from funnelkit.functions.text import categorize_lead


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_clean_phone(spark):
    assert one(spark, clean_phone("x"), "+55 (11) 90000-0001") == "11900000001"
    assert one(spark, clean_phone("x"), "(55) 90000-0001") == "900000001"
    assert one(spark, clean_phone("x"), None) == ""
    assert one(spark, clean_phone("x"), "5555") == "55"


def test_split_phones(spark):
    assert one(spark, split_phones("x"), "11 90000-0001 / 11 90000-0002") == ["11900000001", "11900000002"]


def test_contained_keys_count(spark):
    keys = one(spark, contained_keys(F.col("x")), "11900000001")
    assert len(keys) == 10 and "900000001" in keys and "11900000001" in keys
    assert one(spark, contained_keys(F.col("x")), "1234") == ["1234"]
    assert one(spark, contained_keys(F.col("x")), "") == []


def test_keyword_category(spark):
    assert one(spark, keyword_category("x"), "botox e preenchimento") == "Preenchimento"
    assert one(spark, keyword_category("x"), "lipoaspiracao") == "Indefinido"
    assert one(spark, keyword_category("x"), None) == "Indefinido"
    assert one(spark, keyword_category("x"), "GLÚTEO MAX") == "Gluteo Max"


def test_categorize_lead(spark):
    df = spark.createDataFrame(
        [
            ("preenchimentocorporal", None, None),
            (None, "quero preenchimentocorporal", None),
            (None, None, "CRM BÔNUS"),
            (None, None, "CRM Bônus"),
            (None, "Lead salvo pelo modal de WhatsApp da Isa", None),
        ],
        "c string, m string, s string",
    )
    got = [r[0] for r in df.select(categorize_lead(F.col("c"), F.col("m"), F.col("s"))).collect()]
    assert got == ["Preenchimento Corporal", "Preenchimento", "Cortesia CRM Bônus", "Indefinido", "Quer Falar no Whatsapp"]


def test_first_item_name(spark):
    assert one(spark, first_item_name("x"), "Botox (Q:1); Crio (Q:2)") == "Botox "


def test_parse_decimal_comma(spark):
    assert one(spark, parse_decimal_comma("x"), "1234,56") == Decimal("1234.56")
    assert one(spark, parse_decimal_comma("x"), "1.234,56") is None


def test_cents_to_amount(spark):
    assert one(spark, cents_to_amount("x"), "50000") == Decimal("500.00")
    assert one(spark, cents_to_amount("x"), "x") == Decimal("0.00")
    assert one(spark, cents_to_amount("x"), None) == Decimal("0.00")


def test_normalize_name(spark):
    assert one(spark, normalize_name("x"), "  éRICA   d'ávila-luz ") == "Erica D'Avila-Luz"
    assert one(spark, normalize_name("x"), None) == ""
    assert one(spark, normalize_name("x"), "_não disponível") == "_Nao Disponivel"


def test_parse_wall_clock(spark):
    assert one(spark, parse_wall_clock("x"), "2024-03-05T23:30:00-03:00") == dt.datetime(2024, 3, 5, 23, 30)
    assert one(spark, parse_wall_clock("x"), "05/03/2024 14:22") == dt.datetime(2024, 3, 5, 14, 22)
    assert one(spark, parse_wall_clock("x"), "NaT") is None
    assert one(spark, parse_wall_clock("x"), "") is None
    assert one(spark, parse_wall_clock("x"), "31/02/2024 10:00") is None


def test_whole_days_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 0)), (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 3, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()] == [-1, 1]


def test_entries_to_count_map(spark):
    df = spark.createDataFrame(
        [([("agd", "2"), ("jag", "x"), ("agd", "3"), ("des", "-1")],)],
        "e array<struct<code:string,label:string>>",
    )
    counts = entries_to_count_map(F.col("e"))
    row = df.select(counts.alias("m"), sum_map_keys(counts, ["agd", "jag"]).alias("s")).first()
    assert row["m"] == {"agd": 3, "jag": 0, "des": 0}
    assert row["s"] == 3


def test_contained_keys_equal_brute_force_containment(spark):
    import random

    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        a = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 14)))
        if a and rng.random() < 0.5:
            i = rng.randint(0, len(a) - 1)
            p = a[i:i + rng.randint(1, len(a) - i)]
        else:
            p = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
        pairs.append((p, a))
    df = spark.createDataFrame(pairs, "p string, a string")
    got = df.select("p", "a", F.array_contains(contained_keys(F.col("a")), F.col("p")).alias("m")).collect()
    for row in got:
        p, a = row["p"], row["a"]
        want = (len(p) >= 8 and p in a) or (1 <= len(p) <= 7 and p == a)
        assert bool(row["m"]) == want, (p, a)
