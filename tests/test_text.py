from pyspark.sql import functions as F

from zonal.functions.measures import fill_and_cast, rate_per, rate_per_1000, row_total
from zonal.functions.text import (apply_aliases, coerce_numeric, fold_category, fold_category_compact,
                                  is_footnote, normalize_name, parse_percent, strip_ordinal)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_name_keeps_accents_and_strips_unicode_space(spark):
    got = one_col(spark, ["Saïdell ", "\tla torreta\xa0", "straße", None, "  a  b "], normalize_name)
    assert got == ["SAÏDELL", "LA TORRETA", "STRASSE", None, "A  B"]
    twice = one_col(spark, got, normalize_name)
    assert twice == got


def test_strip_ordinal_removes_one_prefix(spark):
    got = one_col(spark, [" 9. Camí Reial", "\xa015.\tRocafort Nou", "Total ciutat", "3.4. X", None],
                  strip_ordinal)
    assert got == ["CAMÍ REIAL", "ROCAFORT NOU", "TOTAL CIUTAT", "4. X", None]


def test_aliases_replace_whole_values_only(spark):
    got = one_col(spark, ["VILES DEL NORD", "CAMÍ REIAL", "VILES DEL NORD 2", None], apply_aliases)
    assert got == ["VILARS DEL NORD", "CAMÍ REIAL", "VILES DEL NORD 2", None]


def test_footnotes_are_case_sensitive_and_null_is_kept(spark):
    got = one_col(spark, ["Nota: x", "a Fuente: b", "nota: c", None, "Total"], is_footnote)
    assert got == [True, True, False, False, False]


def test_coerce_numeric_rejects_non_decimal_text(spark):
    values = ["12", " 1.5 ", "-3e2", ".5", "+7", "1,5", "n/d", "nan", "inf", "1d", "", None, "Població"]
    got = one_col(spark, values, coerce_numeric)
    assert got == [12.0, 1.5, -300.0, 0.5, 7.0, None, None, None, None, None, None, None, None]


def test_parse_percent_does_not_divide(spark):
    got = one_col(spark, ["4.12%", "-1.3%", "nan", "1,5%", None], parse_percent)
    assert got == [4.12, -1.3, None, None, None]


def test_fold_category(spark):
    values = ["Público", " Privado ", "Priv. concertado", "Pùblico", "Łódź", "123", "ﬁn", None]
    assert one_col(spark, values, fold_category) == [
        "PUBLICO", "PRIVADO", "PRIV CONCERTADO", "PUBLICO", "ODZ", "", "FIN", None]
    assert one_col(spark, ["Alquiler / venta", "Alquiler con opción a compra", "Publica ", None],
                   fold_category_compact) == ["ALQUILERVENTA", "ALQUILERCONOPCIONACOMPRA", "PUBLICA", None]


def test_rates_and_totals(spark):
    df = spark.createDataFrame([(5, 20000), (3, 0), (None, 100), (2, None)], "n int, pop long")
    rows = df.select(rate_per(F.col("n"), F.col("pop")).alias("r"),
                     rate_per_1000(F.col("n"), F.col("pop")).alias("k")).collect()
    assert [r.r for r in rows] == [2.5, 0.0, 0.0, 0.0]
    assert [r.k for r in rows] == [0.25, None, None, None]
    t = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "a int, b int, c int")
    assert [r[0] for r in t.select(row_total(F.col("a"), F.col("b"), F.col("c"))).collect()] == [6, None]
    p = spark.createDataFrame([(131867.9,), (None,), (-2.7,)], "p double")
    assert [r[0] for r in p.select(fill_and_cast(F.col("p"))).collect()] == [131867, 0, -2]
