"""Report helpers on small rows built here: classes, positions, means, comparison."""

from pyspark.sql import functions as F

from zonal.operators.indicators import breakdown
from zonal.operators.reports import color_classes, compare, mean_by_name, rank_by, with_position


def test_color_classes_edges_nulls_and_constants(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 6.0), ("d", 5.0), ("e", None), ("f", 3.0)],
                               "k string, v double")
    got = {r.k: r.color_class for r in color_classes(df, F.col("v"), 6).collect()}
    # width 1: a value on a break takes the upper class; the maximum is class 6
    assert got == {"a": 1, "b": 2, "c": 6, "d": 6, "e": None, "f": 4}
    const = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("c", None)], "k string, v double")
    assert {r.k: r.color_class for r in color_classes(const, F.col("v"), 6).collect()} == {
        "a": 1, "b": 1, "c": None}
    layered = spark.createDataFrame([("x", 0.0), ("x", 10.0), ("y", 5.0)], "g string, v double")
    rows = sorted((r.g, r.v, r.color_class) for r in color_classes(layered, F.col("v"), 6, by="g").collect())
    assert rows == [("x", 0.0, 1), ("x", 10.0, 6), ("y", 5.0, 1)]


def test_positions_follow_the_total_order_across_partitions(spark):
    rows = [(f"n{i % 7}", float(i % 5) if i % 11 else None, str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "nombre string, value double, code string").repartition(9)
    out = with_position(df, F.desc_nulls_last("value"), F.asc_nulls_last("nombre"),
                        F.asc_nulls_last("code")).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0], r[2]))
    assert [(r.nombre, r.value, r.code) for r in out] == want
    assert [r.position for r in out] == list(range(1, 201))


def test_mean_ranking_and_comparison(spark):
    df = spark.createDataFrame([("B", 2.0), ("B", None), ("A", 2.0), (None, 9.0), ("C", None), ("a", 1.0)],
                               "nombre string, v double")
    means = {r.nombre: r.value for r in mean_by_name(df, "v").collect()}
    assert means == {"B": 2.0, "A": 2.0, "C": None, "a": 1.0}
    ranked = [(r.nombre, r.position) for r in rank_by(mean_by_name(df, "v")).collect()]
    assert ranked == [("A", 1), ("B", 2), ("a", 3), ("C", 4)]
    left = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "nombre string, x double")
    right = spark.createDataFrame([("B", 3.0), ("C", 4.0)], "nombre string, y double")
    got = sorted((r.nombre, r.x, r.y) for r in compare([left, right]).collect())
    assert got == [("A", 1.0, None), ("B", 2.0, 3.0), ("C", None, 4.0)]


def test_breakdown_columns_zero_fill_and_expected(spark):
    fine = spark.createDataFrame([("1", "PUBLICA", 3), ("1", "OTRA", 1), ("2", "PRIVADA", 2),
                                  ("2", None, 5), ("3", "", 1)], "z string, cat string, n long")
    wide = breakdown(fine, "z", "cat", {"PUBLICA": "num_publicas", "PRIVADA": "num_privadas",
                                        "MIXTA": "num_mixtas"}, ["num_publicas", "num_privadas", "num_mixtas"])
    assert wide.columns == ["z", "num_publicas", "num_privadas", "num_mixtas", "OTRA"]
    got = {r.z: tuple(r)[1:] for r in wide.collect()}
    assert got == {"1": (3, 0, 0, 1), "2": (0, 2, 0, 0)}
