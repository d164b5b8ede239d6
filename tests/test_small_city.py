"""Every expected value of the zone jobs on a city of four square zones, made up for these tests."""

import json
import struct

import pytest

from zonal.plans import analysis, assignments, gold

A, B, NORTH, OUTSIDE, BORDER = (-2.5, 38.5), (-0.8588313, 38.9583137), (-2.5, 39.5), (5.0, 5.0), (-2.0, 38.5)
B_PROJECTED = 685525.4, 4314330.8


def square(x0, y0, x1, y1):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", *p) for p in ring)


def at(*points):
    if len(points) == 1:
        return json.dumps({"type": "Point", "coordinates": points[0]})
    return json.dumps({"type": "MultiPoint", "coordinates": points})


TABLES = {
    "district_pieces": ("piece_id long, coddistrit string, nombre string, geometry binary, etiqueta string, superficie_ha double", [
        (1, "1", "La Serreta", square(-3, 38, -2, 39), None, 1.0),
        (2, "2", "Saidell", square(-2, 38, -0.5, 39), None, 1.0),
        (3, "17", "Vilars del Nord", square(-3, 39, -2, 40), None, 1.0),
        (4, "9", "Sense Gent", square(-2, 39, -1, 40), None, 1.0)]),
    # Two labels become the name of zone 17; the one higher in the sheet counts where one is needed.
    "padron_cells": ("workbook string, sheet string, sheet_pos int, row_num int, c1 string, c2 string, c3 string, c4 string, "
                     "c5 string, c6 string, c7 string, c8 string", [
        ("padro_districtes_2024.xlsx", "6", 7, row, label, "1", people, "1", "1", "0%", None, None)
        for row, label, people in [(3, "Districte", "Població"), (4, " 1. La Serreta", "10000"), (5, " 2. Saïdell", "20000"),
                                   (6, " 17. Viles del Nord", "5000"), (7, " 17. Vilars del Nord", "7000"),
                                   (8, "Nota: provisional", None), (9, " 5. Ningú", "400")]]),
    "health_centres": ("objectid long, geometry string, nombre string, camas long, coddistrit string, x double, y double", [
        (1, at(A), "H1", 10, "1", None, None), (2, at(A), "H2", None, "2", None, None), (3, at(NORTH), "H3", 5, None, None, None),
        (4, at(OUTSIDE), "H4", 0, "1", None, None), (5, None, "H5", 0, None, None, None), (6, at(A, OUTSIDE), "H6", 0, None, None, None)]),
    "schools": ("objectid long, geometry string, regimen string", [
        (1, at(A), "PÚBLICO"), (2, at(A), "Publico"), (3, at(A), "Concertado"), (4, at(B), None), (5, at(B), "PRIVADO"),
        (6, at(OUTSIDE), "PRIVADO")]),
    "housing_units": ("id long, geometry string, tipopromo string, uso string, num_viv int, fecha_calif timestamp", [
        (1, at(A), "Pública", "Alquiler", 9, None), (2, at(A), "Privada", "Venta", 9, None),
        (3, at(A), None, "Alquiler con opción a compra", 9, None),
        (4, at(NORTH), "PUBLICA", None, 9, None), (4, at(NORTH), "PUBLICA", None, 9, None)]),
    "youth_centres": ("objectid long, geometry string, x double, y double", [
        (1, at(A), 0.0, 0.0), (2, at(A), None, None), (3, at(B), *B_PROJECTED), (4, at(BORDER), None, None)]),
    "elderly_centres": ("objectid long, geometry string, `Nom Centre` string", [(1, at(B), "E1")]),
    "civic_centres": ("objectid long, geometry string, nombre string", [(1, "", "C1")]),
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def same(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=repr)


def test_population_is_matched_by_cleaned_name(spark, town):
    same(gold.zones_with_population(spark, town), [
        ("1", "LA SERRETA", 10000.0), ("2", "SAIDELL", 20000.0), ("17", "VILARS DEL NORD", 5000.0),
        ("17", "VILARS DEL NORD", 7000.0), ("9", "SENSE GENT", None)], "coddistrit", "nombre_match", "Poblacion_2024")
    same(analysis.name_match_audit(spark, town), [
        ("1", " 1. La Serreta", True), ("2", " 2. Saïdell", True), ("17", " 17. Viles del Nord", True),
        ("17", " 17. Vilars del Nord", True), ("9", None, False), (None, " 5. Ningú", False)],
        "coddistrit", "census_label", "matched")


def test_gold_social_centres(spark, town):
    same(gold.gold_social_centres(spark, town).drop("nombre", "geometry"), [
        ("1", 10000, 2, 0, 0, 2, 2.0), ("2", 20000, 1, 1, 0, 2, 1.0), ("17", 5000, None, None, None, None, 0.0),
        ("17", 7000, None, None, None, None, 0.0), ("9", 0, None, None, None, None, 0.0)])


def test_gold_housing(spark, town):
    same(gold.gold_housing(spark, town), [
        ("1", 10000, 3, 1, 1, 1, 1, 1, 3.0), ("2", 20000, 0, None, None, None, None, None, 0.0),
        ("17", 5000, 2, 2, 0, 0, 0, 0, 4.0), ("17", 7000, 2, 2, 0, 0, 0, 0, 2 / 0.7),
        ("9", 0, 0, None, None, None, None, None, 0.0)],
        "coddistrit", "Poblacion_2024", "num_viviendas", "num_publicas", "num_privadas", "num_alquiler", "num_venta",
        "ALQUILERCONOPCIONACOMPRA", "viviendas_por_10k")


def test_gold_schools_and_means(spark, town):
    schools = gold.gold_schools(spark, town).filter("coddistrit in ('1', '2')")
    same(schools, [("1", 2, 0, 1, 3.0), ("2", 0, 1, 0, 1.0)],
         "coddistrit", "num_publicos", "num_privados", "num_concertados", "colegios_por_10k")
    means = {r.nombre: r for r in analysis.multi_mean(spark, town).collect()}
    assert tuple(means["La Serreta"])[1:] == (2.0, 10000.0) and means["Vilars del Nord"].mean_population == 6000.0
    first = analysis.zone_ranking_per_1000(spark, town).filter("position = 1").first()
    assert (first.nombre, first.value) == ("La Serreta", pytest.approx(0.2))


def test_counts_by_layer_and_category(spark, town):
    same(assignments.attach_counts(spark, town), [("1", 2), ("2", 1), ("17", None), ("9", None)])
    same(assignments.combine_layer_counts(spark, town), [("1", 2, 0, 0), ("2", 1, 1, 0)])
    same(assignments.count_by_category(spark, town), [("1", "PUBLICO", 2), ("1", "CONCERTADO", 1), ("2", "PRIVADO", 1)])
    same(assignments.ensure_columns(spark, town), [("1", 2, 0, 1), ("2", 0, 1, 0)])


def test_assignments_and_gaps(spark, town):
    same(assignments.facilities_in_zones(spark, town), [(3, "H3", "17")])
    same(assignments.unassigned_facilities(spark, town), [
        ("health_centres", 4, "outside"), ("health_centres", 5, "no_geometry"), ("health_centres", 6, "outside"),
        ("schools", 6, "outside"), ("youth_centres", 4, "outside"), ("civic_centres", 1, "no_geometry")])
    kept = assignments.drop_null_keys(spark, town)
    same(kept.groupBy("layer").count(), [("health_centres", 3), ("schools", 5), ("housing_units", 5), ("youth_centres", 3),
                                         ("elderly_centres", 1)])
    same(assignments.declared_vs_spatial_district(spark, town), [
        ("1", "1", 1, True), ("2", "1", 1, False), (None, "17", 1, False), ("1", None, 1, False), (None, None, 2, False)])


def test_projected_positions(spark, town):
    same(assignments.align_crs(spark, town), [(1, None), (2, None), (3, "2"), (4, None)])
    same(assignments.xy_geometry_disagreement(spark, town), [(1,)], "objectid")


def test_run_checks(spark, town):
    same(analysis.global_totals(spark, town), [(6, 15, 4, 3, 35000)])
    same(analysis.conditional_counts(spark, town), [(3, 1, 1, 3, 2)])
    audit = {r.layer: tuple(r)[1:] for r in analysis.coverage_audit(spark, town).collect()}
    assert audit["health_centres"] == (6, 3, 4, 3, 2, 3, 35000) and audit["civic_centres"] == (1, 0, 4, 3, 0, 0, 35000)


def test_map_outputs(spark, town):
    features = {f["properties"]["coddistrit_str"]: f for f in
                (json.loads(r.feature) for r in analysis.geojson_export(spark, town).collect())}
    assert {z: f["properties"]["num_hospitales"] for z, f in features.items()} == {"1": 2, "2": 0, "17": 1, "9": 0}
    assert all(f["type"] == "Feature" and f["geometry"]["type"] in ("Polygon", "MultiPolygon") for f in features.values())
    shown = analysis.map_layer(spark, town).filter("layer = 'health'")
    same(shown, [("1", 2.0, 6), ("2", 0.0, 1), ("17", 2.0, 6), ("9", 0.0, 1)], "coddistrit_str", "value", "color_class")
