"""Jobs over the delivered tables: reference SQL, brute-force containment,
the silver-to-gold chain, and the irregular copy of the tables."""

import math
import os
import struct
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from zonal.plans import analysis, assignments, cleaning, gold, refresh

REFERENCE_SQL = {
    cleaning.normalize_zone_names: cleaning.ZONE_NAMES_NORMALISED_SQL,
    cleaning.strip_census_ordinals: cleaning.CENSUS_NAMES_WITHOUT_ORDINAL_SQL,
    cleaning.census_aliases: cleaning.CENSUS_NAMES_ALIASED_SQL,
    cleaning.coerce_census_numbers: cleaning.CENSUS_C3_NUMBERS_SQL,
    cleaning.parse_census_percent: cleaning.CENSUS_C6_PERCENT_SQL,
    cleaning.drop_footnotes: cleaning.NON_FOOTNOTE_CENSUS_ROWS_SQL,
    cleaning.filter_by_code: cleaning.PIECES_OF_ZONE_17_SQL,
    analysis.distinct_rows: analysis.DISTINCT_HOUSING_ROWS_SQL,
    analysis.distinct_values: analysis.DISTINCT_SCHOOL_REGIMES_SQL,
    analysis.table_preview: analysis.FIRST_TEN_HOUSING_ROWS_SQL,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if getattr(v, "tzinfo", None) is not None:
        import datetime
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("job", list(REFERENCE_SQL), ids=lambda f: f.__name__)
def test_jobs_match_reference_sql(spark, tables, job):
    con = duckdb.connect()
    for t in ("padron_cells", "district_pieces", "housing_units", "schools"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    assert _rows(job(spark, tables).collect()) == _rows(con.execute(REFERENCE_SQL[job]).fetchall())


# ------------------------------------------------------- brute-force counts

def _rings(wkb):
    _, _, n = struct.unpack_from("<BII", wkb, 0)
    off, out = 9, []
    for _ in range(n):
        (k,) = struct.unpack_from("<I", wkb, off)
        off += 4
        vals = struct.unpack_from("<%dd" % (2 * k), wkb, off)
        off += 16 * k
        out.append(list(zip(vals[::2], vals[1::2])))
    return out


def _status(p, ring):
    x, y = Fraction(p[0]), Fraction(p[1])
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if max(ax, bx) < p[0] and not (min(ay, by) <= p[1] <= max(ay, by)):
            continue
        fa, fb, ga, gb = Fraction(ax), Fraction(bx), Fraction(ay), Fraction(by)
        cross = (fb - fa) * (y - ga) - (gb - ga) * (x - fa)
        if cross == 0 and min(ax, bx) <= p[0] <= max(ax, bx) and min(ay, by) <= p[1] <= max(ay, by):
            return 1
        if (ay > p[1]) != (by > p[1]) and (cross > 0) == (by > ay):
            inside = not inside
    return 2 if inside else 0


def _piece(p, rings):
    s = _status(p, rings[0])
    if s != 2:
        return s
    for h in rings[1:]:
        t = _status(p, h)
        if t:
            return 1 if t == 1 else 0
    return 2


def brute_force_counts(tables, layer):
    pieces = {}
    for r in pq.read_table(f"{tables}/district_pieces.parquet").to_pylist():
        if r["coddistrit"] is not None and r["geometry"] is not None:
            pieces.setdefault(r["coddistrit"], {})[bytes(r["geometry"])] = _rings(bytes(r["geometry"]))
    boxes = {z: (min(x for ps in v.values() for x, _ in ps[0]), max(x for ps in v.values() for x, _ in ps[0]),
                 min(y for ps in v.values() for _, y in ps[0]), max(y for ps in v.values() for _, y in ps[0]))
             for z, v in pieces.items()}
    import json

    def zone_status(p, z):
        b = boxes[z]
        if not (b[0] <= p[0] <= b[1] and b[2] <= p[1] <= b[3]):
            return 0
        st = [_piece(p, r) for r in pieces[z].values()]
        if 2 in st:
            return 2
        if 1 not in st:
            return 0
        for k in range(16):
            a = 2 * math.pi * k / 16 + 0.1234
            q = (p[0] + 1e-9 * math.cos(a), p[1] + 1e-9 * math.sin(a))
            if not any(_piece(q, r) == 2 for r in pieces[z].values()):
                return 1
        return 2

    counts = {}
    for r in pq.read_table(f"{tables}/{layer}.parquet", columns=["geometry"]).to_pylist():
        try:
            g = json.loads(r["geometry"]) if r["geometry"] else None
        except ValueError:
            g = None
        if not g or g.get("type") not in ("Point", "MultiPoint") or not g.get("coordinates"):
            continue
        pts = [g["coordinates"]] if g["type"] == "Point" else g["coordinates"]
        for z in pieces:
            st = [zone_status(p, z) for p in pts]
            if all(s >= 1 for s in st) and any(s == 2 for s in st):
                counts[z] = counts.get(z, 0) + 1
    return counts


def test_gold_health_counts_match_brute_force(spark, tables):
    got = {r.coddistrit: r.num_hospitales for r in gold.gold_health(spark, tables).collect()}
    want = brute_force_counts(tables, "health_centres")
    assert {z: n for z, n in got.items() if n} == want
    assert all(n == 0 for z, n in got.items() if z not in want)


def test_gold_health_columns_and_rates(spark, tables):
    df = gold.gold_health(spark, tables)
    assert df.columns == ["coddistrit", "nombre", "nombre_norm", "nombre_match", "Poblacion_2024",
                          "num_hospitales", "hospitales_por_10k", "geometry"]
    for r in df.collect():
        if r.Poblacion_2024 == 0:
            assert r.hospitales_por_10k == 0.0
        else:
            assert r.hospitales_por_10k == r.num_hospitales / (r.Poblacion_2024 / 10000)
    assert df.select("coddistrit").distinct().count() == df.count()


def test_layer_counts_agree_across_jobs(spark, tables):
    long = {(r.layer, r.coddistrit): r.n for r in gold.zone_point_counts_by_layer(spark, tables).collect()}
    wide = gold.zone_indicators_all_layers(spark, tables).collect()
    short = {v: k for k, v in gold.LAYER_SHORT.items()}
    for r in wide:
        for s, layer in short.items():
            assert r[f"n_{s}"] == long.get((layer, r.coddistrit), 0)
    lookup = assignments.facility_zone_assignment(spark, tables)
    assert lookup.filter(F.col("coddistrit").isNotNull()).count() == sum(long.values())
    by_zone = assignments.count_by_zone(spark, tables, "housing_units").collect()
    assert all(r.coddistrit is not None for r in by_zone)
    assert {r.coddistrit: r.n for r in by_zone} == {
        z: n for (lyr, z), n in long.items() if lyr == "housing_units"}
    audit = {r.layer: r for r in analysis.coverage_audit(spark, tables).collect()}
    for layer in gold.LAYER_SHORT:
        assert audit[layer].total_facilities == sum(n for (lyr, _), n in long.items() if lyr == layer)


def test_refresh_builds_gold_from_silver(spark, tables):
    summary = {r.output: r.n_rows for r in refresh.refresh_all(spark, tables).collect()}
    assert summary["gold_health"] == gold.gold_health(spark, tables).count()
    assert summary["silver_housing_units"] == spark.read.parquet(f"{tables}/housing_units.parquet").count()
    assert len(summary) == 12


def test_jobs_follow_changed_tables(spark, tables, tmp_path):
    """Within one session, counts and gold tables show a layer's new content."""
    for name in ("district_pieces", "padron_cells", "youth_centres", "elderly_centres", "civic_centres"):
        spark.read.parquet(f"{tables}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    before = sum(r.n for r in assignments.count_by_zone(spark, folder).collect())
    gold_before = gold.gold_social_centres(spark, folder).agg({"num_juv": "sum"}).first()[0]
    few = spark.read.parquet(f"{tables}/youth_centres.parquet").limit(20)
    few.write.mode("overwrite").parquet(f"{folder}/youth_centres.parquet")
    after = sum(r.n for r in assignments.count_by_zone(spark, folder).collect())
    gold_after = gold.gold_social_centres(spark, folder).agg({"num_juv": "sum"}).first()[0]
    assert before == gold_before and after == gold_after and 0 < after <= 20 < before
