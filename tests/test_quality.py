"""Record checks, spelling groups and the approximate distinct count.

Rows are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pagelake.functions.text import silver_text
from pagelake.operators import quality, summary
from pagelake.plans import silver_reports
from pagelake.sources.tables import landed_records
from pagelake.spec import RECORD_COLUMNS

COLUMNS = ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in RECORD_COLUMNS)


def rows_of(spark, specs):
    full = []
    for spec in specs:
        row = {c: None for c in RECORD_COLUMNS}
        row.update(spec)
        full.append(tuple(row[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(full, COLUMNS)


def test_each_check_counts_its_rows(spark):
    df = rows_of(spark, [
        {"id": "1", "name": "n", "country": " Chile", "brewery_type": "Micro", "longitude": 1.0},
        {"id": "1", "name": "n", "country": "Chile ", "brewery_type": "micro", "longitude": 1.0, "latitude": 2.0},
        {"id": "2", "country": "  ", "brewery_type": "bar"},
        {"id": "3", "name": "n", "country": "\tPeru", "brewery_type": " bar"},
        {},
    ])
    got = {r.check_name: (r.failing, r.total) for r in quality.quality_summary(df).collect()}
    assert got == {
        "id_null": (1, 5), "name_null": (2, 5), "country_null": (1, 5), "country_blank": (1, 5),
        "country_padded": (1, 5), "country_other_space": (2, 5), "type_null": (1, 5), "type_not_lower": (1, 5),
        "coordinates_partial": (1, 5), "record_all_null": (1, 5), "id_repeated": (2, 5),
    }
    with pytest.raises(ValueError, match="id_repeated"):
        quality.raise_on_alerts(quality.quality_summary(df), {"id_repeated": 0.25, "type_null": 0.5})
    quality.raise_on_alerts(quality.quality_summary(df), {"type_null": 0.5})


def test_spelling_variants_group_space_and_case(spark):
    df = rows_of(spark, [{"country": c} for c in ["Chile", " chile", "Chile ", "CHILE", "Peru", "Peru", "  ", ""]])
    got = {r.form: (r.variants, r.rows) for r in quality.spelling_variants(df).collect()}
    assert got == {"chile": ([" chile", "CHILE", "Chile", "Chile "], 4), "": (["", "  "], 2)}


def test_trim_report_marks_what_changes(spark):
    df = rows_of(spark, [{"country": c} for c in [" Chile", "Chile", None, "  ", "\tChile"]])
    got = {r.raw_country: (r.silver_country, r.changed, r.rows) for r in quality.country_trim_report(df).collect()}
    assert got == {
        " Chile": ("Chile", True, 1), "Chile": ("Chile", False, 1), None: (None, False, 1),
        "  ": (None, True, 1), "\tChile": ("\tChile", False, 1),
    }


def test_approximate_distinct_count_within_its_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r.country: r.approx_breweries for r in silver_reports.approx_breweries_per_country(spark, folder).collect()}
    exact_df = landed_records(spark, folder).where(F.col("id").isNotNull()).groupBy(silver_text("country").alias("country")).agg(
        F.count_distinct("id").alias("n")
    )
    exact = {r.country: r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(approx[country] - n) <= max(0.1 * n, 3), country


def test_matrix_cells_add_up_to_gold(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    gold = silver_reports.gold(spark, folder)
    matrix = silver_reports.country_type_matrix(spark, folder)
    types = [c for c in matrix.columns if c != "country"]
    assert len({t.lower() for t in types}) == len(types)
    total = matrix.select(sum(F.col(f"`{t}`") for t in types).alias("n")).agg(F.sum("n")).first()[0]
    assert total == gold.agg(F.sum("count")).first()[0]
    assert matrix.count() == gold.select("country").distinct().count()
    assert summary.count_by(gold, ["country"]).count() == matrix.count()


def test_file_layout_accounts_for_every_silver_row(spark, data_root):
    from pagelake.plans import pipeline

    folder = os.path.join(data_root, "sf0.001")
    layout = {r.country: (r.files, r.rows) for r in pipeline.silver_file_layout(spark, folder).collect()}
    totals = {r.country: r.breweries for r in silver_reports.country_totals(spark, folder).collect()}
    assert {c: rows for c, (_, rows) in layout.items()} == totals
    assert all(files >= 1 for files, _ in layout.values())
