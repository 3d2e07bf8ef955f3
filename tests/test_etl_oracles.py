"""Subject tables and detail tables against SQL stated over the same landed tables."""

import pytest
from pyspark.sql import functions as F

from panelkit.operators.clean import require_columns
from panelkit.plans import etl, features, modeling, panel
from tests.compare import data_root

JOBS = {
    "climate_year": etl.climate_year_job,
    "health_econ_year": etl.health_econ_year_job,
    "tourism_year": etl.tourism_year_job,
    "monthly_detail": etl.monthly_detail_job,
    "disease_detail": etl.disease_detail_job,
    "disease_totals": etl.disease_totals_job,
    "yearly_temperature": panel.yearly_temperature_job,
    "peak_report": etl.peak_report_job,
    "land_indicator_files": etl.land_indicator_files_job,
    "required_scan": etl.required_scan_job,
    "clean_folder": etl.clean_folder_job,
    "regression_metrics": modeling.regression_metrics_job,
    "mape_band": modeling.mape_band_job,
    "encode_sorted": features.encode_sorted_job,
    "purchasing_power_index": panel.purchasing_power_index_job,
}


def test_subject_tables_keep_published_columns(spark):
    root = data_root("sf0.01")
    assert etl.climate_year_job(spark, root).columns[:3] == ["name", "country_code", "year"]
    feats = etl.ml_features_job(spark, root)
    assert len(feats.columns) == 25 and feats.columns[-1] == "heritage_site_count"
    assert feats.groupBy("name", "year").count().where("count > 1").count() == 0


def test_required_columns_refuse_nulls(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "name string, v int")
    with pytest.raises(ValueError, match="name"):
        require_columns(df, ["name", "year"], "t")
    require_columns(df.where(F.col("name").isNotNull()), ["name", "year"], "t")


def test_cultural_keeps_both_sides(spark):
    infra = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "Country string, `Overall Infrastructure Score` double")
    from panelkit.operators.align import merge_dimensions
    from panelkit.operators.clean import normalize_headers

    left = normalize_headers(infra)
    right = spark.createDataFrame([("B", 3), ("C", 4)], "Country string, total_sites int")
    got = sorted(tuple(r) for r in merge_dimensions(left, right, "country", "Country").collect())
    assert got == [("A", 1.0, None), ("B", 2.0, 3), ("C", None, 4)]


def test_header_collision_is_refused(spark):
    from panelkit.operators.clean import normalize_headers

    with pytest.raises(ValueError, match="collision"):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_order_helpers(spark):
    from panelkit.operators.order import preview, sort_by_measure

    df = spark.createDataFrame([("a", 2.0), ("b", None), ("c", 1.0)], "Entity string, m double")
    assert [r["Entity"] for r in sort_by_measure(df, "m").collect()] == ["b", "c", "a"]
    assert [r["Entity"] for r in sort_by_measure(df, "m", descending=True).collect()] == ["a", "c", "b"]
    assert [r["Entity"] for r in preview(df, 2, ["Entity"]).collect()] == ["a", "b"]
