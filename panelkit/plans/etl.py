"""Batch ETL: landed indicator files -> cleaned tables -> subject tables -> feature panel -> catalog.

Subject tables join many one-measure sources to a spine on exact (name, year).
Every source is a filtered, cleaned and de-duplicated slice of the long indicator
table; duplicates collapse in map-side partial aggregation before any shuffle, and
all joins of a fold share the (name, year) keys, so the spine is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import apply_aliases, snake_header
from panelkit.operators.align import align_inner, align_left, merge_dimensions
from panelkit.operators.clean import clean_table, nan_as_null
from panelkit.session import run_path
from panelkit.sources.catalog import copy_tables, publish_folders
from panelkit.sources.html import RANKING_HEADERS, extract_infrastructure
from panelkit.sources.landing import land_indicator_files, write_csv, write_table
from panelkit.sources.versions import make_current
from panelkit.tables import SCHEMAS, read_table

# Published column name of each indicator dataset, per subject table, in column order.
CLIMATE_SPINE = ("annual_co2", "co2_emissions_carbon_tonnes")
CLIMATE_SOURCES = [
    ("annual_ghe", "gh_emissions_co2_tonnes"),
    ("annual_deforest", "deforestation_per_area"),
    ("tree_cover_loss_wildfires", "tree_loss_from_wildfires_ha"),
    ("energy_consumption", "energy_consumption_twh"),
    ("average_precipitation", "precipitation"),
]
HEALTH_SPINE = ("gdp_ppp_per_capita", "gdp_ppp_per_capita")
HEALTH_SOURCES = [
    ("crime_rate", "crime_rate_per_100000"),
    ("gdp_nominal_per_capita", "nominal_gdp_ppp_per_capita"),
    ("inflation_rate", "inflation_rate_cpi_based"),
    ("natural_disaster_death", "natural_disaster_deaths"),
    ("internet_penetration_rate", "internet_user_score"),
]
TOURISM_SPINE = ("intl_tourist_spending", "intl_tourist_spending")
TARGET = "in_tour_arrivals_ovn_vis_tourists"
TOURISM_SOURCES = [("international_tourist_trips", TARGET)]

SCORE_COLUMNS = [snake_header(h) for h in RANKING_HEADERS[2:]]
KEYS = ["name", "year"]
INDICATOR_COLUMNS = dict([CLIMATE_SPINE, *CLIMATE_SOURCES, HEALTH_SPINE, *HEALTH_SOURCES, TOURISM_SPINE, *TOURISM_SOURCES])
# Published names of the columns of source files that are not indicators.
ENTITY_COLUMNS = {"Entity": "name", "Code": "country_code", "Year": "year"}
FILE_COLUMNS = {
    "average_monthly_surface_temp": {**ENTITY_COLUMNS, "Day": "day", "temperature_2m": "surface_temp_c", "temperature_2m.1": "avg_surface_temp_C"},
    "disease_death": {"location_name": "name"},
    "unesco_whs_by_country": {"Country": "name", "Total sites": "heritage_site_count"},
}
CLEANED_TABLES = ["indicator_rows", "monthly_temperature", "disease_deaths", "heritage_sites", "population", "stability"]


# ---------------------------------------------------------------- builders (DataFrame -> DataFrame)

def indicator_source(rows: DataFrame, dataset: str, column: str, spine: bool = False) -> DataFrame:
    """Distinct cleaned rows of one dataset as (name, [country_code,] year, column).

    The filter comes before the cleaning, so it reaches the scan.
    """
    picked = clean_table(rows.where(F.col("dataset") == dataset)).distinct()
    cols = [F.col("Entity").alias("name")]
    if spine:
        cols.append(F.col("Code").alias("country_code"))
    cols += [F.col("Year").alias("year"), F.col("value").alias(column)]
    return picked.select(*cols)


def january_temperature(monthly: DataFrame) -> DataFrame:
    """Annual figure from the January rows of the distinct cleaned monthly series."""
    return (monthly.distinct().where(F.month("Day") == 1)
            .select(F.col("Entity").alias("name"), "year", F.col("temperature_2m_annual").alias("avg_surface_temp_C")))


def build_climate_year(rows: DataFrame, monthly: DataFrame) -> DataFrame:
    spine = indicator_source(rows, *CLIMATE_SPINE, spine=True)
    others = [indicator_source(rows, d, c) for d, c in CLIMATE_SOURCES] + [january_temperature(monthly)]
    return align_left(spine, others, KEYS).select(
        "name", "country_code", "year", CLIMATE_SPINE[1], *[c for _, c in CLIMATE_SOURCES], "avg_surface_temp_C")


def disease_totals(disease: DataFrame) -> DataFrame:
    """(name, year, disease_death_val, n_rows) over distinct cleaned export rows, names aliased."""
    return (disease.distinct()
            .withColumn("name", apply_aliases(F.col("location_name")))
            .groupBy("name", "year")
            .agg(F.sum("val").alias("disease_death_val"), F.count(F.lit(1)).alias("n_rows")))


def build_health_econ_year(rows: DataFrame, disease: DataFrame) -> DataFrame:
    spine = indicator_source(rows, *HEALTH_SPINE, spine=True)
    others = [indicator_source(rows, d, c) for d, c in HEALTH_SOURCES]
    others.append(disease_totals(disease).drop("n_rows"))
    return align_left(spine, others, KEYS).select(
        "name", "country_code", "year", HEALTH_SPINE[1], *[c for _, c in HEALTH_SOURCES], "disease_death_val")


def build_tourism_year(rows: DataFrame) -> DataFrame:
    spine = indicator_source(rows, *TOURISM_SPINE, spine=True)
    return align_left(spine, [indicator_source(rows, d, c) for d, c in TOURISM_SOURCES], KEYS).select(
        "name", "country_code", "year", TOURISM_SPINE[1], TARGET)


def build_cultural(infrastructure: DataFrame, heritage: DataFrame) -> DataFrame:
    """Full outer join of snake-cased infrastructure scores and heritage counts on exact country."""
    from panelkit.operators.clean import normalize_headers

    infra = normalize_headers(infrastructure.select(*[F.col(f"`{h}`") for h in RANKING_HEADERS[1:]]))
    sites = heritage.select("Country", F.col("total_sites").alias("heritage_site_count"))
    merged = merge_dimensions(infra, sites, "country", "Country")
    return merged.select("name", *SCORE_COLUMNS, "heritage_site_count")


def build_monthly_detail(monthly: DataFrame) -> DataFrame:
    return monthly.select(F.col("Entity").alias("name"), F.col("Code").alias("country_code"), "year",
                          F.col("temperature_2m").alias("surface_temp_c"), F.col("Day").alias("day"))


def build_disease_detail(disease: DataFrame) -> DataFrame:
    return disease.select(*[apply_aliases(F.col(c)).alias("name") if c == "location_name" else F.col(c)
                            for c in disease.columns])


def build_ml_features(climate: DataFrame, health: DataFrame, tourism: DataFrame, cultural: DataFrame) -> DataFrame:
    """Inner join of the subject tables on (name, year), then static scores on name; codes dropped."""
    panel = align_inner([climate.drop("country_code"), health.drop("country_code"), tourism.drop("country_code")], KEYS)
    panel = panel.join(cultural, "name", "inner")
    ordered = (["name", "year", CLIMATE_SPINE[1]] + [c for _, c in CLIMATE_SOURCES] + ["avg_surface_temp_C"]
               + [HEALTH_SPINE[1]] + [c for _, c in HEALTH_SOURCES] + ["disease_death_val"]
               + [TOURISM_SPINE[1], TARGET] + SCORE_COLUMNS + ["heritage_site_count"])
    return panel.select(*ordered)


def published_columns(file: str, headers: list[str]) -> dict[str, str]:
    """New column names of a source file; the one column of an indicator file besides its keys is the indicator."""
    if file in INDICATOR_COLUMNS:
        return {**{h: INDICATOR_COLUMNS[file] for h in headers}, **ENTITY_COLUMNS}
    return FILE_COLUMNS.get(file, {})


# ---------------------------------------------------------------- inputs

class Inputs:
    """Cleaned views of the landed tables of one folder (lazily built, not written)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def cleaned(self, name: str) -> DataFrame:
        return clean_table(self.raw(name))

    def indicators(self) -> DataFrame:
        """Landed indicator rows; each source cleans only the dataset it filters."""
        return self.raw("indicator_rows")

    def infrastructure(self) -> DataFrame:
        return extract_infrastructure(self.raw("ranking_pages"))

    def climate_year(self) -> DataFrame:
        return build_climate_year(self.indicators(), self.cleaned("monthly_temperature"))

    def health_econ_year(self) -> DataFrame:
        return build_health_econ_year(self.indicators(), self.cleaned("disease_deaths"))

    def tourism_year(self) -> DataFrame:
        return build_tourism_year(self.indicators())

    def cultural(self) -> DataFrame:
        return build_cultural(self.infrastructure(), self.cleaned("heritage_sites"))

    def ml_features(self) -> DataFrame:
        """The 25-column feature panel, written for this run so that later steps read it and not its joins."""
        panel = build_ml_features(self.climate_year(), self.health_econ_year(), self.tourism_year(), self.cultural())
        return write_table(panel, run_path(self.spark, "ml_features"))


def _publish_local(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, run_path(spark, name))


# ---------------------------------------------------------------- jobs (spark, root) -> DataFrame

def land_indicator_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Land every indicator dataset as its own table; returns the per-dataset summary."""
    path = run_path(spark, "landed")
    summary = land_indicator_files(read_table(spark, root, "indicator_rows"), path)
    make_current(spark, "landed", path)
    return summary


def _write_cleaned(inputs: Inputs) -> dict[str, DataFrame]:
    """Write cleaned copies of the landed tables, each as the current version of cleaned/<table>."""
    written = {}
    for name in CLEANED_TABLES:
        path = run_path(inputs.spark, "cleaned", name)
        written[name] = write_table(inputs.cleaned(name), path)
        make_current(inputs.spark, f"cleaned/{name}", path)
    return written


def clean_folder_job(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned copies of the six landed tables; returns the cleaned indicator rows."""
    return _write_cleaned(Inputs(spark, root))["indicator_rows"]


def climate_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "climate_year", Inputs(spark, root).climate_year())


def health_econ_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "health_econ_year", Inputs(spark, root).health_econ_year())


def tourism_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "tourism_year", Inputs(spark, root).tourism_year())


def cultural_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "cultural", Inputs(spark, root).cultural())


def monthly_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "monthly_detail", build_monthly_detail(Inputs(spark, root).cleaned("monthly_temperature")))


def disease_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_local(spark, "disease_detail", build_disease_detail(Inputs(spark, root).cleaned("disease_deaths")))


def disease_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return disease_totals(Inputs(spark, root).cleaned("disease_deaths"))


def ml_features_job(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).ml_features()


def infrastructure_job(spark: SparkSession, root: str) -> DataFrame:
    """Infrastructure ranking extracted from the fetched pages, one row per ranked country."""
    return _publish_local(spark, "infrastructure", Inputs(spark, root).infrastructure())


def _write_aggregated(inputs: Inputs, tables: dict[str, DataFrame], infrastructure: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """Write the six subject and detail tables from cleaned ``tables``, and the feature panel from them: name -> (path, rows)."""
    rows, monthly, disease = (tables[name] for name in ("indicator_rows", "monthly_temperature", "disease_deaths"))
    written = {}

    def write(name: str, df: DataFrame) -> None:
        path = run_path(inputs.spark, "aggregated", name)
        written[name] = path, write_table(df, path)

    write("climate_year", build_climate_year(rows, monthly))
    write("health_econ_year", build_health_econ_year(rows, disease))
    write("tourism_year", build_tourism_year(rows))
    write("cultural", build_cultural(infrastructure, tables["heritage_sites"]))
    write("monthly_detail", build_monthly_detail(monthly))
    write("disease_detail", build_disease_detail(disease))
    write("ml_features", build_ml_features(*[written[n][1] for n in ("climate_year", "health_econ_year", "tourism_year", "cultural")]))
    return written


def publish_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the seven aggregated tables and publish them together; returns (table_name, n_rows)."""
    inputs = Inputs(spark, root)
    tables = {"indicator_rows": inputs.indicators(), **{n: inputs.cleaned(n) for n in ("monthly_temperature", "disease_deaths", "heritage_sites")}}
    written = _write_aggregated(inputs, tables, inputs.infrastructure())
    publish_folders(spark, written)
    return spark.createDataFrame([(name, rows.count()) for name, (_, rows) in written.items()], "table_name string, n_rows long")


def warehouse_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the seven published tables in every file format, each compared with its source."""
    names = [r["table_name"] for r in publish_tables_job(spark, root).collect()]
    return copy_tables(spark, names)


def indicator_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole batch ETL: clean -> extract -> subject tables -> feature panel -> publish.

    Each stage reads the files the previous stage wrote. Nothing is published until
    every table is built and checked, and all names are switched together, so a failing
    stage leaves the published tables as they were. Returns the published ml_features rows.
    """
    inputs = Inputs(spark, root)
    cleaned = _write_cleaned(inputs)
    infra = write_table(inputs.infrastructure(), run_path(spark, "infrastructure"))
    publish_folders(spark, _write_aggregated(inputs, cleaned, infra))
    return spark.table("`panel`.`ml_features`")


def peak_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Peak annual CO2 per exact Entity text, ascending with NULL first, written as CSV."""
    co2 = nan_as_null(read_table(spark, root, "indicator_rows").where(F.col("dataset") == CLIMATE_SPINE[0]))
    report = co2.groupBy("Entity").agg(F.max("value").alias("max_CO2_emissions"))
    path = run_path(spark, "peak_report")
    write_csv(report.orderBy(F.col("max_CO2_emissions").asc_nulls_first()), path)
    make_current(spark, "peak_report", path)
    return report.orderBy(F.col("max_CO2_emissions").asc_nulls_first())


def repair_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows with mis-decoded headers and names repaired; everything else unchanged."""
    from panelkit.operators.clean import repair_columns

    return repair_columns(read_table(spark, root, "indicator_rows"), ["measure", "Entity"])


def required_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series read with its declared schema; refused when Entity, year or Day holds NULL."""
    from panelkit.sources.landing import required_scan
    from panelkit.tables import table_path

    return required_scan(spark, table_path(root, "monthly_temperature"), SCHEMAS["monthly_temperature"],
                         ["Entity", "year", "Day"], "monthly_temperature")


def html_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the first ranking table of every fetched page, in long form."""
    from panelkit.sources.html import html_table

    return html_table(read_table(spark, root, "ranking_pages"))
