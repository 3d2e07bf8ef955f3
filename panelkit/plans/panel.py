"""The notebook panel and the analyses behind the headline question
"which indicators move with tourist arrivals?".

The notebook panel (``strict_panel``) is the exploratory panel: nine indicators
inner-joined on entity, code and year to the arrivals spine, the mean monthly
temperature, static attributes (heritage kept optional, population, stability and
infrastructure required), the unaggregated disease rows (one panel row per
disease row of that entity-year), a purchasing power index, sorted by entity and
year and zero-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import ratio
from panelkit.functions.text import apply_aliases, thousands
from panelkit.operators.clean import clean_table
from panelkit.operators.align import align_inner, attach
from panelkit.operators.stats import corr_matrix, corr_with_target, describe_columns, missing_profile, numeric_columns
from panelkit.plans.etl import TARGET, Inputs, build_health_econ_year
from panelkit.session import run_path
from panelkit.sources.html import SCORE_HEADERS
from panelkit.sources.landing import write_table

# Notebook panel columns of the nine joined indicator datasets, in panel order.
PANEL_INDICATORS = [
    ("annual_co2", "Annual CO₂ emissions"),
    ("annual_ghe", "Annual greenhouse gas emissions in CO₂ equivalents"),
    ("energy_consumption", "primary_energy_consumption__twh"),
    ("average_precipitation", "total_precipitation"),
    ("gdp_ppp_per_capita", "ny_gdp_pcap_pp_kd"),
    ("gdp_nominal_per_capita", "ny_gdp_pcap_kd"),
    ("inflation_rate", "inflation_rate"),
    ("crime_rate", "crime_rate"),
    ("intl_tourist_spending", "intl_tourist_spending"),
]
PANEL_KEYS = ["Entity", "Code", "Year"]
PANEL_COLUMNS = (["Entity", "Year", "Code", TARGET, "temperature_2m"] + [c for _, c in PANEL_INDICATORS]
                 + ["number_of_UNESCO_WHS", "Population", "political_stability"] + SCORE_HEADERS
                 + ["disease_death", "purchasing_power_index"])
# Five environmental factors whose yearly correlation with arrivals is traced.
ENVIRONMENT_FEATURES = [
    "primary_energy_consumption__twh", "Annual CO₂ emissions",
    "Annual greenhouse gas emissions in CO₂ equivalents", "temperature_2m", "total_precipitation",
]
# Six economic factors correlated with arrivals within each entity.
ECONOMIC_FEATURES = ["ny_gdp_pcap_pp_kd", "ny_gdp_pcap_kd", "inflation_rate", "crime_rate",
                     "intl_tourist_spending", "purchasing_power_index"]
# Columns of the notebook panel's correlation heatmap.
HEATMAP_COLUMNS = ([TARGET, "temperature_2m"] + [c for _, c in PANEL_INDICATORS]
                   + ["number_of_UNESCO_WHS", "Population", "political_stability", "disease_death", "purchasing_power_index"])


def _q(c: str):
    return F.col(f"`{c}`")


def _coded_source(rows: DataFrame, dataset: str, column: str) -> DataFrame:
    return (clean_table(rows.where(F.col("dataset") == dataset)).distinct()
            .select("Entity", "Code", "Year", F.col("value").alias(column)))


def yearly_mean_temperature(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly values per Entity, Code and year."""
    return (monthly.distinct().groupBy("Entity", "Code", F.col("year").alias("Year"))
            .agg(F.avg("temperature_2m").alias("temperature_2m")))


def yearly_temperature(monthly: DataFrame) -> DataFrame:
    """Both yearly forms: month mean, month count and the January row's annual figure."""
    return (monthly.distinct().groupBy("Entity", "Code", "year").agg(
        F.avg("temperature_2m").alias("avg_temp"),
        F.countDistinct("Day").cast("int").alias("months"),
        F.avg(F.when(F.month("Day") == 1, F.col("temperature_2m_annual"))).alias("january_annual"),
    ))


def build_strict_panel(rows: DataFrame, monthly: DataFrame, disease: DataFrame, heritage: DataFrame,
                       population: DataFrame, stability: DataFrame, infrastructure: DataFrame) -> DataFrame:
    spine = _coded_source(rows, "international_tourist_trips", TARGET)
    indicators = [yearly_mean_temperature(monthly)] + [_coded_source(rows, d, c) for d, c in PANEL_INDICATORS]
    panel = align_inner([spine, *indicators], PANEL_KEYS)
    panel = attach(panel, heritage.select(F.col("Country").alias("Entity"), F.col("total_sites").alias("number_of_UNESCO_WHS")),
                   ["Entity"], required=False)
    panel = attach(panel, population.select(F.col("Location").alias("Entity"), "Population"), ["Entity"])
    panel = attach(panel, stability.select(F.col("Country").alias("Entity"), F.col("score_2024").alias("political_stability")),
                   ["Entity"])
    panel = attach(panel, infrastructure.select(F.col("Country").alias("Entity"), *[_q(h) for h in SCORE_HEADERS]), ["Entity"])
    detail = (disease.distinct()
              .select(apply_aliases(F.col("location_name")).alias("Entity"), F.col("year").alias("Year"),
                      F.col("val").alias("disease_death")))
    panel = attach(panel, detail, ["Entity", "Year"])
    panel = panel.withColumn("purchasing_power_index", ratio(_q("ny_gdp_pcap_pp_kd"), _q("ny_gdp_pcap_kd")))
    panel = panel.select(*[_q(c) for c in PANEL_COLUMNS])
    return panel.fillna(0)


def strict_panel_frame(spark: SparkSession, root: str) -> DataFrame:
    """Build the notebook panel from the landed tables (not written)."""
    i = Inputs(spark, root)
    return build_strict_panel(i.indicators(), i.cleaned("monthly_temperature"), i.cleaned("disease_deaths"),
                              i.cleaned("heritage_sites"), i.cleaned("population"), i.cleaned("stability"),
                              i.infrastructure())


def strict_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the notebook panel and return it sorted by Entity and Year."""
    written = write_table(_panel(spark, root), run_path(spark, "strict_panel"))
    return written.orderBy("Entity", "Year")


def _panel(spark: SparkSession, root: str) -> DataFrame:
    """The notebook panel as the analyses read it."""
    return strict_panel_frame(spark, root)


# ---------------------------------------------------------------- correlations

def target_corr_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every numeric panel column (target included) with arrivals, strongest first."""
    panel = _panel(spark, root)
    feats = numeric_columns(panel, exclude=["Year"])
    return (corr_with_target(panel, TARGET, feats)
            .orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc()))


def corr_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    feats = numeric_columns(panel, exclude=["Year", TARGET])
    return corr_with_target(panel, TARGET, feats, ["Year"]).withColumnRenamed("Year", "year")


def env_corr_trend_job(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    return (corr_with_target(panel, TARGET, ENVIRONMENT_FEATURES, ["Year"])
            .withColumnRenamed("Year", "year").orderBy("year", "feature"))


def corr_by_entity_job(spark: SparkSession, root: str, cohort: list[str] | None = None) -> DataFrame:
    """Within-entity correlation of six economic factors with arrivals; default cohort: every entity."""
    panel = _panel(spark, root)
    if cohort is not None:
        panel = panel.where(F.col("Entity").isin(list(cohort)))
    return corr_with_target(panel, TARGET, ECONOMIC_FEATURES, ["Entity"]).withColumnRenamed("Entity", "entity")


def panel_corr_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return corr_matrix(_panel(spark, root), HEATMAP_COLUMNS)


def corr_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    features = Inputs(spark, root).ml_features()
    return corr_matrix(features, [c for c in features.columns if c not in ("name", "year")])


# ---------------------------------------------------------------- profiles and reports

def describe_columns_job(spark: SparkSession, root: str) -> DataFrame:
    climate = Inputs(spark, root).climate_year()
    return describe_columns(climate, numeric_columns(climate))


def missing_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_profile(Inputs(spark, root).ml_features(), "name")


def top_destinations_job(spark: SparkSession, root: str) -> DataFrame:
    """Entities by mean yearly arrivals (each disease-row copy counts), mean also as text."""
    means = _panel(spark, root).groupBy("Entity").agg(F.avg(TARGET).alias("mean_arrivals"))
    return (means.select("Entity", "mean_arrivals", thousands(F.col("mean_arrivals")).alias("mean_text"))
            .orderBy(F.col("mean_arrivals").desc(), F.col("Entity").asc()))


def arrivals_leaders(features: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most visited names of each year, with their rank among all names of the year before."""
    yearly = features.where(F.col(TARGET).isNotNull()).groupBy("year", "name").agg(F.max(TARGET).alias("arrivals"))
    ranked = yearly.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("arrivals").desc(), F.col("name").asc())))
    before = ranked.select((F.col("year") + 1).alias("year"), "name", F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= top).join(before, ["year", "name"], "left")
            .select("year", "rank", "name", "arrivals", "previous_rank").orderBy("year", "rank"))


def arrivals_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most visited entities of each year."""
    return arrivals_leaders(Inputs(spark, root).ml_features())


def entity_coverage(climate: DataFrame, health: DataFrame, tourism: DataFrame, cultural: DataFrame) -> DataFrame:
    """Distinct years of each name per subject table, and the merge step that leaves no row of the name.

    The merges keep a year only if every table so far has it, so one pass over the distinct
    (name, year) pairs gives what each merge keeps.
    """
    tables = {"climate": climate, "health": health, "tourism": tourism}
    pairs = None
    for table, df in tables.items():
        marked = df.select("name", "year", *[F.lit(t == table).alias(t) for t in tables], F.lit(False).alias("cultural"))
        pairs = marked if pairs is None else pairs.unionByName(marked)
    pairs = pairs.unionByName(cultural.select("name", F.lit(None).cast("int").alias("year"), *[F.lit(False).alias(t) for t in tables],
                                              F.lit(True).alias("cultural")))
    years = pairs.where(F.col("name").isNotNull()).groupBy("name", "year").agg(
        *[F.max(t).alias(t) for t in [*tables, "cultural"]])
    c, h, t = (F.col(x) for x in tables)
    per = years.groupBy("name").agg(
        F.count_if(c).cast("int").alias("climate_years"), F.count_if(h).cast("int").alias("health_econ_years"),
        F.count_if(t).cast("int").alias("tourism_years"), F.max("cultural").alias("in_cultural"),
        F.count_if(c & h).alias("_two"), F.count_if(c & h & t).cast("int").alias("_three"))
    return per.select(
        "name", "climate_years", "health_econ_years", "tourism_years", "in_cultural",
        F.when(F.col("in_cultural"), F.col("_three")).otherwise(0).alias("panel_years"),
        F.when(F.col("climate_years") == 0, "climate_year").when(F.col("_two") == 0, "health_econ_year")
        .when(F.col("_three") == 0, "tourism_year").when(~F.col("in_cultural"), "cultural").alias("lost_at"))


def entity_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Where entities drop out on their way into the feature panel."""
    inputs = Inputs(spark, root)
    return entity_coverage(inputs.climate_year(), inputs.health_econ_year(), inputs.tourism_year(), inputs.cultural())


def entity_series_job(spark: SparkSession, root: str, entity: str = "United States") -> DataFrame:
    panel = _panel(spark, root)
    return (panel.where(F.col("Entity") == entity)
            .select("Year", TARGET, "intl_tourist_spending").distinct().orderBy("Year"))


def distinct_entities_job(spark: SparkSession, root: str) -> DataFrame:
    return _panel(spark, root).groupBy("Entity").agg(
        F.countDistinct("Year").cast("int").alias("years"), F.count(F.lit(1)).alias("rows"))


def yearly_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_temperature(Inputs(spark, root).cleaned("monthly_temperature"))


def purchasing_power_index_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    health = build_health_econ_year(i.indicators(), i.cleaned("disease_deaths"))
    return health.select("name", "year", ratio(F.col("gdp_ppp_per_capita"), F.col("nominal_gdp_ppp_per_capita"))
                         .alias("purchasing_power_index"))


def density_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of heritage site count (x) against arrivals (y) over the feature panel."""
    from panelkit.operators.density import kde_grid

    return kde_grid(Inputs(spark, root).ml_features(), "heritage_site_count", TARGET)
