"""Queries for the regional extract, its dimension tables and related reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casewatch.dataset import Dataset
from casewatch.operators import places, run_report
from casewatch.plans.dashboard import publish_cube
from casewatch.plans.open_data import publish_open_cases
from casewatch.plans.publish import publish_extract
from casewatch.plans.regions import publish_regions
from casewatch.sources.dimensions import POPULATION_COLUMNS, read_dimension
from casewatch.sources.published_csv import write_csv
from casewatch.workspace import new_folder


def regional_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cases whose municipality of notification or residence is in the region."""
    dataset = Dataset(spark, data_dir)
    return publish_extract(dataset.cases, dataset.members, new_folder(spark, "extract"))


def extract_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract for every region in the catalog, and return their row counts."""
    dataset = Dataset(spark, data_dir)
    return publish_regions(dataset.cases, dataset.catalog, new_folder(spark, "regions"))


def publish_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of regional case counts by location, period, classification, sex and age."""
    dataset = Dataset(spark, data_dir)
    return publish_cube(dataset.cases, dataset.members, new_folder(spark, "cube"))


def publish_k_anonymous_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region's cases with location, time, age and sex generalized to satisfy k-anonymity (k=5)."""
    dataset = Dataset(spark, data_dir)
    anonymized_df, n_suppressed = publish_open_cases(
        dataset.cases, dataset.members, new_folder(spark, "open-cases")
    )
    return anonymized_df.withColumn("n_withheld", lit(n_suppressed).cast("bigint"))


def load_region_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate member municipalities against the population table, loaded from CSV, its exchange format."""
    dataset = Dataset(spark, data_dir)
    population_folder = new_folder(spark, "population")
    write_csv(dataset.population, population_folder)
    return places.region_dimension(
        dataset.members, read_dimension(spark, population_folder, POPULATION_COLUMNS)
    )


def lenient_region_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member code variants that only lenient matching accepts, and the cases that strict matching drops."""
    dataset = Dataset(spark, data_dir)
    return places.lenient_matches(dataset.cases, dataset.members)


def file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read and rows passing the region filter, per yearly file."""
    dataset = Dataset(spark, data_dir)
    return run_report.file_funnel(dataset.cases, dataset.members)


def modal_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's regional cases whose epi year differs from the file's modal year."""
    dataset = Dataset(spark, data_dir)
    return run_report.modal_year_mismatch(
        places.regional_cases(dataset.cases, dataset.members)
    )


def cases_by_epi_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regional notifications per epi year of onset."""
    dataset = Dataset(spark, data_dir)
    return run_report.cases_by_epi_year(
        places.regional_cases(dataset.cases, dataset.members)
    )


def silent_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List member municipalities with no cases by either notification or residence."""
    dataset = Dataset(spark, data_dir)
    return run_report.silent_members(dataset.cases, dataset.members)


def observed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all municipality codes that appear in the regional extract."""
    dataset = Dataset(spark, data_dir)
    return run_report.observed_codes(dataset.cases, dataset.members)
