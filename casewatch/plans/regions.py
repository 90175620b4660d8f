"""Build the extracts for all regions in a catalog in a single pass over the cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from casewatch.layout import LISTED_COLUMNS, build_string_schema
from casewatch.operators.extract import catalog_extracts, catalog_summary
from casewatch.sources.stored_tables import rebalance_by, read_table, write_table

REGION_PARTITION_COLUMN = "region_key"


def publish_regions(cases: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Overwrite the regional extracts table, partitioned by region, and return a summary of what was written."""
    extracts = catalog_extracts(cases, catalog).withColumn(
        REGION_PARTITION_COLUMN, _to_partition_key(col("regiao"))
    )
    write_table(
        rebalance_by(extracts, REGION_PARTITION_COLUMN), path, [REGION_PARTITION_COLUMN]
    )
    return catalog_summary(read_regions(cases.sparkSession, path), catalog)


def read_regions(
    spark: SparkSession, path: str, region: str | None = None
) -> DataFrame:
    """Read the extracts for all regions, or for a single `region` using partition pruning."""
    extracts = read_table(
        spark,
        path,
        build_string_schema(["regiao", *LISTED_COLUMNS, REGION_PARTITION_COLUMN]),
    )
    if region is not None:
        extracts = extracts.filter(
            col(REGION_PARTITION_COLUMN) == _to_partition_key(lit(region))
        )
    return extracts.drop(REGION_PARTITION_COLUMN)


def _to_partition_key(name: Column) -> Column:
    """Convert a name to a short, filesystem-safe ASCII key. Altered names get a hash suffix to avoid collisions."""
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "-"), 1, 60)
    return when((slug == name) & (name != ""), name).otherwise(
        concat_ws("_", slug, F.hex(xxhash64(name)))
    )
