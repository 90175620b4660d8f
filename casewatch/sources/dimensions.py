"""Read geographic dimension tables from CSV: region members, population figures and the region catalog."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.columns import require_columns
from casewatch.sources.published_csv import NULL_MARKER

MEMBER_COLUMNS = {"cod7": "string", "cod6": "string", "nome": "string", "uf": "string"}
POPULATION_COLUMNS = {
    "cod6": "string",
    "cod7": "string",
    "nome": "string",
    "uf": "string",
    "populacao": "bigint",
    "fonte": "string",
}
CATALOG_COLUMNS = {"regiao": "string", "cod6": "string"}


def read_dimension(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read the declared columns of a UTF-8 CSV file by name, with their declared types.

    Other columns are ignored, so a population file can also serve as a member list. The read fails
    if a value cannot be parsed as its declared type.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, nullValue=NULL_MARKER, mode="FAILFAST"
    )
    raw_df = reader.csv(str(path))
    require_columns(raw_df, columns, source=str(path))
    schema = ", ".join(
        f"`{name}` {columns.get(name.lower(), 'string')}" for name in raw_df.columns
    )
    return (
        reader.schema(schema)
        .option("enforceSchema", False)
        .csv(str(path))
        .select(*columns)
    )
