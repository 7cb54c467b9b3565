"""The hand-kept ticker-to-sector seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import SECTORS

# CSV dialect of the seed: headered, RFC 4180 quoting (a quote inside a
# field is doubled), UTF-8, fields may span lines, and white space kept as
# given (a padded ticker must stay padded).
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_sector_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the seed CSV with its fixed schema of four strings; nothing is normalised."""
    return spark.read.schema(SECTORS).options(**CSV_OPTIONS).csv(path)


def write_sector_seed(sectors: DataFrame, path: str) -> None:
    """Write a seed frame as one headered CSV file in the same dialect."""
    (sectors.select(*[f.name for f in SECTORS.fields]).coalesce(1)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
