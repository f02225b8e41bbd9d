"""Read and write order feed responses in the landing directory as JSON Lines, one page per line."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import ORDER_PAGES

# The default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_landing_pages(pages_df: DataFrame, landing_dir: str) -> None:
    """Append pages to the landing directory."""
    pages_df.to(ORDER_PAGES.schema).write.mode("append").options(**_JSON_OPTIONS).json(
        landing_dir
    )


def read_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read pages from the landing directory, failing on any record that doesn't match the page schema."""
    return (
        spark.read.schema(ORDER_PAGES.schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(landing_dir)
    )
