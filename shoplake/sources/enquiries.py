"""A fact table laid out for enquiries about single users and single products.

Facts sorted by user are quick to search for a user and slow for a product, and
the other way round. Here both columns are cut into ranges with about equal
numbers of rows, and the bits of the two range numbers are interleaved into one
sort key. Rows that are near in either column then tend to lie in the same files.
An index keeps each file's smallest and largest ids, so an enquiry opens only
files that can hold a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_COLUMNS, FACT_SCHEMA

LOOKED_UP = ["user_id", "product_id"]
BITS = 6
"""Each column is cut into up to 2 ** BITS ranges."""


def range_number(value: Column, cuts: list[int], first: int = 0) -> Column:
    """How many of the sorted cuts lie below a value, by repeated halving."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(value <= cuts[half], range_number(value, cuts[:half], first)).otherwise(range_number(value, cuts[half + 1 :], first + half + 1))


def interleaved(numbers: list[Column]) -> Column:
    """The bits of several numbers in turn, as one number."""
    bits = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(numbers) + i) for bit in range(BITS) for i, number in enumerate(numbers)]
    return reduce(lambda a, b: a + b, bits)


def write_enquiry_facts(facts: DataFrame, path: str, files: int | None = None) -> None:
    """Write facts for enquiries, to a new folder; ``files`` sets their number, which otherwise follows the data."""
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = facts.select(*(F.percentile_approx(c, shares) for c in LOOKED_UP)).first()
    key = interleaved([range_number(F.col(c), sorted(set(own or []))) for c, own in zip(LOOKED_UP, cuts)])
    # The hash splits a range too large for one task, such as that of a very active user.
    order = [key, F.xxhash64(*FACT_COLUMNS)]
    rows = facts.select(*FACT_COLUMNS)
    rows = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    rows.sortWithinPartitions(key, *LOOKED_UP).write.parquet(f"{path}/facts")

    written = spark_facts(facts.sparkSession, f"{path}/facts").groupBy(F.col("_metadata.file_path").alias("file"))
    ends = [end(c).alias(f"{name}_{c}") for c in LOOKED_UP for name, end in (("least", F.min), ("most", F.max))]
    written.agg(*ends).coalesce(1).write.parquet(f"{path}/index")


def spark_facts(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(*paths)


def files_for(spark: SparkSession, path: str, column: str, value: int) -> list[str]:
    """The files that can hold a value of ``user_id`` or ``product_id``."""
    index = spark.read.parquet(f"{path}/index").where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}")))
    return [row.file for row in index.select("file").collect()]


def look_up(spark: SparkSession, path: str, column: str, value: int) -> DataFrame:
    """All facts with this user_id or product_id; without a match an empty table."""
    files = files_for(spark, path, column, value)
    return spark_facts(spark, *files).where(F.col(column) == value) if files else spark.createDataFrame([], FACT_SCHEMA)
