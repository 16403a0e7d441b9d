"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

MOST_ROWS = 19_200
"""Rows of a sample over all classes; with very many classes each has fewer, but at least one."""


def remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id as text modulo the divisor: a split of the rows that never changes."""
    return F.crc32(F.col(id_column).cast("string")) % divisor


def class_sample(rows: DataFrame, id_column: str, class_column: str, per_class: int) -> DataFrame:
    """About `per_class` rows of each class, or all of them where there are fewer.

    It draws by a hash of the id, so the same rows are chosen each time. Every
    class is in the sample. Rows without a class are never chosen.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 30))
    sizes = rows.where(F.col(class_column).isNotNull()).groupBy(class_column).agg(F.count("*"), F.min(draw)).collect()
    per_class = max(1, min(per_class, MOST_ROWS // max(len(sizes), 1)))
    bounds = [(name, max((1 << 30) * per_class // max(size, per_class), least + 1)) for name, size, least in sizes]
    schema = StructType().add("__class", rows.schema[class_column].dataType).add("__bound", LongType())
    bounds = F.broadcast(rows.sparkSession.createDataFrame(bounds, schema))
    return rows.join(bounds, F.col(class_column) == F.col("__class")).where(draw < F.col("__bound")).select(*rows.columns)
