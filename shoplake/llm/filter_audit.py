"""How quality filters interact, over every order in which they can be applied.

Each document fails some set of the filters. The first of these in an order
removes it; how many documents a filter removes therefore depends on what runs
before it. Documents are counted once for each set. The orders are then numbered
as in a dictionary, so all that begin alike are neighbours: a set's documents
are removed at the same step by the same filter throughout such a range. Their
number is added where the range begins and taken off where it ends, and running
sums give the figures of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import read_table

FILTERS = "ABCDE"
"""A: short; B: repeats words; C: many capitals; D: symbols; E: repeats an earlier document."""
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
"""Words of a text; distinct ones of a hundred words; capitals A-Z of a hundred characters."""
SYMBOLS = "[#$%&*|]"
MEASURES = ["docs", "good", "toxic"]
LARGEST = (1 << 63) - 1


def failed_alone(text: Column) -> Column:
    """The letters of the filters that a text fails by itself, in order."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_chars = F.size(words), F.char_length(text)
    capitals = n_chars - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {"A": n_words < LEAST_WORDS, "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * n_words,
              "C": 100 * capitals > MOST_CAPITALS * n_chars, "D": text.rlike(SYMBOLS)}
    return F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in failed.items()))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each language by the filters that they fail.

    Rows with equal texts fail alike but for E, which spares those with the
    smallest doc_id. They are counted together first, so a text with very many
    copies is a few rows before anything depends on it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), failed_alone(text).alias("failed"))
    flag = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(name)
    labels = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    rows = rows.join(labels, "doc_id", "left").withColumns({
        "doc_id": F.coalesce("doc_id", F.lit(LARGEST)), "good": F.coalesce("quality", F.lit(0)), "toxic": F.coalesce("toxic", F.lit(0))})
    kinds = ["digest", "part", "failed", "good", "toxic"]
    same = rows.groupBy(*kinds, "doc_id").count().groupBy(*kinds).agg(F.min(F.struct("doc_id", "count")).alias("first"), F.sum("count").alias("count"))
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    same = same.withColumn("docs", F.when(is_first, F.col("first.count")).otherwise(0))
    both = F.array(F.struct("failed", "docs"), F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("count") - F.col("docs")).alias("docs")))
    same = same.select("part", "good", "toxic", F.explode(both).alias("of")).select("part", "of.*", "good", "toxic")
    weighed = [F.sum(F.col("docs") * F.col(name)).alias(name) for name in ("good", "toxic")]
    return same.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *weighed).where("docs > 0")


def removal_ranges(failed: str, first: int = 0, left: str = FILTERS, step: int = 1) -> Iterator[tuple[int, int, int]]:
    """(step, first, end) of the ranges of orders in which a document that fails these filters is removed at a step."""
    size = factorial(len(left) - 1)
    for i, letter in enumerate(left):
        if letter in failed:
            yield step, first + i * size, first + (i + 1) * size
        else:
            yield from removal_ranges(failed, first + i * size, left.replace(letter, ""), step + 1)


def audit_orders(counts: DataFrame) -> DataFrame:
    """The figures of every part, order and step, from the result of failure_counts."""
    spark = counts.sparkSession
    sets = ["".join(some) for n in range(1, len(FILTERS) + 1) for some in combinations(FILTERS, n)]
    changes = [(failed, step, at, sign) for failed in sets for step, *ends in removal_ranges(failed) for at, sign in zip(ends, (1, -1))]
    changes = spark.createDataFrame(changes, "failed string, step int, order int, sign int")
    orders = spark.createDataFrame([(i, "".join(order)) for i, order in enumerate(permutations(FILTERS))], "order int, filter_order string")

    # Both tables depend on the filters alone: 1,680 and 120 rows.
    changed = counts.join(F.broadcast(changes), "failed").groupBy("part", "order", "step").agg(
        *(F.sum(F.col(m) * F.col("sign")).alias(m) for m in MEASURES))
    count_where = lambda condition: F.sum(F.when(condition, F.col("docs")).otherwise(0))
    per_filter = F.create_map(*(x for letter in FILTERS for x in (F.lit(letter), F.struct(
        count_where(F.col("failed").contains(letter)).alias("fails"), count_where(F.col("failed") == letter).alias("alone")))))
    parts = counts.groupBy("part").agg(F.sum("docs").alias("total"), per_filter.alias("filters"))
    rows = parts.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) - 1))))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    rows = rows.join(changed, ["part", "order", "step"], "left").join(F.broadcast(orders), "order")

    so_far = lambda name, keys, by: F.sum(name).over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumns({m: F.coalesce(so_far(m, ["part", "step"], "order"), F.lit(0)) for m in MEASURES})
    rows = rows.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn("own", F.col("filters")[F.col("letter")])
    figures = {
        "kept": F.col("total") - so_far("docs", ["part", "order"], "step"), "removed": F.col("docs"), "redundant": F.col("own.fails") - F.col("docs"),
        "unique_fails": F.col("own.alone"), "good_lost": F.col("good"), "toxic_lost": F.col("toxic"),
        "shapley": F.sum("docs").over(Window.partitionBy("part", "letter")),
    }
    return rows.select("part", "filter_order", "step", *(figure.cast("long").alias(name) for name, figure in figures.items()))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    A part is a language; documents without one form the part "". For each of
    the 120 orders and each step: documents kept after it and removed by it,
    those that fail its filter but were removed before (redundant) or fail no
    other filter (unique_fails), and the removed ones that are labelled good or
    toxic. shapley adds up what the filter removes over all orders.

    A null text counts as empty and a null doc_id as the largest. Repeated rows
    count one by one; those with the same smallest doc_id are all spared by E.
    Repeated labels count as set if one of them is. An empty table gives an
    empty result, and other columns are not looked at.
    """
    return audit_orders(failure_counts(documents, labels))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters interact on the documents of a table folder."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
