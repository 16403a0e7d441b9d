"""Document fingerprints by consistent weighted sampling of words.

A document is a set of words weighted by how often they occur. For each of the
SAMPLES places of a fingerprint, every word draws two gamma and one uniform
number from its hash. They round its weight down to a level and give it a rank,
and the place takes the lowest-ranked word with its level. Two documents agree in a
place with a probability equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones.

All work is done by Spark's own functions. Each place is the minimum of one
whole number: the rank in its upper bits, and a tag for word and level in its lower ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
TAG_BITS = 16


def uniform(bits: Column, shift: int) -> Column:
    """21 bits of a hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1)) + F.lit(0.5)) / F.lit(float(1 << 21))


def sample(place: int) -> Column:
    """The rank and tag of a row's word (`term`, a hash, with `log_weight`) for one place, as one whole number."""
    first, second = F.xxhash64("term", F.lit(2 * place)), F.xxhash64("term", F.lit(2 * place + 1))
    spread = -F.log(uniform(first, 0) * uniform(first, 21))
    share = uniform(first, 42)
    level = F.floor(F.col("log_weight") / spread + share)
    rank = F.log(-F.log(uniform(second, 0) * uniform(second, 21))) - spread * (level - share + 1)
    tag = F.xxhash64("term", level).bitwiseAND(F.lit((1 << TAG_BITS) - 1))
    return F.shiftleft((rank * F.lit(float(1 << 32))).cast("long"), TAG_BITS).bitwiseOR(tag)


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """(keys, fingerprint): SAMPLES groups of four hexadecimal digits for each key.

    Rows that share their keys count as one document. Words are runs of
    characters other than white space. A null text counts as empty, and a
    document without words has the fingerprint of one empty word. To
    spare a shuffle of all words, bring the texts partitioned by some of the keys.
    """
    words = F.split(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+")
    terms = texts.select(*keys, F.explode(words).alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.log(F.count("*")).alias("log_weight"))
    places = weighted.groupBy(*keys).agg(*(F.min(sample(i)).alias(f"place_{i}") for i in range(SAMPLES)))
    digits = lambda i: F.lpad(F.lower(F.hex(F.col(f"place_{i}").bitwiseAND(F.lit((1 << TAG_BITS) - 1)))), TAG_BITS // 4, "0")
    return places.select(*keys, F.concat(*map(digits, range(SAMPLES))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree: an estimate of their documents' similarity."""
    size = TAG_BITS // 4
    same = (F.substring(a, i * size + 1, size) == F.substring(b, i * size + 1, size) for i in range(SAMPLES))
    return sum(x.cast("int") for x in same) / F.lit(float(SAMPLES))
