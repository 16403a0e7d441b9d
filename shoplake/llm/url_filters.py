"""Filtering of web pages by their URLs.

A short list of host and path rules judges the URLs it fits. For the others,
association rules are mined from the judged ones: the combinations of URL tokens
(host labels, path segments, query keys) that often come with a verdict.
Combinations with enough support and confidence judge the rest, the most
confident first. They are matched by an inverted index from tokens to rules,
over the distinct combinations of tokens and not over the pages.

All tokens of a judged URL are mined. Tokens that always occur together count as
one item and rare ones as none, and a combination grows only while a longer one
can foretell more: not if all its URLs have one verdict, and not if one of its
items follows from the others. What is left can still grow exponentially where
many tokens vary freely among URLs of both verdicts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import read_table, stored

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
OTHERWISE = "allow"
"""The verdict for a URL that no listed and no mined rule fits."""
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
LEAST_COUNT = 5
"""Judged URLs that a combination must be in, whatever their share."""


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both empty without `://`."""
    place = F.locate("://", url)
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host, or a domain above it, and the start of the path; null without one."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL, each with its kind; numbers count as #."""
    kind = lambda name, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(f"{name}:"), x))
    numberless = F.regexp_replace(path, "[0-9]+", "#")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1)
    return F.array_distinct(F.concat(kind("host", F.split(host, r"\.")), kind("path", F.split(numberless, "/")), kind("query", keys)))


def telling_items(judged: DataFrame) -> list[Row]:
    """(item, members) of the frequent tokens of (tokens, verdict), those that say most about the verdict first.

    Tokens found in exactly the same URLs are the members of one item, named
    after the first of them. At most (tokens per URL / MIN_SUPPORT) tokens are
    frequent, however many URLs there are.
    """
    blocked = F.sum(F.col("count") * (F.col("verdict") == "block").cast("int"))
    kinds = judged.groupBy("tokens", "verdict").count()
    total = kinds.agg(F.sum("count").alias("urls"), blocked.alias("blocked")).first()
    if not total.urls:
        return []
    one = F.xxhash64("tokens", "verdict")
    tokens = kinds.select("*", one.alias("one"), F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("count").alias("urls"), blocked.alias("blocked"), F.bit_xor("one").alias("xor"), F.sum(F.col("one").cast("decimal(20,0)")).alias("sum"))
    tokens = tokens.where(F.col("urls") >= max(LEAST_COUNT, MIN_SUPPORT * total.urls))
    items = tokens.groupBy("urls", "blocked", "xor", "sum").agg(F.array_sort(F.collect_list("token")).alias("members"))
    difference = F.abs(F.col("blocked") - F.col("urls") * total.blocked / total.urls)
    return items.select(F.col("members")[0].alias("item"), "members").orderBy(difference.desc(), "item").collect()


def counted(rows: DataFrame) -> DataFrame:
    """(antecedent, urls, hits, verdict, confidence): the URLs of each combination and its most frequent verdict."""
    verdicts = rows.groupBy("antecedent", "verdict").agg(F.sum("urls").alias("urls"))
    most = verdicts.groupBy("antecedent").agg(F.sum("urls").alias("urls"), F.max(F.struct(F.col("urls").alias("hits"), "verdict")).alias("most"))
    return most.select("antecedent", "urls", "most.*", (F.col("most.hits") / F.col("urls")).alias("confidence"))


def telling_more(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """The combinations whose parts, each without one item, are all in ``shorter`` and in more URLs.

    ``before`` is the highest confidence with which a part foretells the same verdict.
    """
    parts = longer.withColumn("item", F.explode("antecedent")).withColumn("part", F.array_remove("antecedent", F.col("item")))
    known = shorter.select(F.col("antecedent").alias("part"), F.col("urls").alias("part_urls"), F.col("verdict").alias("part_verdict"), F.col("confidence").alias("part_confidence"))
    same = F.when(F.col("verdict") == F.col("part_verdict"), F.col("part_confidence")).otherwise(0.0)
    found = parts.join(known, "part").where("part_urls > urls").groupBy(*longer.columns).agg(F.count("*").alias("parts"), F.max(same).alias("before"))
    return found.where(F.col("parts") == F.size("antecedent")).select(*longer.columns, "before")


def mine_rules(judged: DataFrame, items: list[Row]) -> DataFrame:
    """(antecedent, verdict, confidence, support): combinations of items of (tokens, verdict) that foretell a verdict.

    A combination is left out if a part of it does as well. Combinations are
    counted by their number of items. One whose URLs all have the same verdict is
    not made longer, and one that is in as many URLs as a part of it is dropped:
    neither they nor any longer ones foretell more than their parts.
    """
    total = judged.count()
    least = max(LEAST_COUNT, MIN_SUPPORT * total)
    among = lambda names, tokens: F.array_intersect(F.array(*map(F.lit, names)).cast("array<string>"), tokens)
    # others: the items of a URL that come after those of the combination, so that each combination is made in one way.
    rows = judged.select(F.array().cast("array<string>").alias("antecedent"), among([row["item"] for row in items], "tokens").alias("others"), "verdict")
    rows = rows.groupBy("antecedent", "others", "verdict").agg(F.count("*").alias("urls"))
    lengths: list[DataFrame] = []
    while not lengths or not rows.isEmpty():
        rows = rows.select("antecedent", "others", "verdict", "urls", F.posexplode("others").alias("place", "item")).select(
            F.concat("antecedent", F.array("item")).alias("antecedent"),
            F.slice("others", F.col("place") + 2, F.size("others")).alias("others"), "verdict", "urls")
        found = counted(rows).where(F.col("hits") >= least)
        found = telling_more(found, lengths[-1].where("hits < urls")) if lengths else found.withColumn("before", F.lit(0.0))
        lengths.append(stored(found, "url-combinations"))
        mixed = lengths[-1].where("hits < urls").select("antecedent")
        if len(lengths) == 1:
            useful = {row["antecedent"][0] for row in mixed.collect()}
            rows = rows.withColumn("others", among([row["item"] for row in items if row["item"] in useful], "others"))
        rows = rows.where(F.size("others") > 0).join(mixed, "antecedent", "left_semi")
        rows = stored(rows.groupBy("antecedent", "others", "verdict").agg(F.sum("urls").alias("urls")), "url-items")
    rules = reduce(DataFrame.unionByName, lengths).where((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("confidence") > F.col("before")))
    return rules.select(F.array_sort("antecedent").alias("antecedent"), "verdict", "confidence", (F.col("hits") / total).alias("support"))


def judge_tokens(combinations: DataFrame, rules: DataFrame) -> DataFrame:
    """(known, mined_rule, verdict) of the best rule for each combination of tokens that one fits.

    The index lists a rule under the first of its tokens; a candidate fits if
    the combination has the others too.
    """
    index = rules.withColumn("token", F.col("antecedent")[0])
    found = combinations.select("known", F.explode("known").alias("token")).join(index, "token")
    found = found.where(F.size(F.array_except("antecedent", "known")) == 0)
    best = F.max(F.struct("confidence", "support", "antecedent", "verdict")).alias("best")
    return found.groupBy("known").agg(best).select("known", F.array_join("best.antecedent", " ").alias("mined_rule"), "best.verdict")


def judge_urls(pages: DataFrame, rules: dict[str, str] = URL_RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, mined_rule) for every row.

    rule is the listed rule that fits best, or null; then mined_rule tells the
    tokens that decided, or null where OTHERWISE holds. A null URL or one without
    `://` has an empty host and path and no tokens. Repeated rows are judged
    alike, an empty table gives an empty result, and other columns are not
    looked at.
    """
    url = F.col(url_column).cast("string")
    host, path = url_parts(url)
    parts = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("tokens", F.when(F.col("host") != "", url_tokens(F.col("url"), F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>")))
    listed = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    parts = parts.withColumn("listed", listed)

    judged = parts.where("listed IS NOT NULL").select("tokens", F.col("listed").alias("verdict"))
    items = telling_items(judged)
    mined = mine_rules(judged, items).collect()
    # A token stands for its item, so a URL needs only one member of each item of a rule.
    used = {item for rule in mined for item in rule["antecedent"]}
    item_of = {token: row["item"] for row in items if row["item"] in used for token in row["members"]}
    known = F.array_intersect("tokens", F.array(*map(F.lit, item_of)).cast("array<string>"))
    if item_of:
        names = F.create_map(*(F.lit(x) for pair in item_of.items() for x in pair))
        known = F.array_sort(F.array_distinct(F.transform(known, lambda token: names[token])))
    parts = parts.withColumn("known", known).withColumn("open", F.col("listed").isNull() & (F.size("known") > 0))
    mined = pages.sparkSession.createDataFrame(mined, "antecedent array<string>, verdict string, confidence double, support double")
    decided = judge_tokens(parts.where("open").select("known").distinct(), mined)
    # Pages that need no mined rule get keys of their own, which spreads them over the tasks of the join.
    own_key = F.array(F.xxhash64("page_id", "url").cast("string"))
    return parts.withColumn("known", F.when(F.col("open"), F.col("known")).otherwise(own_key)).join(decided, "known", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "verdict", F.lit(OTHERWISE)).alias("verdict"), "mined_rule")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of a table folder."""
    return judge_urls(read_table(spark, folder, "pages"))
