"""URL rules mined from judged URLs, against a count of all combinations. All URLs are made up for the tests."""

import re
import time
from itertools import combinations

from shoplake.llm import url_filters
from shoplake.llm.url_filters import judge_urls, mine_rules, telling_items


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    words = ["red", "blue", "tin", "oak", "elm"]
    rows = []
    for i in range(400):
        tokens = [w for k, w in enumerate(words) if (i * (k + 3) // 7) % (k + 2) == 0] + ["always"]
        rows.append((tokens, "block" if {"red", "tin"} <= set(tokens) or "elm" in tokens and i % 9 else "allow"))
    judged = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    items = telling_items(judged)
    assert sorted(row["item"] for row in items) == sorted(["always", *words])

    good = {}
    for size in range(1, 7):
        for some in combinations(sorted(["always", *words]), size):
            found = [verdict for tokens, verdict in rows if set(some) <= set(tokens)]
            for verdict in ("allow", "block"):
                hits = found.count(verdict)
                if hits >= max(5, 0.01 * len(rows)) and hits >= 0.8 * len(found):
                    good[some, verdict] = hits / len(found)
    needed = {key: value for key, value in good.items()
              if not any(good.get((tuple(x for x in key[0] if x != part), key[1]), 0) >= value for part in key[0])}
    mined = {(tuple(r.antecedent), r.verdict): r.confidence for r in mine_rules(judged, items).collect()}
    assert mined.keys() == needed.keys() and all(abs(mined[key] - needed[key]) < 1e-9 for key in needed)


def test_a_repeated_url_of_forty_segments_ends_soon(spark):
    long = "http://bad.net/" + "/".join(f"part-{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    other = [re.sub("part-" + chr(97 + i % 26) + "a", "gone", long) for i in range(20)]
    urls = [long] * 40 + other + [f"http://fine.org/fr/{i}" for i in range(60)] + [long.replace("bad.net", "new.info"), "http://new.info/x"]
    begin = time.time()
    got = {r.page_id: r for r in judge_urls(pages(spark, urls)).collect()}
    assert time.time() - begin < 60
    assert [got[i].verdict for i in (0, 41, 61, 120, 121)] == ["block", "block", "allow", "block", "allow"]
    assert got[120].rule is None and got[120].mined_rule and got[121].mined_rule is None


def test_one_member_of_an_item_is_enough(spark):
    urls = [f"http://bad.net/spam/offer/{i}" for i in range(50)] + [f"http://fine.org/fr/{i}" for i in range(50)]
    got = judge_urls(pages(spark, [*urls, "http://new.info/spam", "http://new.info/offer", "http://new.info/fr"])).collect()
    assert [r.verdict for r in sorted(got, key=lambda r: r.page_id)[-3:]] == ["block", "block", "allow"]


def test_odd_rows(spark):
    urls = [None, "", "no address", "://", "http://", "HTTP://BAD.NET/", "http://a.net/" + "x/" * 50_000, "http://a.net/?q=1&q=2#f"] * 2
    got = judge_urls(pages(spark, urls)).collect()
    assert len(got) == len(urls) and all(r.verdict in ("allow", "block") for r in got)
    assert [(r.host, r.rule) for r in sorted(got, key=lambda r: r.page_id)[:6]] == [("", None)] * 5 + [("bad.net", "net/")]
    assert judge_urls(pages(spark, urls).limit(0)).count() == 0 and url_filters.OTHERWISE == "allow"


def test_every_token_of_a_url_can_decide(spark):
    # Eight words are in every blocked URL and seven of them in the others, so each tells more than "left" or "right" alone.
    rows = []
    for i in range(160):
        left, right = i % 2 == 0, i // 2 % 2 == 0
        words = [f"word-{k}" for k in range(8) if left == right or k != i // 4 % 8]
        rows.append((words + ["left"] * left + ["right"] * right, "block" if left == right else "allow"))
    judged = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    items = telling_items(judged)
    assert {row["item"] for row in items[8:]} == {"left", "right"}
    mined = {(tuple(r.antecedent), r.verdict): r.confidence for r in mine_rules(judged, items).collect()}
    assert mined.get((("left", "right"), "block")) == 1.0
