"""Mining rules from URL tokens. The URLs and verdicts are made up for the tests."""

import time

from isotherm.llm.url_rules import ALLOW, BLOCK, judge_urls, mine_rules


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "tokens array<string>, verdict string")


def test_tokens_that_come_together_are_mined_as_one(spark):
    shared = [f"word{n}" for n in range(30)]
    rows = [([*shared, f"page{n}", "ads" if n % 4 == 0 else "news"], BLOCK if n % 4 == 0 else ALLOW) for n in range(400)]
    begun = time.monotonic()
    mined = mine_rules(_labelled(spark, rows))
    assert time.monotonic() - begun < 30
    assert {mined.names[t] for t in shared} == {"word0"}
    assert {(tuple(tokens), verdict) for tokens, verdict, _ in mined.rules} == {(("ads",), BLOCK), (("news",), ALLOW)}


def test_rules_equal_counting_by_hand(spark):
    rows = [(["a", "b", "c"], BLOCK)] * 9 + [(["a", "b"], ALLOW)] + [(["d", "e"], ALLOW)] * 5 + [(["c"], ALLOW), ([], ALLOW)]
    mined = mine_rules(_labelled(spark, [*rows, (None, BLOCK), (["a"], None)]), min_support=0.2)
    assert mined.names == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d"}
    # "c" alone blocks in 9 of 10, as "a" does; both together in 9 of 9.
    want = {(("a",), BLOCK, 0.9), (("c",), BLOCK, 0.9), (("a", "c"), BLOCK, 1.0), (("d",), ALLOW, 1.0)}
    assert {(tuple(sorted(t)), v, round(c, 6)) for t, v, c in mined.rules} == want
    assert mine_rules(_labelled(spark, [])).rules == []


def test_mined_rules_judge_what_no_curated_rule_fits(spark):
    rules = {"good.org/": ALLOW, "bad.com/": BLOCK}
    urls = [f"http://good.org/news/{n}" for n in range(20)] + [f"http://bad.com/casino/bonus/{n}" for n in range(20)]
    urls += ["http://other.net/bonus", "http://other.net/news", "http://other.net/x", None, "http://a.net/" + "bonus/" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [got[n].verdict for n in range(40, 45)] == [BLOCK, ALLOW, ALLOW, ALLOW, BLOCK]
    assert all(got[n].rule is None for n in range(40, 45))
    assert got[42].mined_rule is None and got[40].mined_rule is not None
    assert judge_urls(pages.limit(0), rules).count() == 0
