"""URL verdicts: rules by hand-worked cases, the models by held-out made-up URLs."""

from __future__ import annotations

import random

from ordertrail.llm.urls import filter_urls

SCHEMA = "page_id long, url string, html string, host string, grams string"


def verdicts(spark, urls, **options):
    rows = [(i, u, None, "x", "y") for i, u in enumerate(urls)]
    return {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_rules(spark):
    cases = [
        ("https://A.Example.ORG/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.com/fr/", "b.com", "/fr/", "com/fr/", "allow"),
        ("http://b.com/de/x", "b.com", "/de/x", "com/de/", "block"),
        ("http://org", "org", "", None, None),
        ("http://x.org?/es/", "x.org", "", None, None),
        ("no scheme/org/", "", "", None, None),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://é.com/fr/" + "a" * 20000 + "\n://", "é.com", "/fr/" + "a" * 20000 + "\n:", None, None),
    ]
    got = verdicts(spark, [c[0] for c in cases])
    for i, (_, host, path, rule, verdict) in enumerate(cases[:-1]):
        row = got[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict is None or row.verdict == verdict
    assert got[len(cases) - 1].rule == "com/fr/" and got[len(cases) - 1].host == "é.com"
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_models_tell_unlisted_urls(spark):
    rng = random.Random(5)
    good = lambda: "".join(rng.choice("aeiou") + rng.choice("lmnr") for _ in range(6))
    bad = lambda: "".join(rng.choice("xzqkw") for _ in range(12))
    urls = [f"http://good.test/{good()}" for _ in range(200)] + [f"http://bad.test/{bad()}" for _ in range(200)]
    urls += [f"http://other.test/{good()}" for _ in range(50)] + [f"http://other.test/{bad()}" for _ in range(50)]
    got = verdicts(spark, urls, rules=(("allow", "good.test/"), ("block", "bad.test/")))
    right = sum(got[i].verdict == ("allow" if i < 450 else "block") for i in range(400, 500))
    assert right >= 95


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
