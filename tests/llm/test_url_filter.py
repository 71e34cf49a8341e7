"""Rules against a plain Python reading, and the models on made-up hosts without a rule."""

import random
import re

from tripyard.llm.url_filter import RULES, judge_urls


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


ODD = [None, "", "no scheme.net/", "http://", "http://NET/", "https://A.Example.NET/en/x?y#z", "http://example.net", "x://dotnet/",
       "http://example.net/EN/", "http://a.org/fr/?q", "http://a.org/fr", "http://ÀB.net/é", "ftp://a.example.com/de/1://b.net/",
       "http://a.net\n/x", "http://b.example.org?x=/fr/", "http://u:p@x.net:80/"]


def test_rules_and_models(spark):
    rng = random.Random(2)
    good, bad = ["garden", "library", "school", "museum"], ["pillz", "casinoz", "xxwin", "freecash"]
    urls = [f"http://{rng.choice(good)}{rng.randrange(99)}.org/fr/{rng.choice(good)}" for _ in range(300)]
    urls += [f"http://{rng.choice(bad)}{rng.randrange(99)}.net/{rng.choice(bad)}" for _ in range(300)]
    free = [(f"http://{rng.choice(kind)}{i}.info/{rng.choice(kind)}", want) for i in range(50) for kind, want in ((good, "allow"), (bad, "block"))]
    every = ODD + urls + [u for u, _ in free] + urls[:3]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(every)], "page_id long, url string, verdict string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(every)
    for i, url in enumerate(every):
        r = rows[i]
        assert (r.host, r.path, r.rule) == by_hand(url)
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    wanted = dict(free)
    assert sum(rows[i].verdict != wanted[u] for i, u in enumerate(every) if u in wanted) <= 3


def test_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.info/"), (None, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0
