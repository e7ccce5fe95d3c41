"""Web addresses judged by rules and vocabulary."""

from __future__ import annotations

import re

from clicktally.llm.queries import URL_RULES, judged_urls
from clicktally.llm.url_filter import VOCABULARY, judge_urls
from clicktally.sources.tables import read_table


def by_hand(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if re.search(rf"(^|\.){re.escape(h)}$", host) and path.startswith(p)]
    words = set(re.findall("[a-z0-9]+", (url or "").lower()))
    weight = sum(VOCABULARY.get(w, 0) for w in words)
    _, rule, verdict = max(fits, default=(0, None, "block" if weight >= 1 else "allow"))
    return host, path, rule, verdict


def test_all_pages(spark, medium):
    urls = {r.page_id: r.url for r in read_table(spark, medium, "pages").collect()}
    rows = judged_urls(spark, medium).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {k: by_hand(v) for k, v in urls.items()}
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}


def test_odd_addresses(spark):
    urls = [None, "", "nothing", "http://", "HTTP://A.ORG", "http://cheap.org?casino", "http://cheap.org/PILLS#a/b", "http://cheapest.org/pills", "http://x.org/cheap-cheap", "http://casino.org", "http://com", "http://com/", "http://x.org/search?q=Casino", "x.org/casino", "http://x.org/a#free-pills", "http://x.org/?q=casinos"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert [i for i, r in rows.items() if r.verdict == "block"] == [5, 6, 9, 12, 13, 14]
    assert rows[4].host == "a.org" and rows[10].rule is None and rows[11].rule == "com/"
    assert judge_urls(pages.limit(0)).count() == 0
