import re

import pytest

from tablewright.llm import jobs, url_rules


def judged(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[2] if fits else None, max(fits)[3] if fits else default


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_page_is_judged(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = jobs.read(spark, base, "pages").collect()
    got = sorted((tuple(r)[:5] for r in jobs.url_verdicts(spark, base).collect()), key=repr)
    assert got == sorted(((p["page_id"], *judged(p["url"], jobs.URL_RULES)) for p in pages), key=repr)
    assert {r[4] for r in got} == {"allow", "block"}


#: Made up: hosts that only start or end alike, odd urls, nested and crossing rules.
HOSTS = ["com", "a.com", "b.a.com", "ba.com", "a.comb", "a-b.com", "x.b.a.com", "A.COM", "a.com:80", "com.a", "", "a..com", "é.com",
         "com\x01evil", "com\x01a", "com\x02a", "a\x01b", "c.a\x01b", "a\x01b\x01c", "net\x01a.com"]
PATHS = ["", "/", "/x", "/x/y?z=/w", "#/x", "?/x", "/X", "\n/x"]
RULES = [("a.com", "", "block"), ("com", "/x", "allow"), ("b.a.com", "/x/", "block"), ("b.a.com", "/", "allow"),
         ("a", "/", "block"), ("com", "/x", "allow"), ("", "/", "block"), ("é.com", "/", "block"),
         ("a\x01b", "/", "allow"), ("a\x01b\x01c", "/", "allow")]


def test_nested_rules(spark):
    urls = [f"{s}{h}{p}" for s in ("http://", "x", "://", "a://b://") for h in HOSTS for p in PATHS] + [None, "", "http://"]
    pages = spark.createDataFrame([(u, "kept", 7) for u in urls], "url string, other string, rule int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge(pages, rules, "block")
    assert got.columns == ["url", "other", "host", "path", "rule", "verdict"]
    found = sorted(((r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()), key=repr)
    assert found == sorted(((u, *judged(u, RULES, "block")) for u in urls), key=repr)
    assert {r["verdict"] for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
