"""Verdicts on web addresses, with addresses and rules made up for the test."""

import random
import re

import pytest

from innsight.llm.url_filter import fit_url_model, judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/1", "allow"), ("com", "/bad", "block"), ("b.com", "", "allow"), ("com", "/bad", "allow")]


def made_up_addresses(n, seed):
    """Sites to block have long hyphenated names with digits and many parameters."""
    draw, out = random.Random(seed), []
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(3, 7)))
    for _ in range(n):
        blocked = draw.random() < 0.4
        host = "-".join(word() + str(draw.randint(0, 99)) for _ in range(3)) if blocked else word()
        out.append((f"http://{host}.{draw.choice(['com', 'net'])}/{word()}" + (f"?{word()}=1&{word()}=2" if blocked else ""), int(blocked)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_addresses(600, 1) + [("http://unlabelled.com", None), (None, 0)]
    return fit_url_model(spark.createDataFrame(rows, "url string, blocked int"), trees=5, depth=3)


def expected(url):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_longest_rule_decides(spark, model):
    urls = [None, "", "no address", "http://", "http://ORG/", "http://org", "http://x.a.org/x/12", "http://a.org/x/?q", "http://ba.org/x/", "https://É.B.com/bad/1?u=http://org/",
            "http://c.com/bad", "http://c.com/BAD", "http://com/bad#x", "http://a.org:80/", "x\ny://a.org/x/\n", "http://....../bad", "http://a.org/x/1", "http://" + "a." * 5000 + "org/" + "x" * 20000]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "h", "f", 1.0) for i, u in enumerate(urls + urls[:2])], "page_id long, url string, host string, features string, prediction double")
    rows = {r.page_id: r for r in judge_urls(pages, rules, model).collect()}
    assert len(rows) == len(urls) + 2
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if rule else rows[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), rules, model).count() == 0


def test_model_judges_new_addresses(spark, model):
    new = made_up_addresses(400, 2)
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(new)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    rows = judge_urls(pages, none, model).collect()
    assert sum((r.verdict == "block") == bool(new[r.page_id][1]) for r in rows) >= 0.95 * len(new)
    assert all(r.rule is None and 0 <= r.blocked_chance <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError):
        fit_url_model(spark.createDataFrame([("http://a.com", None)], "url string, blocked int"))
