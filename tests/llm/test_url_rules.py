"""Rules for urls, and trust that links carry, against a plain power iteration."""

from __future__ import annotations

import pytest

from loglens.llm.url_rules import judge_urls, spread_trust

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_rules(spark):
    cases = [
        ("http://a.example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://net/x", "net", "/x", "net/", "block"),
        ("https://x.net", "x.net", "", None, "allow"),  # no rule fits an empty path, and half of what its site links to is trusted
        ("x://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("x://example.com/de/a#b", "example.com", "/de/a", "example.com/de/", "block"),
        ("a://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", "allow"),
        ("b.net/en", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], None, "x") for i, c in enumerate(cases)], "page_id int, url string, html string, host string")
    got = judge_urls(pages, RULES)
    assert got.columns == ["page_id", "url", "html", "host", "path", "rule", "verdict"]
    assert [tuple(r)[1:2] + tuple(r)[3:] for r in got.orderBy("page_id").collect()] == cases
    assert judge_urls(pages.limit(0), RULES).count() == 0 and judge_urls(pages, []).count() == len(cases)


def test_hosts_that_link_to_blocked_hosts(spark):
    link = lambda *hosts: "".join(f"<a HREF = '//{h}/p'>x</a><a href=/own>y</a>" for h in hosts)
    rows = [
        ("http://bad.net/", ""), ("http://good.org/fr/", link("fine.io")), ("http://farm.io/", link("bad.net", "fine.io")),
        ("http://fine.io/", ""), ("http://www.fine.io/", None), ("http://alone.io/", link("alone.io")),
    ]
    verdicts = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(rows, "url string, html string"), RULES).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"bad.net", "farm.io"}


def test_ranks_match_a_power_iteration(spark):
    links = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3), ("b", "d", 1)]
    seeds = [("a", 1.0, 0.0), ("c", 0.5, 0.0), ("d", 0.0, 1.0), ("x", 0.0, 0.25)]
    got = spread_trust(
        spark.createDataFrame(links, "source string, target string, links bigint"),
        spark.createDataFrame(seeds, "host string, trusted double, blocked double"),
        damping=0.85,
        tolerance=1e-4,
    )

    def rank(edges, chosen):
        now = start = {h: 0.15 * weight for h, weight in chosen.items()}
        for _ in range(100):
            now, before = dict(start), now
            for a, b, n in edges:
                now[b] = now.get(b, 0) + 0.85 * before.get(a, 0) * n / sum(e[2] for e in edges if e[0] == a)
        return now

    trust, distrust = rank(links, {"a": 1, "c": 0.5}), rank([(b, a, n) for a, b, n in links], {"d": 1, "x": 0.25})
    for r in got.collect():
        assert (r.trust, r.distrust) == (pytest.approx(trust.get(r.host, 0), abs=1e-3), pytest.approx(distrust.get(r.host, 0), abs=1e-3))


def test_subdomains_share_their_reputation(spark):
    """A host that would be allowed for its own pages is blocked in the company of bad ones, though the site has no page."""
    urls = [f"http://h{i}.farm.example.com/de/" for i in range(6)] + ["http://new.farm.example.com/de/"]
    urls += [f"http://{host}/{i}" for host in ("new.farm.example.com", "x.fine.example.com", "new.other.org") for i in range(3)]
    pages = spark.createDataFrame([(u, "<a href=/own>") for u in urls], "url string, html string")
    blocked = lambda **how: {r.host for r in judge_urls(pages, RULES, **how).where("rule is null and verdict = 'block'").collect()}
    assert blocked() == {"new.farm.example.com"} and blocked(links=False) == set()
