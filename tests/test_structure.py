"""Templates, networks, routes, related pages and erasure against plain counts, on made-up requests and stored ones."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict

from loglens import jobs
from loglens.operators.erasure import names_host, without_host
from loglens.operators.related import related_pages
from loglens.operators.routes import frequent_routes
from loglens.operators.structure import endpoint_templates, heavy_subnets, networks_of
from conftest import lines_df

RECORD = "host string, endpoint string, response_code int"
VIEW = "host string, file string, line_no bigint, year int, month int, day int, hour int, minute int, second int, endpoint string"


def plain_templates(paths, percent=1):
    total, templates = len(paths), {path: [] for path in paths}
    for level in range(max((path.count("/") + 1 for path in paths), default=0)):
        seen = Counter((tuple(templates[p]), p.split("/")[level]) for p in paths if p.count("/") >= level)
        for path, template in templates.items():
            if path.count("/") >= level:
                segment = path.split("/")[level]
                often = seen[tuple(template), segment] * 100 >= percent * total
                template.append(segment if segment == "" or often else "*")
    requests = Counter("/".join(templates[p]) for p in paths)
    return {(t, n, sum("/".join(x) == t for x in templates.values())) for t, n in requests.items()}


def test_templates(spark, small_tables):
    rng = random.Random(1)
    part = lambda: rng.choice(["a", "b", "*", "", f"x{rng.randrange(400)}"])
    made = ["/".join(["", *(part() for _ in range(rng.randrange(6)))]) for _ in range(3000)] + ["*", "", "/" * 500]
    found = endpoint_templates(spark.createDataFrame([("h", p + "?a/b", 200) for p in made], RECORD))
    assert {tuple(r) for r in found.collect()} == plain_templates(made)
    stored = jobs.access_requests_once(spark, small_tables)
    paths = [r.endpoint.split("?")[0] for r in stored.select("endpoint").collect()]
    assert {tuple(r) for r in endpoint_templates(stored).collect()} == plain_templates(paths)


def plain_networks(hosts, percent=1):
    own, found = list(hosts), set()
    for width in range(4):
        every = Counter((networks_of(h) or [None] * 4)[width] for h in hosts)
        left = Counter((networks_of(h) or [None] * 4)[width] for h in own)
        heavy = {n for n, c in left.items() if n and c * 100 >= percent * len(hosts)}
        found |= {(n, every[n], left[n]) for n in heavy}
        own = [h for h in own if (networks_of(h) or [None] * 4)[width] not in heavy]
    return found


def test_networks(spark, small_tables):
    assert networks_of("10.2.3.4") == ["10.2.3.4/32", "10.2.3.0/24", "10.2.0.0/16", "10.0.0.0/8"]
    assert networks_of("2001:DB8:5::0:1:0:0") == ["2001:db8:5::1:0:0/128", "2001:db8:5::/64", "2001:db8:5::/48", "2001:db8::/32"]
    assert networks_of("::ffff:1.2.3.4") == ["::ffff:102:304/128", "::/64", "::/48", "::/32"]
    assert [networks_of(h) for h in ("10.2.3", "010.2.3.4", "fe80::1%eth0", "a.example", "", None)] == [None] * 6
    rng = random.Random(2)
    for _ in range(2000):
        address = ipaddress.IPv6Address(sum(rng.choice([0, 0, rng.randrange(1 << 16)]) << 16 * i for i in range(8)))
        if address.ipv4_mapped is None:
            assert networks_of(address.exploded)[0] == f"{address.compressed}/128"
    hosts = [rng.choice(["10.1.1.1", "a.example", f"10.1.{rng.randrange(3)}.{rng.randrange(200)}", f"2001:db8:{rng.randrange(99)}::1"]) for _ in range(3000)]
    found = heavy_subnets(spark.createDataFrame([(h, "/", 200) for h in hosts], RECORD))
    assert {tuple(r) for r in found.collect()} == plain_networks(hosts)
    stored = jobs.access_requests_once(spark, small_tables)
    assert {tuple(r) for r in heavy_subnets(stored).collect()} == plain_networks([r.host for r in stored.select("host").collect()])


def test_routes(spark, monkeypatch):
    """Visits of made-up hosts, one of them without a pause, cut into small blocks."""
    monkeypatch.setattr("loglens.operators.routes.BLOCK", 7)
    rng, rows, visits = random.Random(3), [], []
    for host in range(60):
        minutes, line = 0, 0
        for _ in range(rng.randrange(1, 30) if host else 200):
            pause = rng.choice([1, 30, 31]) if host else 5
            minutes, line = minutes + pause, line + 1
            path = rng.choice(["/", "/a.html", "/b/", f"/{rng.randrange(9)}.htm"])
            if line == 1 or pause > 30:
                visits.append([])
            visits[-1].append(path)
            rows.append((f"h{host}", "f", line, 2026, 6, 1 + minutes // 1440, minutes // 60 % 24, minutes % 60, 0, path + "?x"))
        rows.append((f"h{host}", "f", 999, 2026, 6, 31, 0, 0, 0, "/"))
    long_enough = [v for v in visits if len(v) > 1]
    often = Counter()
    for views in long_enough:
        often.update({tuple(views[i:j]) for i in range(len(views)) for j in range(i + 2, len(views) + 1)})
    least = max(2, len(long_enough) / 100)
    want = {(" ".join(r), len(r), n, n / len(long_enough)) for r, n in often.items() if n >= least}
    rng.shuffle(rows)
    found = frequent_routes(spark.createDataFrame(rows, VIEW)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_related_pages_with_crawlers(spark):
    rng = random.Random(4)
    pages = [f"/{i}.html" for i in range(40)]
    visits = [("c1", p) for p in pages] + [("c2", p) for p in pages[:35]] + [("c3", p) for p in pages[5:]]
    visits += [(f"h{rng.randrange(30)}", rng.choice(pages[:20])) for _ in range(80)] + [("h1", "/x.gif"), ("lone", "/lone/")]
    of = defaultdict(set)
    for host, page in visits:
        if not page.endswith("gif"):
            of[page].add(host)
    want = set()
    for page in of:
        near = sorted((-len(of[page] & of[q]) / len(of[page] | of[q]), q) for q in of if q != page and of[page] & of[q])
        want |= {(page, i + 1, q, len(of[page] & of[q]), -s) for i, (s, q) in enumerate(near[:5])}
    found = related_pages(spark.createDataFrame([(h, p, 200) for h, p in visits * 2] + [("h2", "/lone/", 404)], RECORD))
    assert {tuple(r) for r in found.collect()} == want


def test_host_is_erased_wherever_it_is_named(spark):
    host = "a-b.example"
    named = [host, "x A-B.example.", "(a-b.EXAMPLE)", "é" + host, "http://a-b.example/", "a-b.example..x", "a", "A-b.ex"]
    others = ["xa-b.example", "w.a-b.example", "a-b.example.org", "a-b.example-x", "a-bxexample", "-a-b.example", "a-b.example_", "", "b.example", "a-b.exs"]
    lines = lines_df(spark, [*named, *others, None])
    assert {r.value for r in without_host(lines, host).collect()} == {*others, None}
    assert without_host(lines, host).where(names_host(lines["value"], host)).count() == 0
