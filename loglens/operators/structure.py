"""What the traffic is made of: kinds of pages by endpoint template, and the networks that it comes from."""

from __future__ import annotations

import ipaddress
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.plans.iterate import Checkpointer

# Templates ------------------------------------------------------------------------


def _template(segments: Column, frequent: list[str]) -> Column:
    """The segments joined by '/', with those that aren't empty or frequent where they stand written as '*'."""
    known = F.array(*map(F.lit, frequent)).cast("array<string>")

    def extend(before: Column, segment: Column) -> Column:
        whole = F.concat(before, F.lit("/"), segment)
        return F.when((segment == "") | F.array_contains(known, whole), whole).otherwise(F.concat(before, F.lit("/*")))

    return F.aggregate(segments, F.lit(""), extend)


def endpoint_templates(logs: DataFrame, percent: int = 1) -> DataFrame:
    """Requests and different paths by template, such as '/item/*'.

    A path's segments stay as written while at least so many percent of all requests share the template up to
    there and the segment; others become '*'. Paths are counted once. Each level of segments then takes one
    aggregation of these counts, of which at most 100 / percent rows reach the driver; levels that too few
    requests reach need none.
    """
    path = F.substring_index("endpoint", "?", 1)
    paths = logs.groupBy(path.alias("path")).agg(F.count("*").alias("n"))
    paths = Checkpointer(logs.sparkSession).cut(paths.withColumn("segments", F.split("path", "/", -1)))
    lengths = {r.size: r.n for r in paths.groupBy(F.size("segments").alias("size")).agg(F.sum("n").alias("n")).collect()}
    total = sum(lengths.values())
    frequent: list[str] = []
    level = 0
    while 100 * (left := sum(n for size, n in lengths.items() if size > level)) >= percent * total and left:
        before = _template(F.slice("segments", 1, level), frequent) if level else F.lit("")
        longer = paths.where(F.size("segments") > level).select(F.concat(before, F.lit("/"), F.get("segments", F.lit(level))).alias("start"), "n")
        counts = longer.groupBy("start").agg(F.sum("n").alias("n"))
        frequent += [r.start for r in counts.where(F.col("n") * 100 >= percent * total).collect()]
        level += 1
    template = F.substring(_template(F.col("segments"), frequent), 2, 1 << 30)
    return paths.groupBy(template.alias("template")).agg(F.sum("n").alias("requests"), F.count("*").alias("paths"))


# Networks -------------------------------------------------------------------------

#: Bits of the networks that an address is counted in, from the narrowest to the widest.
NETWORK_BITS = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def _spelled(network: ipaddress.IPv4Network | ipaddress.IPv6Network) -> str:
    """The shortest spelling of a network: zeros of an IPv6 address are cut at their longest run, and no part is dotted."""
    if network.version == 4:
        return str(network)
    text = ":".join(f"{int(part, 16):x}" for part in re.findall("....", f"{int(network.network_address):032x}"))
    longest = max(re.findall(r"\b0(?::0)+\b", text), key=len, default=None)
    if longest:
        text = re.sub(rf":?\b{longest}\b:?", "::", text, count=1)
    return f"{text}/{network.prefixlen}"


def networks_of(host: str | None) -> list[str] | None:
    """The networks of a host that is an address, from the narrowest to the widest."""
    try:
        address = ipaddress.ip_address(host or "")
    except ValueError:
        return None
    if getattr(address, "scope_id", None):
        return None
    return [_spelled(ipaddress.ip_network((address, bits), strict=False)) for bits in NETWORK_BITS[address.version]]


def heavy_subnets(logs: DataFrame, percent: int = 1) -> DataFrame:
    """Networks from which at least so many percent of all requests come that lie in no narrower network of this kind.

    Requests are counted by host once; each of the four widths then takes one aggregation of these counts. At
    most 100 / percent networks of a width qualify, so their names can go back into the next query.
    """

    def networks(hosts: pa.Array) -> pa.Array:
        return pa.array([networks_of(host) for host in hosts.to_pylist()], pa.list_(pa.string()))

    cut = Checkpointer(logs.sparkSession).cut
    hosts = cut(logs.groupBy("host").agg(F.count("*").alias("n")))
    total = hosts.agg(F.sum("n")).first()[0] or 0
    left = cut(hosts.select(F.arrow_udf(networks, "array<string>")("host").alias("networks"), "n").where("networks is not null"))
    own, found = F.col("n"), []
    for width in range(4):
        network = F.get("networks", F.lit(width))
        counts = left.groupBy(network.alias("network")).agg(F.sum("n").alias("requests"), F.sum(own).alias("own_requests"))
        heavy = counts.where((F.col("own_requests") * 100 >= percent * total) & (F.col("own_requests") > 0)).collect()
        own = F.when(network.isin([r.network for r in heavy]), 0).otherwise(own)
        found += map(tuple, heavy)
    return logs.sparkSession.createDataFrame(found, "network string, requests bigint, own_requests bigint")
