"""Quality rules for texts, and verdicts on whole hosts by how often their texts fail them.

All of it is built-in Spark expressions. A host with few texts says little about itself, so its share of
failures is drawn towards that of all hosts, by a beta prior fitted to how much hosts differ.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.rows import look_up, packed
from loglens.plans.iterate import Checkpointer

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in runs of so many words that occur twice or more, the first time included."""
    runs = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window)))
    )
    same = lambda run, runs, at: F.coalesce(F.get(runs, at)["run"] == run["run"], F.lit(False))
    shared = lambda runs: F.filter(runs, lambda run, at: same(run, runs, at - 1) | same(run, runs, at + 1))
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda start, at: F.least(F.coalesce(F.get(starts, at + 1) - start, F.lit(window)), F.lit(window))),
        F.lit(0),
        lambda total, n: total + n,
    )
    in_order = lambda found: F.array_sort(F.transform(found, lambda run: run["at"]))
    count = lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
        _let(
            F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))),
            lambda ordered: _let(in_order(shared(ordered)), covered),
        )
    )
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) >= window, _let(hashes, lambda h: _let(runs(h), count))).otherwise(0)


def text_counts(text: Column) -> Column:
    """The COUNTS of a text and n_lines, its lines with a word, as a struct; a null text has no words.

    word_chars are the characters in words, n_symbols those of #*$%&|<>, n_dup_lines the lines with a word that
    equal an earlier line, and n_repeat_words the words inside runs of eight that the text repeats.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    counts = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
    )
    return _let(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), counts)


#: Conditions on the counts and n_lines that reject the text itself.
BASE_RULES = ["n_words < 20", "100 * n_repeat_words > 30 * n_words"]
#: Conditions that, with the others, count against the host only: many symbols, repeated lines, odd words.
HOST_RULES = ["10 * n_symbols > n_words", "10 * n_dup_lines > 3 * n_lines", "word_chars not between 2 * n_words and 12 * n_words"]


def host_rates(hosts: DataFrame) -> DataFrame:
    """Adds rate to a table (host, docs, failed): the share of failures after shrinking it towards that of all.

    The prior is a beta distribution whose mean is the overall share and whose spread is what remains of the
    differences between hosts after those that chance explains (method of moments). Hosts that differ no
    more than by chance all get the overall share.
    """
    sums = hosts.agg(F.sum("docs").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    if not sums.n or not 0 < sums.failed < sums.n:
        return hosts.withColumn("rate", F.col("failed") / F.col("docs"))
    mean = sums.failed / sums.n
    apart = F.sum(F.col("docs") * F.pow(F.col("failed") / F.col("docs") - mean, 2)).alias("apart")
    found = hosts.agg(apart, F.sum(F.col("docs") * F.col("docs").cast("double") / sums.n).alias("even")).first()
    spread = sums.n - found.even - (sums.hosts - 1)
    alike = (found.apart / (mean * (1 - mean)) - (sums.hosts - 1)) / spread if spread > 0 else 0.0
    if alike <= 0:
        return hosts.withColumn("rate", F.lit(mean))
    weight = 1 / min(alike, 1.0) - 1
    return hosts.withColumn("rate", (F.col("failed") + weight * mean) / (F.col("docs") + weight))


def judge_by_host(
    docs: DataFrame,
    *,
    text: str = "text",
    host: str = "source",
    limit: float = 0.5,
    base_rules: Sequence[str] = BASE_RULES,
    host_rules: Sequence[str] = HOST_RULES,
    keep_text: bool = True,
) -> DataFrame:
    """Adds the text's COUNTS, base_failed, host_rate and kept to each document.

    They replace columns of the same name. A document is kept if it passes the base rules and its host's
    shrunken share of documents that fail any rule is at most the limit. Documents without a host have no
    host_rate and are judged alone. A null text counts as empty, and so as too short. The counted rows
    are stored once; without keep_text, the texts are left out.
    """
    cut = Checkpointer(docs.sparkSession).cut
    any_of = lambda rules: F.expr(" or ".join(f"({rule})" for rule in rules) or "false")
    counted = packed(docs, host=host, text=text).select("row", "host", text_counts(F.col("text")).alias("counts"))
    added = [*COUNTS, "base_failed", "host_rate", "kept"]
    own = [F.col(f"row.`{c}`") for c in docs.columns if keep_text or c != text]
    rows = counted.select(F.struct(*own).alias("row"), "host", "counts.*")
    rows = cut(rows.withColumns({"base_failed": any_of(base_rules), "failed": any_of([*base_rules, *host_rules])}))
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("docs"), F.count_if("failed").alias("failed"))
    rates = cut(host_rates(cut(hosts)).select("host", F.col("rate").alias("host_rate")))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit)
    found = look_up(rows, rates, "host").withColumn("kept", kept)
    names = [c for c in docs.columns if c not in added and (keep_text or c != text)]
    whole = [F.col(c).cast("bigint").alias(c) for c in COUNTS]
    return found.select(*(F.col(f"row.`{c}`") for c in names), *whole, "base_failed", "host_rate", "kept")
