"""Counts the tokens that a SentencePiece model gives each text, without moving any words between tasks.

The token counts of the most frequent words travel to every worker as one small table; each worker
encodes the rest with the library and remembers them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.pieces import CACHE_LENGTH, SPACE, text_parts


class PartCounter:
    """Token counts of the parts of a text, with a bounded memory of those seen."""

    def __init__(self, model: bytes, cache_parts: int = 400_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cache: dict[str, int] = {}
        self.cache_parts = cache_parts

    def count(self, part: str) -> int:
        """The library puts a space in front of any text, so a part that starts with one goes without it."""
        known = self.cache.get(part)
        if known is None:
            if part == SPACE:
                known = 1
            elif part[0] == SPACE:
                known = len(self.library.encode(part[1:]))
            else:
                known = len(self.library.encode("\n" + part)) - 2
            if len(part) <= CACHE_LENGTH:
                if len(self.cache) >= self.cache_parts:
                    self.cache.clear()
                self.cache[part] = known
        return known


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PartCounter:
    """One counter, with its cache, serves all tasks of a worker."""
    return PartCounter(model)


def frequent_parts(docs: DataFrame, model: bytes, text: str, sample_rows: int, size: int) -> dict[str, int]:
    """Token counts of the size most frequent words of sample_rows short documents; they only save time."""
    sample = docs.select(F.col(text).alias("text")).where(F.octet_length("text") < 20_000).take(sample_rows)
    seen = Counter(p for r in sample for p in text_parts(r.text) if len(p) <= CACHE_LENGTH)
    counter = PartCounter(model)
    return {p: counter.count(p) for p, _ in seen.most_common(size)}


def count_tokens(
    docs: DataFrame, model: bytes, *, text: str = "text", limit: int = 4096, sample_rows: int = 1000, table_size: int = 20_000
) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens (without begin and end) and over_limit (n_tokens > limit).

    They replace columns of the same name. A null text counts as empty and has no tokens. sample_rows and
    table_size bound the table of frequent words that each worker gets; they don't change any count.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_parts(docs, model, text, sample_rows, table_size))

    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent, rest = table.value, _counter(model)
        for texts in batches:
            counts = []
            for x in texts:
                parts = text_parts(x.as_py() or "")
                found = list(map(frequent.get, parts))
                missed = [p for p, n in zip(parts, found) if n is None]
                counts.append(sum(filter(None, found)) + sum(map(rest.count, missed)))
            yield pa.array(counts, pa.int64())

    counted = F.arrow_udf(tokens, "bigint")(F.col(text))
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": counted}).withColumn("over_limit", F.col("n_tokens") > limit)
