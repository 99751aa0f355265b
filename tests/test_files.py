"""Reading log files: compression, line endings, globs, bad bytes, empty input and overflow."""

from __future__ import annotations

import bz2
import gzip
import os
import random
import re
import tempfile

from conftest import lines_df
from fixtures import GOLDEN_LOG
from loglens.operators import ingest, traffic
from loglens.plans.iterate import scratch_path
from loglens.sources.files import land_log_files
from loglens.sources.lines import read_log_lines


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_plain_gzip_and_line_endings(spark):
    text = "\n".join(GOLDEN_LOG).encode()
    d = _folder()
    plain = _write(d, "a.log", text + b"\n")
    zipped = _write(d, "b.log.gz", gzip.compress(text + b"\n"))
    no_final = _write(d, "c.log", text)
    for path in (plain, zipped, no_final):
        assert sorted(r.value for r in read_log_lines(spark, path).collect()) == sorted(GOLDEN_LOG)
    crlf = _write(d, "d.log", "\r\n".join(GOLDEN_LOG).encode() + b"\r\n")
    got = sorted(r.value for r in read_log_lines(spark, crlf).collect())
    assert got == sorted(line + "\r" for line in GOLDEN_LOG)
    assert sorted(r.value for r in read_log_lines(spark, crlf, line_sep="\r\n").collect()) == sorted(GOLDEN_LOG)


def test_directory_glob_and_list(spark):
    text = ("\n".join(GOLDEN_LOG) + "\n").encode()
    d = _folder()
    a, b = _write(d, "x1.log", text), _write(d, "x2.log", text)
    assert read_log_lines(spark, d).count() == 24
    assert read_log_lines(spark, os.path.join(d, "x*.log")).count() == 24
    assert read_log_lines(spark, [a, b]).count() == 24


def test_latin1_byte_becomes_replacement_char(spark):
    d = _folder()
    path = _write(d, "l.log", b'h - - [01/Jul/1995:00:00:01 -0400] "GET /caf\xe9 HTTP/1.0" 200 1\n')
    got = ingest.parse_access_log(read_log_lines(spark, path)).collect()
    assert [r.endpoint for r in got] == ["/caf�"]


def test_empty_and_junk_inputs(spark):
    d = _folder()
    empty = _write(d, "e.log", b"")
    for lines in (read_log_lines(spark, empty), lines_df(spark, ["junk", ""])):
        assert [tuple(r) for r in ingest.parse_counts(lines).collect()] == [(0, lines.count())]
        logs = ingest.parse_access_log(lines)
        assert [tuple(r) for r in traffic.content_size_stats(logs).collect()] == [(None, None, None)]
        assert traffic.response_code_counts(logs).count() == 0


def test_mean_is_exact_and_truncates(spark):
    big = 'h - - [01/Jul/1995:00:00:01 -0400] "GET /a" 200 9223372036854775807'
    logs = ingest.parse_access_log(lines_df(spark, [big, big]))
    assert traffic.content_size_stats(logs).first().avg_size == 9223372036854775807
    small = [
        'h - - [01/Jul/1995:00:00:01 -0400] "GET /a" 200 -5',
        'h - - [01/Jul/1995:00:00:01 -0400] "GET /a" 200 2',
    ]
    assert traffic.content_size_stats(ingest.parse_access_log(lines_df(spark, small))).first().avg_size == -1


def test_landed_lines_are_numbered_within_their_file(spark):
    """Files read in many pieces, with every kind of line end, against a plain read of each."""
    rng, folder = random.Random(9), _folder()
    os.makedirs(os.path.join(folder, "www 1"))
    texts = {"empty": "", "blank": "\n", "open": "a\n\nb", "returns": "a\rb\r\nc\n\rd"}
    for name in ("long", "www 1/100%.log", "packed"):
        texts[name] = "".join(rng.choice(["é", "x" * 50, " ", "\n", "\r\n", "\r"]) for _ in range(3000))
    endings = {"packed": ".bz2", "open": ".gz"}
    for name, text in texts.items():
        pack = {".bz2": bz2.compress, ".gz": gzip.compress}.get(endings.get(name), bytes)
        _write(folder, name + endings.get(name, ""), pack(text.encode()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        landed = land_log_files(spark, folder, scratch_path(spark, "landed")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = set()
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        want |= {(os.path.join(folder, name), i + 1, line) for i, line in enumerate(lines if lines[-1] else lines[:-1])}
    assert {(r.file, r.line_no, r.value) for r in landed} == want and len(landed) == len(want)
    assert all(r.landed_at for r in landed)
