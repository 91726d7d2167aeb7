"""URL filtering against a sorted array of digests.

Each rule has a host and a path prefix and fits its host with all subdomains.
The rules become one file: their 64-bit xxhash digests in ascending order, and
their full strings. Workers map the file into memory, look up all keys of a
batch of URLs by one vectorised binary search, and compare the stored strings of
what they find, so that equal digests of unequal strings decide nothing.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pick, python_stage
from tidemark.session import shared_folder, write_shared_file

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for URLs under ``host`` whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def _digests(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in texts), np.uint64, len(texts))


def build_index(rules: Sequence[Rule]) -> bytes:
    """The file of ``rules``: header, sorted digests, string offsets, strings.

    Of rules with the same host and path the last one counts.
    """
    kept = list({r.text: r for r in rules}.values())
    digests = _digests([r.text for r in kept])
    order = np.argsort(digests, kind="stable")
    texts = [f"{kept[i].verdict[0]}{kept[i].text}".encode() for i in order]
    header = json.dumps({"rules": len(kept), "paths": sorted({len(r.path) for r in kept}),
                         "labels": max((r.host.count(".") + 1 for r in kept), default=0)}).encode()
    header += b" " * (-len(header) % 8)
    offsets = np.cumsum([0, *map(len, texts)]).astype(np.int64)
    return b"".join([struct.pack("<q", len(header)), header, digests[order].tobytes(),
                     offsets.tobytes(), *texts])


class Index:
    """A rule file mapped into memory; only the pages that are probed get loaded."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        start = 8 + struct.unpack_from("<q", self.data)[0]
        header = json.loads(self.data[8:start])
        n, self.paths, self.labels = header["rules"], header["paths"], header["labels"]
        self.digests = np.frombuffer(self.data, np.uint64, n, start)
        self.offsets = np.frombuffer(self.data, np.int64, n + 1, start + 8 * n)
        self.strings = start + 8 * (2 * n + 1)

    def _stored(self, at: int) -> tuple[str, str]:
        a, b = self.offsets[at], self.offsets[at + 1]
        text = self.data[self.strings + a:self.strings + b].decode()
        return text[1:], "allow" if text[0] == "a" else "block"

    def judge(self, hosts: Sequence[str], paths: Sequence[str]) -> list[tuple[str, str] | None]:
        """The longest fitting rule and its verdict for each URL, or None."""
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        keys, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.rsplit(".", self.labels)[-self.labels:]  # no rule has more
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                for n in self.paths:
                    if n <= len(path):
                        keys.append(suffix + path[:n])
                        owners.append(i)
        if not keys or not len(self.digests):
            return found
        digests = _digests(keys)
        at = np.searchsorted(self.digests, digests)
        inside = at < len(self.digests)
        hits = np.flatnonzero(inside & (self.digests[np.where(inside, at, 0)] == digests))
        for k in hits:
            row = at[k]
            while row < len(self.digests) and self.digests[row] == digests[k]:
                text, verdict = self._stored(row)
                best = found[owners[k]]
                if text == keys[k] and (best is None or len(text) > len(best[0])):
                    found[owners[k]] = text, verdict
                row += 1
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if null or without ``://``."""
    parts = _URL.search(url or "")
    return (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")


_OPEN: dict[str, Index] = {}


def filter_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    ``rule`` is the longest rule that fits, null if none does; ``default`` is the
    verdict then. A URL without a path fits no rule, as every path starts with
    ``/``. Repeated rows are judged each.
    """
    spark = pages.sparkSession
    python_stage(spark, 10_000)
    folder = shared_folder(spark, "url_rules")
    name = f"rules-{folder.rsplit('/', 1)[1]}.bin"
    spark.sparkContext.addFile(write_shared_file(spark, f"{folder}/{name}", build_index(rules)))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _OPEN:
            _OPEN[name] = Index(SparkFiles.get(name))
        for urls in batches:
            parts = [split_url(u) for u in urls]
            hosts, paths = [p[0] for p in parts], [p[1] for p in parts]
            found = _OPEN[name].judge(hosts, paths)
            yield pd.DataFrame({
                "host": hosts, "path": paths,
                "rule": pd.Series([f[0] if f else None for f in found], dtype=object),
                "verdict": [f[1] if f else default for f in found]})

    return (pick(pages, "page_id", "url").withColumn("judged", run("url"))
            .select("page_id", "judged.*"))
