"""Judging URLs by a list of blocked and allowed hosts and folders.

The list is kept as a Bloom filter cascade.  The first filter holds the listed
keys; the second holds those keys of the corpus that the first one wrongly
accepts; the third holds the listed keys that the second wrongly accepts, and
so on until none is left.  Since the filters are built over all keys that the
corpus has, every answer for it is exact, and a page needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import stored
from quarry.sources.tables import read_table

# Host and folder, which also stand for all subdomains and everything below.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
UNLISTED = "allow"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if mark else ""
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class ListedKeys:
    """The lengths that listed keys have, to skip a URL's keys that cannot be listed."""

    def __init__(self, keys: list[str]):
        self.labels = max((key.partition("/")[0].count(".") + 1 for key in keys), default=0)
        self.folders = max((key.count("/") for key in keys), default=0)

    def candidates(self, host: str, path: str) -> list[str]:
        """Every key that covers a URL, the longest first."""
        hosts = host.rsplit(".", self.labels)
        hosts = [".".join(hosts[i:]) for i in range(max(0, len(hosts) - self.labels), len(hosts))]
        paths, at = [], -1
        for _ in range(self.folders):
            if (at := path.find("/", at + 1)) < 0:
                break
            paths.append(path[: at + 1])
        return sorted((h + p for h in hosts for p in paths), key=len, reverse=True)


def key_hashes(keys: list[str]) -> np.ndarray:
    """Two 64-bit hashes of each key, one row each."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys), np.uint64).reshape(-1, 2)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class BloomFilter:
    """A set of hashed keys that may accept others, at about ``error`` of them."""

    def __init__(self, hashes: np.ndarray, error: float, level: int):
        self.level, self.count = np.uint64(level), max(1, round(-np.log2(error)))
        self.size = np.uint64(max(64, int(len(hashes) * self.count * 1.45)))
        self.bits = np.zeros(int(self.size), bool)
        self.bits[self._places(hashes)] = True

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        first, step = _mix(hashes[:, 0] + self.level), _mix(hashes[:, 1] ^ self.level)
        return np.stack([_mix(first + np.uint64(i) * step) % self.size for i in range(self.count)])

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[self._places(hashes)].all(0)


class Cascade:
    """Exact membership for every key of the universe it was built over."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """A key that passes an odd number of filters before one rejects it, or all of an odd number, is listed."""
        passed, inside = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        for level in self.levels:
            inside &= level.accepts(hashes)
            passed += inside
        return passed % 2 == 1


def _hash_rows(df: DataFrame) -> np.ndarray:
    table = df.toArrow()
    return np.stack([table[c].to_numpy().view(np.uint64) for c in ("a", "b")], 1) if table.num_rows else np.zeros((0, 2), np.uint64)


def build_cascade(listed: np.ndarray, others: DataFrame, n_others: int) -> Cascade:
    """A cascade for ``listed`` hashes against ``others`` (columns ``a``, ``b``), which hold none of them.

    The first filter is tight enough to pass about as many of the others as
    there are listed keys.  So the driver holds, and sends out, a few bytes
    for each listed key (times the logarithm of the universe), never the universe.
    """
    levels = [BloomFilter(listed, min(0.5, max(1, len(listed)) / max(1, n_others)), 0)]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([batch[c].to_numpy().view(np.uint64) for c in ("a", "b")], 1)
            yield batch.filter(pa.array(levels[0].accepts(hashes)))

    inside, outside = listed, _hash_rows(others.mapInArrow(passing, "a bigint, b bigint"))
    while len(outside):
        levels.append(BloomFilter(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].accepts(inside)]
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` for every page.

    Rules map keys such as ``example.com/shop/`` (host, then a path that ends
    in a slash) to ``allow`` or ``block``.  URLs without a rule have a null
    rule and are allowed; null URLs and those without ``://`` have an empty host
    and path.  Repeated rows are judged each time; other columns are not read.
    """
    if wrong := [key for key in rules if not key.endswith("/")]:
        raise ValueError(f"keys must end in a slash: {wrong}")
    shape, listed = ListedKeys(list(rules)), key_hashes(list(rules))
    known = {tuple(row) for row in listed.tolist()}

    def universe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {key for url in batch["url"].to_pylist() for key in shape.candidates(*split_url(url))}
            hashes = np.array([row for row in key_hashes(list(keys)).tolist() if tuple(row) not in known], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])

    others = stored(pages.select("url").mapInArrow(universe, "a bigint, b bigint").distinct(), "url-keys")
    on_list = build_cascade(listed, others, others.count())

    @F.arrow_udf("struct<host: string, path: string, rule: string>")
    def judge(urls: pa.Array) -> pa.Array:
        parts = [split_url(url) for url in urls.to_pylist()]
        keys = [shape.candidates(*part) for part in parts]
        hits = iter(on_list.contains(key_hashes([key for row in keys for key in row])).tolist())
        found = [[key for key in row if next(hits)] for row in keys]
        columns = [[host for host, _ in parts], [path for _, path in parts], [row[0] if row else None for row in found]]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule"])

    blocked = [key for key, verdict in rules.items() if verdict == "block"]
    verdict = F.when(F.col("rule").isNull(), UNLISTED).when(F.col("rule").isin(blocked), "block").otherwise("allow")
    judged = pages.select("page_id", judge("url").alias("_judged")).select("page_id", "_judged.*")
    return judged.withColumn("verdict", verdict)


def filtered_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page of the pages table may be used, by its URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
