"""URL rules in a sorted digest array, which every executor maps into memory.

Each rule is stored under the 64-bit xxHash of its full string, host and path prefix. The
sorted digests lie in one file that Spark copies to every executor; the workers of an
executor share its pages. A URL is looked up under every host suffix and path prefix
that a rule could have, longest first, by binary search over whole batches. A digest that
is found only counts when the stored string is equal too.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import prepare_workers

PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
VERDICT_TYPE = "struct<host: string, path: string, rule: string, verdict: string>"


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    found = PARTS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class UrlRules:
    """Rules ``(host, path prefix, verdict)`` as files that every executor receives.

    A rule fits its host and all subdomains when the URL's path starts with the rule's;
    the longest rule wins, by host first and then by path. What no rule fits gets
    ``default``. The rules are a list held by the driver, not data derived from a table.
    """

    def __init__(self, spark: SparkSession, rules: Iterable[tuple[str, str, str]],
                 default: str = "allow") -> None:
        prepare_workers(spark)
        listed = {(host + path): (host, path, verdict) for host, path, verdict in rules}
        digests = np.array([xxhash.xxh64_intdigest(k) for k in listed], dtype=np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [list(listed)[i] for i in order]
        self.default = default
        self.name = f"url-rules-{uuid.uuid4().hex}"
        self.labels = sorted({h.count(".") + 1 for h, _, _ in listed.values()}, reverse=True)
        self.lengths = sorted({len(p) for _, p, _ in listed.values()}, reverse=True)
        folder = tempfile.mkdtemp(prefix="url-rules-")
        digests[order].tofile(os.path.join(folder, f"{self.name}.digests"))
        with open(os.path.join(folder, f"{self.name}.json"), "w", encoding="utf-8") as out:
            json.dump([[t, listed[t][2]] for t in texts], out)
        for kind in ("digests", "json"):
            spark.sparkContext.addFile(os.path.join(folder, f"{self.name}.{kind}"))

    def judge(self, url: Column) -> Column:
        """A struct with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``."""
        name, labels, lengths, default = self.name, self.labels, self.lengths, self.default

        def verdicts(urls: pa.Array) -> pa.Array:
            stored = _open_rules(name)
            parts = [host_and_path(u) for u in urls.to_pylist()]
            rules: list[str | None] = [None] * len(parts)
            for n in labels:
                suffixes = [host.split(".")[-n:] if host.count(".") + 1 >= n else None
                            for host, _ in parts]
                suffixes = [None if s is None else ".".join(s) for s in suffixes]
                for length in lengths:
                    rows = [i for i, s in enumerate(suffixes)
                            if s is not None and rules[i] is None and len(parts[i][1]) >= length]
                    wanted = [suffixes[i] + parts[i][1][:length] for i in rows]
                    for i, key, there in zip(rows, wanted, stored.contains(wanted)):
                        if there:
                            rules[i] = key
            return pa.StructArray.from_arrays(
                [pa.array([p[0] for p in parts], pa.string()),
                 pa.array([p[1] for p in parts], pa.string()), pa.array(rules, pa.string()),
                 pa.array([default if r is None else stored.verdicts[r] for r in rules], pa.string())],
                ["host", "path", "rule", "verdict"])

        return F.arrow_udf(verdicts, VERDICT_TYPE)(url)


class StoredRules:
    """The rule files of one executor, with the digests mapped into memory."""

    def __init__(self, name: str) -> None:
        path = SparkFiles.get(f"{name}.digests")
        self.digests = np.memmap(path, dtype=np.uint64, mode="r") if os.path.getsize(path) else (
            np.empty(0, dtype=np.uint64))
        with open(SparkFiles.get(f"{name}.json"), encoding="utf-8") as texts:
            rows = json.load(texts)
        self.texts = [t for t, _ in rows]
        self.verdicts = dict(rows)

    def contains(self, keys: list[str]) -> list[bool]:
        """Which full strings are stored."""
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
        low = np.searchsorted(self.digests, wanted, side="left").tolist()
        high = np.searchsorted(self.digests, wanted, side="right").tolist()
        return [key in self.texts[a:b] for key, a, b in zip(keys, low, high)]


_stored: dict[str, StoredRules] = {}


def _open_rules(name: str) -> StoredRules:
    if name not in _stored:
        _stored[name] = StoredRules(name)
    return _stored[name]
