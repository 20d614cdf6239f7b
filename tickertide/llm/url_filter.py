"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing its labels turns ``news.example.org`` into the key ``org.example.news.``, so a host and all its subdomains
form one key interval. Intervals are either nested or disjoint, so scanning rules and URLs in key order only needs a
stack of active rules. Neither side is broadcast, so both can be arbitrarily large.
"""

import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.corpus import hash_uniform, sanitize_text
from tickertide.session import SHUFFLE_PARTITIONS

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_key(host: Column | str) -> Column:
    """Build a sort key from the host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


@dataclass
class _HostRules:
    """The rules for one host on the stack of active rules."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = BLOCK if self.verdicts.get(path) == BLOCK else verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield (rule length, host length, rule text, verdict) for each rule whose path is a prefix of ``path``."""
        for prefix in (path[:length] for length in self.path_lengths):
            if prefix in self.verdicts:
                yield len(self.host + prefix), len(
                    self.host
                ), self.host + prefix, self.verdicts[prefix]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Rows must be sorted by key, with each key's rules (non-null verdict) before its URLs."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                *_, rule, rule_verdict = max(
                    (m for entry in stack for m in entry.fitting(path)),
                    default=(None, None),
                )
                rules.append(rule)
                verdicts.append(rule_verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls_with_rules = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls_with_rules.append_column("verdict", pa.array(verdicts, pa.string()))


def _compute_range_bounds(
    urls: DataFrame, n_partitions: int
) -> list[tuple[str, float]]:
    """Sample (key, salt) bounds for balanced range partitions. The ``ticket`` column salts skewed hosts."""
    sample_size = _SAMPLES_PER_RANGE * n_partitions
    sampled_urls = urls.filter(
        hash_uniform("ticket") * urls.count() < sample_size
    ).select("key", "ticket")
    samples = sorted(
        map(
            tuple,
            sampled_urls.orderBy(hash_uniform("ticket")).limit(sample_size).collect(),
        )
    )
    return (
        [samples[len(samples) * i // n_partitions] for i in range(1, n_partitions)]
        if samples
        else []
    )


def _overlapping_ranges(bounds: list[tuple[str, float]]) -> Column:
    """Return the partition id for a URL, or every overlapping partition id for a rule (null ``ticket``)."""

    def get_partition_ids(key: str, salt: float | None) -> list[int]:
        # "/" follows "." in code point order, so it gives an upper bound for all keys with this prefix.
        low, high = ((key,), (key[:-1] + "/",)) if salt is None else ((key, salt),) * 2
        return list(range(bisect_left(bounds, low), bisect_left(bounds, high) + 1))

    @F.arrow_udf("array<int>")
    def assign_partitions(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            map(get_partition_ids, keys.to_pylist(), salts.to_pylist()),
            pa.list_(pa.int32()),
        )

    return assign_partitions("key", "ticket")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased; the path
    continues to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest host plus path takes precedence, then the longer host, then ``block``. Unmatched URLs get a null
    ``rule`` and the ``default`` verdict. A null rule path is treated as empty; rules with a null host or an unknown
    verdict are ignored. Duplicate pages, pages with a null id and URLs of any length are processed as usual.
    Empty input returns no rows, and other columns are ignored.
    """
    url = sanitize_text("url")
    urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        hash_uniform("page_id", "url").alias("ticket"),
    ).withColumn("key", host_key("host"))
    valid_rules = (
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .withColumn("key", host_key("host"))
    )

    n_partitions = int(pages.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    sorted_rows = (
        urls.unionByName(valid_rules, allowMissingColumns=True)
        .withColumn(
            "range",
            F.explode_outer(
                _overlapping_ranges(_compute_range_bounds(urls, n_partitions))
            ),
        )
        .repartitionById(n_partitions, "range")
        .select("page_id", "key", "host", "path", "verdict")
        .sortWithinPartitions("key", F.col("verdict").asc_nulls_last())
    )
    schema = f"page_id {dict(urls.dtypes)['page_id']}, host string, path string, rule string, verdict string"
    return sorted_rows.mapInArrow(_match_sorted_urls, schema).fillna(
        {"verdict": default}
    )
