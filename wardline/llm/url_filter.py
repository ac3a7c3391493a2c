"""URL filtering with allow and block rules on host and path, for rule lists of any size.

A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
match takes precedence, with ties broken by the longer host. Rules are stored in a
:class:`DigestArray` keyed by host plus path. Each URL is expanded into a few candidate lookup keys,
so pages are evaluated map-side, without a shuffle and regardless of host skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrays import segment_ids, run_starts, to_structs
from wardline.llm.digest_array import (
    ENTRIES_PER_SHARD,
    DigestArray,
    DigestReader,
    build_digest_array,
    open_digest_array,
)
from wardline.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRules:
    """Stored rules, with a mapping from host label count to the rules' path lengths."""

    array: DigestArray
    shapes: dict[int, list[int]]

    def keys(self, host: str, path: str) -> list[str]:
        """Return the candidate rule keys for a URL, highest precedence first."""
        labels = host.split(".")
        keys = [
            ".".join(labels[-label_count:]) + path[:length]
            for label_count, path_lengths in self.shapes.items()
            if label_count <= len(labels)
            for length in path_lengths
            if length <= len(path)
        ]
        return sorted(keys, key=len, reverse=True)


def build_url_rules(
    rules: DataFrame, folder: str, rules_per_shard: int = ENTRIES_PER_SHARD
) -> UrlRules:
    """Write ``rules`` (``verdict``, ``host`` and ``path``) to a new or empty folder.

    A null path is treated as empty and matches every URL on the host. Rules that lack a host or
    verdict, or can never match, are dropped. If duplicate rules conflict, block takes precedence.
    """
    verdict = F.col("verdict").cast("string")
    verdict_check = F.when(
        ~verdict.isin(ALLOW, BLOCK), F.raise_error("a rule must allow or block")
    )
    valid_rules = stage(
        rules.select(
            _ascii_lower(F.col("host").cast("string")).alias("host"),
            F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"),
            verdict_check.otherwise(verdict).alias("verdict"),
        )
        .where("verdict IS NOT NULL AND host != '' AND NOT contains(host, '/')")
        .where("path = '' OR startswith(path, '/')")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("value"))
    )
    build_digest_array(
        valid_rules.withColumn("key", F.concat("host", "path")), folder, rules_per_shard
    )
    by_label_count = valid_rules.groupBy(F.size(F.split("host", r"\.")).alias("labels"))
    path_lengths = F.sort_array(F.collect_set(F.length("path"))).alias("lengths")
    by_label_count.agg(path_lengths).write.parquet(f"{folder}/shapes")
    return open_url_rules(rules.sparkSession, folder)


def open_url_rules(spark: SparkSession, folder: str) -> UrlRules:
    shapes = spark.read.parquet(f"{folder}/shapes").collect()
    return UrlRules(
        open_digest_array(spark, folder), dict(sorted(shapes, reverse=True))
    )


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each page.

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.
    """

    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        reader = DigestReader(rules.array)
        for hosts, paths in batches:
            keys_per_page = list(map(rules.keys, hosts.to_pylist(), paths.to_pylist()))
            keys = [key for page_keys in keys_per_page for key in page_keys]
            verdicts = reader.lookup(keys)
            match_idx = np.flatnonzero(verdicts)
            page_idx = segment_ids(np.fromiter(map(len, keys_per_page), np.int64))[
                match_idx
            ]
            first_matches = run_starts(page_idx)
            best_matches = np.full(len(hosts), -1)
            best_matches[page_idx[first_matches]] = match_idx[first_matches]
            rule_idx = pa.array(best_matches, mask=best_matches < 0)
            yield to_structs(
                rule=pa.array(keys, pa.string()).take(rule_idx),
                verdict=pa.array(verdicts, pa.string())
                .take(rule_idx)
                .fill_null(default),
            )

    url = F.coalesce(pages["url"].cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    rule_match = F.arrow_udf(match_rules, "rule string, verdict string")("host", "path")
    return pages.withColumns({"host": _ascii_lower(host), "path": path}).withColumns(
        {"rule": rule_match["rule"], "verdict": rule_match["verdict"]}
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
