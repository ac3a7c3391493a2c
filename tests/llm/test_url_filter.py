"""Test URL rule matching against a linear scan of all rules. All hostnames are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from wardline.llm.digest_array import search
from wardline.llm.url_filter import build_url_rules, apply_url_rules, open_url_rules


def build_rules(spark, folder, rules):
    rules_df = spark.createDataFrame(
        rules, "verdict string, host string, path string"
    ).coalesce(2)
    build_url_rules(rules_df, str(folder), rules_per_shard=10)
    return open_url_rules(spark, str(folder))


def apply_rules(spark, rules, urls, **options):
    pages_df = spark.createDataFrame(
        [(url, 0, 0) for url in urls], "url string, host int, rule int"
    )
    return apply_url_rules(pages_df.coalesce(2), rules, **options).select(
        "host", "path", "rule", "verdict"
    )


def test_search_resolves_digest_collisions_by_key():
    shard = pa.record_batch(
        {"digest": [1, 5, 5, 5], "key": list("abcd"), "value": list("ABCD")}
    )
    result = search(shard, np.array([5, 5, 5, 1, 9, 0]), pa.array(list("dbxaaa")))
    assert result.tolist() == ["D", "B", None, "A", None, None]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    rng = Random(0)

    def generate_location(max_segments):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/", "/é", "/x/"], k=rng.randint(0, max_segments))
        )

    rules = {generate_location(3): rng.choice(["allow", "block"]) for _ in range(60)}
    locations = [generate_location(4) for _ in range(500)]

    def match_by_linear_scan(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, "block"),
        )

    stored_rules = build_rules(
        spark, tmp_path, [(verdict, *rule) for rule, verdict in rules.items()]
    )
    assert len(stored_rules.array.files) > 3
    urls = [
        f"https://{host.upper()}{path}?next=http://b/#top" for host, path in locations
    ]
    verdicts_df = apply_rules(spark, stored_rules, urls, default="block")
    assert_same_rows(
        verdicts_df, [match_by_linear_scan(*location) for location in locations]
    )


def test_handles_edge_case_urls_and_rules(spark, tmp_path):
    rules = [
        ("allow", "Bad.test", None),
        *[("block", "bad.test", "")] * 2,
        ("block", None, "/"),
    ]
    rules += [(None, "test", "/"), ("block", "bad.te", "st/x")]
    long_host = "a." * 50_000 + "bad.test"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "file:///x": ("", "/x", None, "allow"),
        "ftp://notbad.test/": ("notbad.test", "/", None, "allow"),
        "://É.BAD.test#/x": ("É.bad.test", "", "bad.test", "block"),
        f"http://{long_host}/x\ny": (long_host, "/x\ny", "bad.test", "block"),
    }
    verdicts_df = apply_rules(
        spark, build_rules(spark, tmp_path, rules), [*expected] * 2
    )
    assert_same_rows(verdicts_df, [*expected.values()] * 2)


def test_empty_rules_allow_all_urls_and_unknown_verdict_raises(spark, tmp_path):
    verdicts_df = apply_rules(
        spark, build_rules(spark, tmp_path / "none", []), ["http://a/"]
    )
    assert_same_rows(verdicts_df, [("a", "/", None, "allow")])
    with pytest.raises(PySparkException, match="allow or block"):
        build_rules(spark, tmp_path / "wrong", [("deny", "a", "/")])
