"""Test the secret scan against a Python regex reference. All credentials are synthetic."""

import re
from collections import Counter
from dataclasses import replace

from riskloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobScanCache
from tests.llm.texts import make_edge_case_rows

HISTORY_SCHEMA = "path string, commit int, text string"
TOKEN = "0123456789abcdef01234567"
TEXTS = [
    f'😀 é Token = "{TOKEN}" and API_KEY:abcdef, passwd=short',
    "token=token = abcdefgh 'secret' :  'a+b/c=d'",
    f"AKIA{'Z' * 16} AKIA{'Z' * 15} AKIAAKIA{'7' * 24} {TOKEN[1:]} x{TOKEN}x",
    f"postgres://admin:made-up@db.example Bearer {'Q' * 24} ghp_{'Z' * 36} xoxb-{'Z' * 12}",
    f"-----BEGIN RSA PRIVATE KEY----- eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}",
    f"{TOKEN} " * 3000,
]


def brute_force(text: str | None, rules=DEFAULT_RULES) -> tuple:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    )


def findings(scanned_df) -> Counter:
    return Counter(
        (*row[:-2], tuple(map(tuple, row.findings))) for row in scanned_df.collect()
    )


def test_all_rules_match_with_code_point_offsets(spark, documents):
    docs_df = documents(TEXTS)
    assert findings(BlobScanCache(spark).scan(docs_df.union(docs_df))) == dict.fromkeys(
        enumerate(map(brute_force, TEXTS)), 2
    )
    assert {kind for text in TEXTS for kind, _, _ in brute_force(text)} == {
        r.kind for r in DEFAULT_RULES
    }


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, table, tmp_path):
    def scan_and_count_cached_pairs(rows, rules) -> int:
        cache = BlobScanCache(spark, str(tmp_path))
        actual = findings(
            cache.scan(
                table(HISTORY_SCHEMA, rows).coalesce(1), ["path", "commit"], rules
            )
        )
        assert actual == Counter(
            (path, commit, brute_force(text, rules)) for path, commit, text in rows
        )
        return cache.entries().selectExpr("sum(size(rules))").first()[0]

    history = [
        ("a.env", 1, TEXTS[0]),
        ("copy.env", 1, TEXTS[0]),
        ("a.env", 2, "cleaned"),
    ]
    assert scan_and_count_cached_pairs(history, BASE_RULES) == 2 * 3
    assert (
        scan_and_count_cached_pairs([*history, ("moved.env", 3, TEXTS[0])], BASE_RULES)
        == 2 * 3
    )

    spark.range(1).write.parquet(str(tmp_path / "scans" / "v000002"))
    stricter_rules = (replace(BASE_RULES[0], min_length=10), *BASE_RULES[1:])
    assert (
        scan_and_count_cached_pairs([*history, ("b.env", 4, TEXTS[1])], stricter_rules)
        == 2 * 3 + 2 + 3
    )


def test_edge_case_rows(spark, awkward):
    assert findings(BlobScanCache(spark).scan(awkward)) == Counter(
        (row[0], ()) for row in make_edge_case_rows()
    )


def test_empty_input(spark, documents):
    assert BlobScanCache(spark).scan(documents([])).collect() == []
