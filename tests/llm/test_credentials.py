import hashlib
import random
import re

from reelrank.llm.credentials import scan_credentials
from reelrank.llm.queries import credential_report
from tests.llm.support import collect_by_id, documents

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP01" * 2
LONG_KEY = "MadeUp+Key/" * 4

STRONG_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def collect_findings(spark, texts, **scan_options):
    rows = collect_by_id(
        scan_credentials(documents(spark, enumerate(texts)), **scan_options)
    )
    return [
        [
            (finding.kind, text[finding.start : finding.end])
            for finding in rows[i].findings
        ]
        for i, text in enumerate(texts)
    ]


def test_strong_findings_match_reference_regex_search(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += [ACCESS_ID, "0123abcd", "deadbeef" * 2, "x.y/z", "token=", "secret: "]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "".join(rng.choices(fragments, k=60_000)), "a" * 500_000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_by_id(credential_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                STRONG_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_labels, row = [
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        ], report[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_labels).encode()).hexdigest()
        )
        assert [
            label
            for label in row.spans.split(",")
            if label.startswith(("assign", "access", "hex"))
        ] == expected_labels


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 token = "{"0123abcd" * 2}"',
        "user=nobody secret=made-up-value",
        "password = too-short",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_by_id(credential_report(spark, str(tmp_path)))
    assert [report[i].spans for i in range(3)] == [
        "assign:2:27,hex:11:27",
        "user:5:11,assign:12:32",
        "",
    ]
    assert report[1].base_sha256 == hashlib.sha256(b"assign:12:32").hexdigest()


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        "password: hunter2": [],
        "user=nobody host=db.example.test": [],
        f"pwd=abcd {LONG_KEY}": [],
        "user=nobody\npassword: hunter2": [("user", "nobody"), ("password", "hunter2")],
        "user=nobody\n \npassword: hunter2": [],
        "pwd=abcd at 192.0.2.7:5432": [
            ("password", "abcd"),
            ("address", "192.0.2.7:5432"),
        ],
        f"{ACCESS_ID} {LONG_KEY}": [("access", ACCESS_ID), ("key", LONG_KEY)],
        "😀 https://example.test/v1 secret=made-up-value": [
            ("url", "example.test"),
            ("assign", "made-up-value"),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_proximity_threshold_is_exact_at_any_offset(spark):
    texts = [
        " " * offset + "user=ab" + " " * gap + "pwd=abcd"
        for gap in (6, 7)
        for offset in range(12)
    ]
    assert [len(findings) for findings in collect_findings(spark, texts, reach=10)] == [
        2
    ] * 12 + [0] * 12


def test_edge_case_rows(spark):
    rows = [
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, None),
        (None, ACCESS_ID),
        (2, None),
        (3, ""),
    ]
    result = collect_by_id(scan_credentials(documents(spark, rows)))
    assert {doc_id: len(row.findings) for doc_id, row in result.items()} == {
        1: 1,
        2: 0,
        3: 0,
    }
    assert scan_credentials(documents(spark, [])).collect() == []
