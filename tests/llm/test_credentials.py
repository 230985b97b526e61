"""All credentials in this file are fake test data."""

import hashlib
import random
import re
from collections import Counter

from quotemill.llm.credentials import scan_credentials
from quotemill.llm.queries import credential_findings
from quotemill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_df,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ACCESS_ID = "AKIA" + "MADEUP0000000000"
OPAQUE_KEY = "MadeUpKey0" * 4


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_texts(spark, texts: list[str], **options) -> list:
    rows = collect_by_id(scan_credentials(make_df(spark, enumerate(texts)), **options))
    return [rows[doc_id] for doc_id in range(len(texts))]


def extract_finding_texts(row) -> list[tuple[str, str]]:
    return [
        (finding.kind, row.text[finding.start : finding.end])
        for finding in row.findings
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n\n",
        "AKIA",
        "toKen=",
    ]
    fragments += ["0123abcd", "ABCDEFG7", "user=anna", "https://db.example/x"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        "é token=abcdefghijklmnop " * 5000,
    ]
    for row in scan_texts(spark, texts):
        spans = [(finding.kind, finding.start, finding.end) for finding in row.findings]
        base_spans = [span for span in spans if span[0] in ("assign", "access", "hex")]
        assert base_spans == find_base_spans(row.text)


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected = {
        "user=anna": [],
        "password=tulip7": [],
        f"see {OPAQUE_KEY}": [],
        "user=anna at https://db.example": [],
        f"password=tulip7 or {OPAQUE_KEY}": [],
        f"https://files.example/{OPAQUE_KEY}": [],
        "user=anna\n \npassword=tulip7": [],
        "😀 user=anna\npassword=tulip7": [
            ("linked_account", "user=anna"),
            ("linked_assign", "password=tulip7"),
        ],
        f"{ACCESS_ID} {OPAQUE_KEY}": [
            ("access", ACCESS_ID),
            ("linked_key", OPAQUE_KEY),
        ],
        "host: db.example:5432, passwd: 'abcd'": [
            ("linked_host", "host: db.example:5432"),
            ("linked_assign", "passwd: 'abcd"),
        ],
        "open sql://anna:tulip7@db.example": [("url_login", "://anna:tulip7")],
    }
    assert {
        row.text: extract_finding_texts(row)
        for row in scan_texts(spark, list(expected))
    } == expected


def test_links_matches_within_max_distance_at_any_offset(spark):
    cases = [(offset, gap) for offset in range(25) for gap in (1, 19, 20, 21, 45)]
    texts = [
        " " * offset + "user=anna" + " " * gap + "token=abcd" for offset, gap in cases
    ]
    for (_, gap), row in zip(cases, scan_texts(spark, texts, reach=20), strict=True):
        assert len(row.findings) == (2 if gap <= 20 else 0)


def test_redaction_replaces_only_credential_values(spark):
    expected = {
        f'é😀 token = "{"ab12" * 8}" ü': 'é😀 token = "[REDACTED]" ü',
        f"{ACCESS_ID} and {OPAQUE_KEY}": "[REDACTED] and [REDACTED]",
        "ñ user=anna password=tulip7 ñ": "ñ user=[REDACTED] password=[REDACTED] ñ",
        "The secret: nobody knows.": "The secret: nobody knows.",
        "": "",
        None: None,
    }
    assert {
        row.text: row.redacted_text for row in scan_texts(spark, list(expected))
    } == expected


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    leaked_text = f"a {ACCESS_ID}"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, f"aa {ACCESS_ID}"),
        (None, "clean"),
    ]
    schema = "doc_id long, text string, findings int, doc int, cuts int"
    result = scan_credentials(
        make_df(spark, [(*row, 0, 1, 2) for row in rows], schema)
    ).collect()
    row_counts = Counter(
        (row.doc_id, row.doc, row.cuts, *(f.start for f in row.findings))
        for row in result
    )
    assert row_counts == {
        (1, 1, 2, 2): 2,
        (1, 1, 2): 1,
        (None, 1, 2, 3): 1,
        (None, 1, 2): 1,
    }
    assert scan_credentials(make_df(spark, [])).collect() == []


def test_query_hashes_base_spans_without_python_udfs(spark, sample_dir):
    findings_df = credential_findings(spark, sample_dir)
    assert_no_python_udfs(findings_df)
    rows = collect_by_id(findings_df)
    for doc in read_table(spark, sample_dir, "documents").collect():
        spans, row = find_base_spans(doc.text), rows[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in rows.values())
