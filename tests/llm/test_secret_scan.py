"""Test secret span detection and classification. All credentials here are fake."""

import hashlib

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose
from tillwright.llm.queries import secret_ownership
from tillwright.llm.secret_scan import scan_secrets

HEX_SECRET = "0f1e2d3c4b5a69788796a5b4"
AWS_ACCESS_KEY = "AKIA" + "MADE0UP1FOR2TEST"
OPAQUE_TOKEN = "zQ3xV9mK2pL7wR5tY8nB4c"


def test_spans_are_in_code_points_and_short_matches_are_dropped(spark, tmp_path):
    expected = {
        f'😀 TOKEN\' = "{HEX_SECRET}"': "assign:2:36,hex:12:36",
        f"{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]} {HEX_SECRET[:-1]}": "access:0:20",
        "ApiKey:abcdef api_key=abcde": "assign:0:13",
        "secret=token: abcdefgh": "",
        "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh": "",
        f"{HEX_SECRET}api_key=passwd=1": "hex:0:25,assign:24:40",
        f"{OPAQUE_TOKEN} and ThisIsJustALongClassName2": "opaque:0:22",
        None: "",
    }
    documents(spark, enumerate(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = secret_ownership(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == list(expected.values())
    for row in actual:
        base_spans = "" if "opaque" in row.spans else row.spans
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(base_spans.count, ("assign", "access", "hex")))


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        *(
            (n, f"{AWS_ACCESS_KEY} {OPAQUE_TOKEN}", "en", f"owner {n}")
            for n in range(3)
        ),
        *((n, f"{HEX_SECRET} {HEX_SECRET}", "en", "one owner") for n in range(10, 40)),
        (50, "token=k8s7d6f5g4", "en", "original"),
        (51, "secret: k8s7d6f5g4", "en", None),
        (52, "password=your_password_here", "en", "tutorial"),
    ]
    findings_by_doc = {
        row.doc_id: row.findings
        for row in scan_secrets(documents(spark, rows)).collect()
    }
    assert [
        finding[2:] for doc_id in (0, 10, 50, 52) for finding in findings_by_doc[doc_id]
    ] == [
        ("access", "example", 3, 3),
        *[("hex", "live", 30, 1)] * 2,
        ("assign", "shared", 2, 2),
        ("assign", "placeholder", 1, 1),
    ]


def test_handles_edge_cases_and_detects_secret_at_end_of_long_text(spark):
    long_text = f"{prose('long', 100_000)} {HEX_SECRET}"
    rows = [*EDGE_CASE_ROWS, (1, long_text), (1, long_text)]
    actual = scan_secrets(documents(spark, rows)).collect()
    expected_finding = (len(long_text) - 24, len(long_text), "hex", "live", 1, 1)
    assert sorted_rows(
        (doc_id, [*map(tuple, findings)]) for doc_id, findings in actual
    ) == sorted_rows(
        (row[0], [expected_finding] if row[0] == 1 else []) for row in rows
    )
    assert scan_secrets(documents(spark, [])).count() == 0
