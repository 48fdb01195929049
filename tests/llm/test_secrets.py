"""Spans of secrets against plain regular expressions; all keys and passwords are made up for the test."""

import hashlib
import random
import re

from milpa.llm.secrets import document_secrets, found_secrets
from tests.conftest import data_root

KEY = "AKIA" + "Q7" * 8
BARE = "wJalrXUtnFEMIK7MDENGbPxRfiCYzEXAMPLEKEY0"
BASE = [("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def plain(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, group, least) in enumerate(BASE)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(spans)]


def test_base_spans(spark, tmp_path):
    random.seed(6)
    bits = ["token", "api_key", "APIKEY", "Secret", "=", ":", " ", '"', "'", "abc", "é😀", "deadbeef" * 3, "x" * 7, KEY,
            "AKIA", "AKIA123", "passwd", "\n", ".", "0123456789abcdef" * 2]
    texts = ["".join(random.choices(bits, k=random.randrange(40))) for _ in range(400)]
    texts += [None, "", "token=token:abcdefg", "secret = 'a'" * 5000, f"{KEY} " * 3000, "f" * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 row", "2 spans")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = plain(text)
        base = [s for s in rows[i].spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert base == expected, text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [
            sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex")]


def test_weak_candidates_need_their_complements(spark):
    far = "so " * 200
    texts = [BARE, f"{KEY} {BARE}", f"{BARE} and {KEY}", f"{KEY} {far} {BARE}", f"{BARE} {far} {KEY}",
             "see https://example.com/x", "https://example.com/x with password: hunter22", f"db://h {far} {KEY}",
             f"{KEY} {far[:380]} {BARE}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in found_secrets(frame).collect()}
    assert found == {0: [], 1: ["access", "secret"], 2: ["secret", "access"], 3: ["access"], 4: ["access"], 5: [],
                     6: ["endpoint", "assign"], 7: ["access"], 8: ["access"]}


def test_assigned_and_long_secrets_beside_an_identifier(spark):
    long = "Ab3/" * 21 + "xY=="
    texts = [f"AWS_ACCESS_KEY_ID={KEY}\nAWS_SECRET_ACCESS_KEY={BARE}\n", f"{KEY} AccountKey={long};", f"AccountKey={long};"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in found_secrets(frame).collect()}
    assert len(long) == 88
    assert found == {0: [("access", KEY), ("secret", BARE)], 1: [("access", KEY), ("secret", long)], 2: []}


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, KEY), (1, KEY), (None, KEY)], "doc_id int, text string")
    assert [len(r.spans) for r in found_secrets(frame).collect()] == [1, 1, 1]
    assert found_secrets(frame.limit(0)).count() == 0


def test_all_documents(spark):
    root = data_root("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in document_secrets(spark, root).collect():
        assert r.base_sha256 == hashlib.sha256(",".join(plain(texts[r.doc_id])).encode()).hexdigest()
