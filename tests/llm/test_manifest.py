"""Merkle manifests against a tree built node by node."""

import hashlib

import pytest

from milpa.llm import manifest
from milpa.llm.manifest import document_manifest, verified_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text):
    fields = [doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text]
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climbed(nodes):
    """The root over ``nodes``, and each one's siblings from the lowest level up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            run = i // 8 * 8
            path.append((nodes[run:i], nodes[i + 1:run + 8]))
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [i // 8 for i in places]
    return nodes[0], paths


def expected(docs, received):
    langs = sorted({d["lang"] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((d for d in docs if d["lang"] == lang),
                    key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, leaf(d, d["text"]))) for lang in langs]
    below = [climbed([leaf(d, d["text"]) for d in tree]) for tree in trees]
    root, upper = climbed([subroot for subroot, _ in below])
    rows = []
    for tree, (subroot, paths), rest in zip(trees, below, upper):
        for doc, path in zip(tree, paths):
            path = path + rest
            node = leaf(doc, received(doc))
            for before, after in path:
                node = sha(*before, node, *after)
            proof = sha(*[s for before, after in path for s in before + after])
            rows.append((doc["doc_id"], leaf(doc, doc["text"]), subroot, root, proof, node, node == root))
    return sorted(rows, key=str)


def found(frame):
    return sorted(map(tuple, frame.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                          "verified").collect()), key=str)


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    docs = [{"doc_id": i, "text": ["Añ\n", "", None, "x" * 9][i % 4] if i % 5 else f"Text {i}", "lang": lang, "source": [None, "s"][i % 2],
             "n_chars": None if i % 7 == 0 else i} for lang, n in ((None, 1), ("en", 600), ("é", 8), ("de", 9), ("z", 65))
            for i in range(n)]
    docs += [docs[3], docs[3], docs[50] | {"doc_id": None}, docs[60] | {"doc_id": None}]
    docs += [docs[0] | {"lang": f"l{i}"} for i in range(10)]
    frame = spark.createDataFrame(docs, SCHEMA).withColumn("leaf", F.lit("clash")).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = found(verified_documents(frame, changed))
    assert got == expected(docs, lambda d: d["text"].lower() if d["text"] and d["doc_id"] is not None and d["doc_id"] % 3 == 0 else d["text"])


def test_empty_and_single(spark):
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    doc = {"doc_id": 5, "text": None, "lang": None, "source": None, "n_chars": None}
    row = document_manifest(spark.createDataFrame([doc], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == leaf(doc, None) and row.path == []
