"""Near-duplicate groups against a comparison of all pairs."""

import random
import time

import numpy as np
from xxhash import xxh64_intdigest

from milpa.llm.simhash import anchors_of, linked_in_parts, linked_prints, near_duplicate_groups, text_fingerprint, without_near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    best = {}
    for (doc, _), g in zip(rows, group):
        best[g] = min(best.get(g, doc), doc)
    return sorted((doc, p, best[g]) for (doc, _), p, g in zip(rows, prints, group))


def test_prints_within_two_bits_share_an_anchor():
    random.seed(5)
    for _ in range(300):
        x = random.getrandbits(64)
        y = x ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64))
        where, anchors = anchors_of(np.array([x, y], np.uint64).view(np.int64))
        assert set(anchors[where == 0]) & set(anchors[where == 1])


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(50)] + ["Ünï", "É", "A B"]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "ONE"), (1005, "two  Words"),
            (1006, "É"), (1007, "é")]
    for i in range(60):
        words = random.choices(vocabulary, k=random.randrange(1, 120))
        rows.append((i, " ".join(words)))
        rows.append((100 + i, "\n".join(words)))
        rows.append((200 + i, " ".join(words[:-1])))
        rows.append((300 + i, " ".join(words * 30)))
    rows += [(5, rows[20][1]), rows[21]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS print", "2 AS root")
    got = sorted((r.doc_id, r.print % 2**64, r.component_id) for r in near_duplicate_groups(frame).collect())
    assert got == plain_groups(rows)
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in got})


def test_fingerprint_of_a_very_long_text():
    text = "a b c d " * 60_000
    assert text_fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_a_chain_of_close_prints_is_one_group():
    prints = np.array([0, 3, 15, 63, 0xFF << 40], np.uint64)
    a, b = linked_prints(np.zeros(5, np.int64), prints, 2)
    assert sorted(a.tolist()) == [3, 15, 63] and set(b.tolist()) == {0}


def test_crowded_anchors_lose_no_link():
    random = np.random.default_rng(2)
    anchors = np.sort(random.integers(0, 5, 3000))
    prints = random.integers(0, 2**63, 600, np.uint64)[random.integers(0, 600, 3000)]
    flips = np.uint64(1) << random.integers(0, 64, (2, 3000)).astype(np.uint64)
    prints = prints ^ flips[0] ^ flips[1]

    def groups(a, b):
        parent = {int(p): int(p) for p in prints}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for x, y in zip(a.tolist(), b.tolist()):
            parent[top(x)] = top(y)
        members = {}
        for x in parent:
            members.setdefault(top(x), set()).add(x)
        return sorted(map(sorted, members.values()))

    assert groups(*linked_in_parts(anchors, prints, 2, crowd=50)) == groups(*linked_prints(anchors, prints, 2))
    many = random.integers(0, 2**63, 40_000, np.uint64)
    start = time.process_time()
    linked_in_parts(np.zeros(40_000, np.int64), many, 2)
    assert time.process_time() - start < 2


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "same words here"), (4, "same words here"), (None, "lonely other text")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 4), (4, 4)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
