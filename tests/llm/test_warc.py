"""Archives written and read back, with payloads larger than a chunk."""

import gzip
from base64 import b32encode
from hashlib import sha1

from milpa.llm import warc
from milpa.llm.warc import archived_pages, read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def digest(text):
    return b32encode(sha1((text or "").encode()).digest()).decode()


def plain(rows):
    first, result = {}, []
    for page, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        seen = (html or "") in first
        result.append((page, len((html or "").encode()), digest(html), "revisit" if seen else "response",
                       first.get(html or "")))
        first.setdefault(html or "", page)
    return sorted(result, key=str)


def test_round_trip(spark, tmp_path):
    large = "<p>é😀</p>\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [(5, "http://a/é?x=1\r\nWARC-Type: x", "<p>one</p>"), (3, "http://b", "<p>one</p>"), (3, "http://b", "<p>one</p>"),
            (7, None, None), (6, "", ""), (None, "http://c", "<p>one</p>"), (None, "http://d", "no id"), (8, "u", large),
            (9, "u", large), (10, "u", "x" * warc.CHUNK_BYTES), (11, "u", "\r\n\r\n")]
    rows += [(i, f"http://many/{i}", f"page {i % 70}") for i in range(100, 300)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS record", "1 AS digest")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str) == plain(rows)

    archives = write_archives(frame, f"{tmp_path}/archives")
    chunks = read_archives(archives).where("record LIKE 'urn:page:8:%'").orderBy("number").collect()
    assert len(chunks) == -(-len(large.encode()) // warc.CHUNK_BYTES) > 1
    assert b"".join(c.data for c in chunks).decode() == large
    assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
    assert all(c.payload_digest == b32encode(sha1(b"".join(x.data for x in chunks[:i + 1])).digest()).decode()
               for i, c in enumerate(chunks))
    with gzip.open(archives.first().archive) as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_copies_read_by_many_tasks_are_one_record(spark, tmp_path):
    large = "0123456789" * 250_000
    frame = spark.createDataFrame([(i, "u", large if i % 2 else f"page {i % 6}") for i in range(40)], SCHEMA).repartition(8)
    chunks = read_archives(write_archives(frame, f"{tmp_path}/archives")).collect()
    assert len(chunks) == len({(c.record, c.number) for c in chunks})
    stored = [c for c in chunks if c.record_type == "response"]
    assert sum(len(c.data) for c in stored) == len(large) + 3 * len("page 0") and sum(c.last for c in chunks) == 40


def test_empty_table(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")).count() == 0
