"""Token counts in files of known documents, with blocks shorter and longer than these."""

import random

import numpy as np
import pytest

from milpa.llm.token_counts import document_token_counts

END = 9


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 20])
def test_counts_across_blocks(spark, tmp_path, block):
    random.seed(block)
    expected, files = [], []
    for f in range(4):
        lengths = [random.choice([0, 0, 1, 2, 5, 40, 200]) for _ in range(f * 4)]
        rest = random.choice([0, 7])
        tokens = [t for n in lengths for t in [*random.choices(range(9), k=n), END]] + [1] * rest
        path = f"{tmp_path}/{f}.bin"
        np.array(tokens, "<u4").tofile(path)
        files.append((path, "clash"))
        expected += [(path, i, n, True) for i, n in enumerate(lengths)] + [(path, len(lengths), rest, False)] * (rest > 0)
    frame = spark.createDataFrame([*files, files[0], (None, None)], "file string, block string")
    found = document_token_counts(frame, END, "<u4", block)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_broken_file_and_no_files(spark, tmp_path):
    (tmp_path / "odd.bin").write_bytes(b"123")
    with pytest.raises(Exception, match="whole tokens"):
        document_token_counts(spark.createDataFrame([(f"{tmp_path}/odd.bin",)], "file string"), END).collect()
    assert document_token_counts(spark.createDataFrame([], "file string"), END).count() == 0
