"""Reading the texts of an Arrow batch without holding them all twice."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from ledgerline.llm.recurrent import each_text


def test_texts_become_python_objects_a_few_at_a_time():
    texts = pa.array([b"x" * 4096, None, b""] * 2000, pa.binary())
    tracemalloc.start()
    count = sum(1 for _ in each_text(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(texts)
    assert peak < 2 << 20, "all of them take 8 MB"
    assert list(each_text(texts)) == texts.to_pylist()
