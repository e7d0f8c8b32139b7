"""Python workers serve many tasks in turn, so what one task takes or leaves behind counts for all."""

from __future__ import annotations

import os
import time
import tracemalloc

import pyarrow as pa

from shopfloor.llm import packing
from shopfloor.llm.near_duplicates import shingle_sets
from shopfloor.llm.word_hashes import powers, slices
from shopfloor.session import small_batches


def test_hashing_takes_little_memory_beside_the_texts():
    batch = pa.record_batch({"text": [f"word{i} " * 300 for i in range(2000)]})
    powers.cache_clear()
    tracemalloc.start()
    for part in slices(batch, "text"):
        shingle_sets(part["text"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32_000_000


def test_a_worker_forgets_its_words_after_the_last_task(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_SECONDS", 0.2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with packing.tokenizer_in_use(path) as first:
        first.encode(["some words"])
    with packing.tokenizer_in_use(path) as second:
        time.sleep(0.4)
        assert second is first and packing.word_tokenizer.cache_info().currsize == 1
    time.sleep(1)
    assert packing.word_tokenizer.cache_info().currsize == 0


def test_documents_reach_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('some words ', 500) text").mapInArrow(sizes, "size long")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    with small_batches(spark):
        inside = [r["size"] for r in texts.select("size").collect()]
    assert max(inside) < 5_000_000 and sum(inside) > 16_000_000
    assert spark.conf.get(key, None) == before
