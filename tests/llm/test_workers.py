"""What Python workers still hold after a task."""

from __future__ import annotations

import pyarrow as pa

from viewpulse.llm import packing
from viewpulse.llm.tokens import encoder, rank_file


def test_workers_hold_no_tokens_after_packing(spark):
    path = rank_file()

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(encoder(path))])], ["pieces"])

    docs = spark.createDataFrame([(k, f"first word{k} again{k}") for k in range(200)], "doc_id bigint, text string")
    assert packing.pack(docs).collect()
    assert {row["pieces"] for row in spark.range(0, 64, 1, 32).mapInArrow(held, "pieces bigint").collect()} == {0}
