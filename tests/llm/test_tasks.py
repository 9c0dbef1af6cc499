from __future__ import annotations

import pyarrow as pa

from riskloom.llm.tasks import prepare_workers


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    prepare_workers(spark)
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size bigint",
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 << 20
