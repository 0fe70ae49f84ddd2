import pyarrow as pa
from pyspark.sql import functions as F

from meterhouse.llm.tasks import MAX_CHUNK_BYTES, add_computed_columns


def test_batch_results_do_not_accumulate_in_worker_memory(spark):
    def inflate(texts):
        return [(text.encode() * 8, pa.total_allocated_bytes()) for text in texts]

    text_col = F.rpad(F.col("id").cast("string"), MAX_CHUNK_BYTES // 2, "x")
    result_df = add_computed_columns(
        spark.range(24, numPartitions=1),
        text_col,
        inflate,
        "inflated binary, held long",
    )

    rows = result_df.select(
        "held", (F.col("inflated") == F.repeat(text_col, 8).cast("binary")).alias("own")
    ).collect()

    assert [row.own for row in rows] == [True] * 24
    assert (
        max(row.held for row in rows) - min(row.held for row in rows)
        < 32 * MAX_CHUNK_BYTES
    )
