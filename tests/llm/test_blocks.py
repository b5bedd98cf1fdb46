import pyarrow as pa
from pyspark.sql import functions as F

from cohortloom.llm.blocks import TextBlocks
from tests.support import assert_rows, get_query_plan


def test_each_task_gets_responses_for_one_block_without_sorting(spark):
    num_blocks = 20
    df = spark.range(0, 3 * num_blocks, 1, num_blocks).withColumn(
        "text", F.col("id").cast("string")
    )
    blocks = TextBlocks.write(df)
    responses_df = blocks.requests(lambda batch: {"word": batch["text"]}, "word string")

    def attach_responses(batch, responses):
        words = sorted(map(int, responses["word"].to_pylist()))
        return {"id": batch["id"], "words": pa.array([words] * len(batch))}

    resolved_df = blocks.resolve(
        responses_df, attach_responses, "id bigint, words array<bigint>"
    )
    by_task = resolved_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    ids_per_block = [
        [start, start + 1, start + 2] for start in range(0, 3 * num_blocks, 3)
    ]
    assert_rows(
        by_task.agg(F.sort_array(F.collect_list("id")), F.collect_set("words")).drop(
            "task"
        ),
        [(ids, [ids]) for ids in ids_per_block],
    )
    assert "Sort" not in get_query_plan(resolved_df)
