import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tests.support.comparing import collect_rows
from tillhouse.llm import sharding


def test_shard_count_scales_with_key_count_with_one_task_per_shard(
    spark, monkeypatch, configure
):
    class PartitionIdLookup:
        def values_of(self, keys):
            return pa.array(np.full(len(keys), TaskContext.get().partitionId()))

    def finish(joined):
        return {"task": joined.values.take(joined.slots)}

    monkeypatch.setattr(sharding, "SHARD_KEYS", 1000)
    configure({"spark.sql.shuffle.partitions": "2"})
    keys_df = spark.range(12_000).selectExpr("array(string(id)) AS keys")
    joined_df = sharding.join_positions(
        keys_df, iter, PartitionIdLookup, finish, "task BIGINT", n_keys=12_000
    )
    shard_sizes = dict(collect_rows(joined_df.groupBy("task").count()))
    assert len(shard_sizes) == 12 and max(shard_sizes.values()) < 1200
