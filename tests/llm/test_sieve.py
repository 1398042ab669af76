import numpy as np

from tillhouse.llm import sieve
from tillhouse.llm.arrays import mix64


def test_frequency_filter_grows_to_keep_false_positive_rate_low(spark):
    def hash_with_count_two(batch):
        return mix64(batch["id"].to_numpy().astype(np.uint64)), 2

    frequency_filter = sieve.build_frequency_filter(
        spark.range(50_000).selectExpr("id", "'' AS text"),
        hash_with_count_two,
        2,
        expected=1000,
    )
    passes = frequency_filter.passes(mix64(np.arange(100_000, dtype=np.uint64)))
    assert passes[:50_000].all() and passes[50_000:].mean() < 0.02
