"""A quick test whether rows can have a partner in a join, so that the others need no shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.cuckoo import CuckooFilter, build

#: More keys than this, about 60 MB of filters, are not sent to the executors.
MAX_KEYS = 20_000_000
SHARD_KEYS = 200_000


def listed(keys: DataFrame, value: Column) -> Column:
    """Whether `value` may be among `keys` (one column of distinct longs, well spread). It is never false for
    one that is; of the others, one in 10,000 passes. With more than `MAX_KEYS` keys all values pass."""
    name = keys.columns[0]
    count = keys.count()
    if count > MAX_KEYS:
        return F.lit(True)
    shards = count // SHARD_KEYS + 1

    def one(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard["shard"][:1], "held": [build(shard[name].to_numpy().view(np.uint64)).dump()]})

    sharded = keys.where(F.col(name).isNotNull()).withColumn("shard", F.pmod(F.shiftright(name, 40), F.lit(shards)).cast("int"))
    held = {row.shard: bytes(row.held) for row in sharded.groupBy("shard").applyInPandas(one, "shard int, held binary").collect()}
    shared = keys.sparkSession.sparkContext.broadcast(held)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        wanted = values.to_numpy(np.int64)
        shard, found = (wanted >> 40) % shards, np.zeros(len(wanted), bool)
        for number in np.unique(shard):
            if number in shared.value:
                own = shard == number
                found[own] = CuckooFilter.load(shared.value[number]).contains(wanted[own].view(np.uint64))
        return pd.Series(found)

    return test(value)
