"""Match a large DataFrame against a lookup table of any size, broadcast in blocks."""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

Batches = Iterator[pa.RecordBatch]


def map_against_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    block_bytes: int,
    prepare: Callable[[pa.Table], tuple],
    search: Callable[[Batches, tuple], Batches],
    schema: str,
) -> DataFrame:
    """Union the results of ``search`` on ``df`` for each prepared lookup block.

    ``lookup_df`` must have a flat schema. It is hash-partitioned into blocks of about
    ``block_bytes``, based on its estimated size. Each block is broadcast separately
    and costs one scan of ``df``, which is never shuffled.
    """
    varlen_cols = [
        name for name, dtype in lookup_df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [coalesce(octet_length(name), lit(0)) for name in varlen_cols]
    (n_bytes,) = lookup_df.select(
        F.sum(sum(lengths, lit(8 * len(lookup_df.columns))))
    ).first()
    n_blocks = max(1, ceil((n_bytes or 0) / block_bytes))
    block_id_col = pmod(xxhash64(*lookup_df.columns), lit(n_blocks))

    def search_block(block_id: int) -> DataFrame:
        prepared = prepare(lookup_df.filter(block_id_col == block_id).toArrow())
        # Broadcast a plain tuple so executors can unpickle it without this package.
        block = df.sparkSession.sparkContext.broadcast(tuple(prepared))
        return df.mapInArrow(lambda batches: search(batches, block.value), schema)

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))
