"""A two-level index for looking up archived pages by URL without scanning the archives.

The first level stores one line per capture in gzip blocks, sorted by a key that starts
with the reversed host. The second is a directory with one row per block. A lookup
binary-searches the directory, decompresses only the blocks that overlap its key range,
and binary-searches those.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaymill.llm.blocks import Batches, map_against_blocks
from assaymill.llm.ragged import parent_indices, concat_ranges
from assaymill.llm.url_templates import extract_host
from assaymill.llm.warc import CAPTURE_SCHEMA, GZIP_FORMAT, write_members
from assaymill.sources import files
from assaymill.sources.task_files import resolve_uri

BLOCK_LINES = 3000
# How much of the directory is loaded into memory and searched at a time.
DIRECTORY_BYTES = 32 << 20

_DIRECTORY_SCHEMA = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_BLOCK_COLUMNS = ["file", "offset", "length"]
_LAST_CHARACTER = "\U0010ffff"


def url_key(url: Column) -> Column:
    """Convert ``https://www.Example.org:443/a?b#c`` to ``org,example,www)/a?b``.

    Captures that share a domain or path prefix then sort together. Non-URL text is
    treated as a path with an empty host. Whitespace and control characters are all
    replaced with ``%20``.
    """
    url = coalesce(url, lit(""))
    host = regexp_replace(extract_host(url), r"(?s)^.*@|:[0-9]*\z", "")
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    path_and_query = regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    path = when(url.contains("://"), path_and_query).otherwise(url)
    key = concat(reversed_host, lit(")/"), regexp_replace(path, "^/", ""))
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def exact_url_bounds(url: Column) -> list[Column]:
    """Return the ``low`` and ``high`` keys that match all captures of one URL."""
    return [url_key(url).alias("low"), url_key(url).alias("high")]


def prefix_bounds(prefix: Column) -> list[Column]:
    """Return the ``low`` and ``high`` keys for a prefix such as ``org,example,``."""
    return [prefix.alias("low"), concat(prefix, lit(_LAST_CHARACTER)).alias("high")]


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def write_index(
    captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of the output of ``warc.write_archives`` to a new ``index_dir``.

    The block directory is committed last, and blocks it doesn't reference are never
    read. The captures of one URL may span multiple blocks and files.
    """
    index_dir = files.qualify(captures.sparkSession, index_dir)

    def build_blocks(rows: Iterator[tuple]) -> Iterator[tuple[bytes, dict]]:
        while block := list(islice(rows, block_lines)):
            lines = "".join(f"{key} {capture}\n" for key, capture in block)
            yield lines.encode(), {"first_key": block[0][0], "last_key": block[-1][0]}

    def write_partition(batches: Batches) -> Batches:
        for entries in write_members(
            build_blocks(_rows(batches)), index_dir, ".cdx.gz"
        ):
            yield pa.RecordBatch.from_pylist(entries, _DIRECTORY_SCHEMA)

    lines = captures.select(
        url_key(col("url")).alias("key"),
        to_json(struct(*CAPTURE_SCHEMA.names)).alias("capture"),
    )
    sort_columns = lines.columns
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        sort_columns
    )
    directory = sorted_lines.mapInArrow(
        write_partition, from_arrow_schema(_DIRECTORY_SCHEMA)
    )
    directory.write.parquet(f"{index_dir}/directory")


def _sort_directory(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    blocks = blocks.sort_by([("first_key", "ascending"), ("last_key", "ascending")])
    keys = blocks["first_key"].to_numpy(), blocks["last_key"].to_numpy()
    return *keys, blocks.select(_BLOCK_COLUMNS)


def _bisect_directory(batches: Batches, directory: tuple) -> Batches:
    first_keys, last_keys, blocks = directory
    for key_ranges in batches:
        low, high = (keys.to_numpy(zero_copy_only=False) for keys in key_ranges.columns)
        first_block = np.searchsorted(last_keys, low)
        n_blocks = np.maximum(
            np.searchsorted(first_keys, high, "right") - first_block, 0
        )
        matched_ranges = key_ranges.take(parent_indices(n_blocks))
        matched_blocks = blocks.take(concat_ranges(first_block, n_blocks))
        lookups = pa.table(
            matched_blocks.columns + matched_ranges.columns,
            [*_BLOCK_COLUMNS, "low", "high"],
        )
        yield from lookups.to_batches()


def find_captures(
    key_ranges: DataFrame, index_dir: str, directory_bytes: int = DIRECTORY_BYTES
) -> DataFrame:
    """Return the captures whose keys fall in any inclusive ``low`` to ``high`` range.

    Each capture is returned once, even if it matches several ranges. Ranges with a null
    bound or no matches produce no rows.
    """
    spark = key_ranges.sparkSession
    index_dir = files.qualify(spark, index_dir)

    def search_blocks(batches: Batches) -> Batches:
        filesystem, root = resolve_uri(index_dir)
        by_block = groupby(_rows(batches), itemgetter(0, 1, 2))
        for (file_name, offset, length), block_lookups in by_block:
            with filesystem.open_input_file(f"{root}/{file_name}") as index_file:
                block = zlib.decompress(index_file.read_at(length, offset), GZIP_FORMAT)
            lines = block.decode().split("\n")[:-1]
            keys, captures = zip(*(line.split(" ", 1) for line in lines))
            match_mask = np.zeros(len(keys), bool)
            for *_, low, high in block_lookups:
                match_mask[bisect_left(keys, low) : bisect_right(keys, high)] = True
            yield pa.record_batch({"capture": pa.array(captures).filter(match_mask)})

    lookups = map_against_blocks(
        key_ranges.select("low", "high").dropna().distinct(),
        spark.read.schema(from_arrow_schema(_DIRECTORY_SCHEMA)).parquet(
            f"{index_dir}/directory"
        ),
        directory_bytes,
        _sort_directory,
        _bisect_directory,
        "file string, offset long, length long, low string, high string",
    )
    # Rebalancing splits a hot block's lookups across partitions, hence the distinct.
    return (
        lookups.hint("rebalance", *_BLOCK_COLUMNS)
        .sortWithinPartitions(_BLOCK_COLUMNS)
        .mapInArrow(search_blocks, "capture string")
        .distinct()
        .select(
            from_json("capture", from_arrow_schema(CAPTURE_SCHEMA)).alias("capture")
        )
        .select("capture.*")
    )
