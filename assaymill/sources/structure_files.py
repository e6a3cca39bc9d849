"""Read raw structure files of any size and report unreadable files separately."""

import codecs
import gzip
import zlib
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, lit

from assaymill.sources import task_files
from assaymill.sources.sdf import read_sdf


def _is_bad_gzip(uri: str) -> bool:
    filesystem, path = task_files.resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        try:
            blocks = iter(partial(gzip.open(stream).read, 1 << 20), b"")
            for _ in codecs.iterdecode(blocks, "utf-8"):
                pass
        except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
            return True
    return False


def read_structure_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the records of the readable files at ``path``, and the unreadable files.

    A file is unreadable if it is not valid gzip or UTF-8. A first pass detects these
    files and each file's line ending, so uncompressed files can be split across tasks.
    """
    file_paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    gzip_paths = [file_path for file_path in file_paths if file_path.endswith(".gz")]
    unreadable_paths = set(task_files.for_each_file(spark, gzip_paths, _is_bad_gzip))
    lines_df = spark.read.text(sorted(set(file_paths) - unreadable_paths), lineSep="\n")
    file_formats_df = lines_df.groupBy(input_file_name()).agg(
        expr("bool_and(is_valid_utf8(value))"),
        expr(
            r"if(count_if(value = '$$$$\r') > count_if(value = '$$$$'), '\r\n', '\n')"
        ),
    )
    paths_by_line_ending: dict[str, list[str]] = {"\n": [], "\r\n": []}
    for uri, is_utf8, line_ending in file_formats_df.collect():
        (paths_by_line_ending[line_ending].append if is_utf8 else unreadable_paths.add)(
            unquote(uri)
        )

    lf_df, crlf_df = (
        read_sdf(spark, paths, ending) for ending, paths in paths_by_line_ending.items()
    )
    unreadable_table = pa.table(
        {"file_path": pa.array(sorted(unreadable_paths), pa.string())}
    )
    unreadable_df = spark.createDataFrame(unreadable_table).withColumn(
        "status", lit("unreadable")
    )
    return lf_df.union(crlf_df), unreadable_df
