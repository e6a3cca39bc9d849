"""Read and write SDF structure files, with one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from assaymill.functions import sdf

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_records(text_df: DataFrame, column: str) -> DataFrame:
    """Explode a column of file text into one ``record_text`` row per non-blank record."""
    record_col = explode(split(column, sdf.TERMINATOR_LINE))
    records_df = text_df.withColumn("record_text", record_col).drop(column)
    return records_df.filter(~sdf.is_blank("record_text"))


def read_sdf(
    spark: SparkSession, path: str | list[str], line_ending: str = "\n"
) -> DataFrame:
    """Read the ``file_name`` and ``record_text`` of all records in well-formed files.

    Uncompressed files of any size are split across tasks, while each gzipped file is
    streamed by a single task. All files must use ``line_ending``; for files of unknown
    origin use ``structure_files.read_structure_files``.
    """
    raw_df = spark.read.text(path, lineSep="\n$$$$" + line_ending)
    text_df = raw_df.selectExpr("_metadata.file_name", r"value || '\n' AS text")
    return split_records(text_df, "text")


def write_sdf(records: DataFrame, path: str) -> None:
    """Write the ``record_text`` values of each partition as one structure file.

    A value must not contain a ``$$$$`` line, or it would be read back as two records.
    """
    # Spark's text reader strips a file's leading byte order mark (BOM), so duplicate it
    # if it is part of the first record. The ID's low 33 bits are the row index within
    # the partition.
    bom_expr = f"""if(monotonically_increasing_id() % shiftleft(1L, 33) = 0
        AND startswith(record_text, '{_BYTE_ORDER_MARK}'), '{_BYTE_ORDER_MARK}', '')"""
    # The separator supplies the last line ending, which must not absorb a trailing CR.
    body_expr = r"""CASE
        WHEN endswith(record_text, '\n') THEN substring_index(
            record_text || '$$$$\n', '\n$$$$\n', 1)
        WHEN endswith(record_text, '\r') THEN record_text || '\r'
        ELSE record_text END"""
    records.selectExpr(f"{bom_expr} || {body_expr}").write.text(
        path, lineSep="\n$$$$\n"
    )


def read_shards(spark: SparkSession, path: str, num_shards: int) -> DataFrame:
    """Read the ``shard_no`` and ``record_text`` of every record in a sharded output.

    Part files are assigned to shards round-robin by file number.
    """
    file_no_expr = "int(regexp_extract(file_name, '^part-([0-9]+)'))"
    shard_no_expr = f"{file_no_expr} % {int(num_shards)} AS shard_no"
    return read_sdf(spark, path, "\n").selectExpr(shard_no_expr, "record_text")
