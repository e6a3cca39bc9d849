"""Backfill a streaming job's tables from historical data before it takes live input."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.schemas import Schema, to_ddl
from assaymill.sources import files
from assaymill.streaming.jobs import StreamingJob


def read_folder(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)


def replay(job: StreamingJob, history_df: DataFrame, n_chunks: int = 3) -> DataFrame:
    """Replay all of ``history_df`` through a job and return the job's result.

    Rows are moved into the job's ``inbox`` directory in chunks. The job stops after
    each chunk and resumes from its checkpoint, as in scheduled runs. No job depends on
    arrival order, so rows are assigned to chunks at random and need no sort.
    """
    spark, schema = job.spark, job.input_schema
    staging_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"
    chunk_expr = f"int(rand(0) * {int(n_chunks)}) AS instalment"
    chunked_df = history_df.selectExpr(*schema, chunk_expr)
    chunked_df.write.partitionBy("instalment").parquet(staging_dir)
    names = [
        n for n in files.list_names(spark, staging_dir) if n.startswith("instalment=")
    ]
    if not names:
        # Empty history must still produce a batch, or there would be no tables to read.
        history_df.select(*schema).write.parquet(f"{staging_dir}/empty")
    for name in names or ["empty"]:
        files.move(
            spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name.replace('=', '-')}"
        )
        job.start(read_folder(spark, inbox_dir, schema)).awaitTermination()
    return job.result()
