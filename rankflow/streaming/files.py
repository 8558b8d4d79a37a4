"""Ingesting edge-list line files as they land, exactly once.

The file stream source records which files it has processed in its
checkpoint, and the file sinks commit each micro-batch through their
metadata logs, so a file seen again after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.sources.text import parse_edge_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def edge_line_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet", files_per_batch: int = 1000) -> DataFrame:
    """The line files landing in ``directory`` as a stream."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(directory)
    )


def ingest_edge_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Append parsed edges to ``<out>/edges`` and malformed lines to ``<out>/quarantine``."""
    parsed = parse_edge_lines(lines)
    outputs = {
        "edges": parsed.edges().select("file", "line_no", F.col("pair_no").cast("int"), "src", "dst"),
        "quarantine": parsed.quarantine(),
    }
    queries = [
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start(f"{out}/{name}")
        for name, df in outputs.items()
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(f"{out}/edges")
