"""Reading the input tables of a corpus folder.

A corpus folder holds one Parquet table per name (``book_lines.parquet``, ``articles.parquet``, ...). Jobs
read only the columns they use; Spark prunes the rest at the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES = ("books", "book_lines", "ngram_counts", "articles", "arcs", "suggest_requests", "model_cells", "documents")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def corpus_key(folder: str) -> str:
    """Names the stored tables of one corpus folder, apart from those of others."""
    return hashlib.sha1(folder.encode()).hexdigest()[:16]
