import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

SCHEMA = "book_id bigint, line_no bigint, line string, ingested_at timestamp"


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def line_stream(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")


def test_update_log_snapshots_keep_the_current_table(spark, scratch):
    from corpusrank.streaming.sinks import UpdateLog
    log = UpdateLog(spark, f"{scratch}/log", ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k string, v bigint"), i)
    assert log.snapshots.committed_versions() == [2, 4]
    assert sorted(log.current().collect()) == [("a", 3), ("b", 5), ("c", 1)]


REQUEST_SCHEMA = ("request_id bigint, session_id bigint, term string, client string, "
                  "requested_at timestamp, received_at timestamp")
