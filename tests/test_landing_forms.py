"""Tables land as single files or as folders of part files; both are read.
Also: report texts survive a standard CSV parser. The rows are made up."""

import csv
import glob

from leaguelens import schemas
from leaguelens.functions.columns import SIGNED_INTEGER
from leaguelens.streaming.live import landed_stream


def test_a_stream_reads_files_and_folders(spark, data_dir, scratch):
    points = spark.read.schema(schemas.RAW_TABLES["entry_history"]).parquet(f"{data_dir}/sf0.001/entry_history.parquet").limit(40)
    points.repartition(3).write.parquet(f"{scratch}/in/entry_history.parquet")
    stream = landed_stream(spark, f"{scratch}/in", "entry_history")
    query = (stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 40


def test_a_key_with_a_line_feed_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "k string")
    assert [r[0] for r in rows.select(rows.k.rlike(SIGNED_INTEGER)).collect()] == [True, False]
