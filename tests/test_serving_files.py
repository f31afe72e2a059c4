from pathlib import Path

from pyspark.sql import functions as F

from cellmeter.sinks.serving_files import ServingFiles


def test_each_write_gives_a_day_one_file(spark, tmp_path):
    serving = ServingFiles(spark, str(tmp_path))
    # Rows of three days, in every one of four tasks.
    rows = spark.range(0, 120, 1, 4).select(F.timestamp_seconds(F.col("id") % 3 * 86400).alias("date"), F.col("id").alias("total"))
    serving.append(rows, "t")
    files = lambda: [len(list(day.glob("*.parquet"))) for day in sorted(Path(tmp_path, "t").glob("day_key=*"))]
    assert files() == [1, 1, 1]
    serving.replace_days(rows.where("total < 60 and total % 3 < 2"), "t", [0, 1, 2])
    assert files() == [1, 1]
    assert sorted(r.total for r in serving.read("t").collect()) == [n for n in range(60) if n % 3 < 2]
