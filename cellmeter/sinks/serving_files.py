"""Serving tables kept as Parquet, partitioned by UTC day.

An alternative to a relational serving database for the hourly reports: each
table is a folder partitioned by ``day_key`` (days since 1970, so any timestamp
fits), and replacing a day means deleting its partition directory and appending
the recomputed rows of that day. Each write gives a day one file, which keeps the
file count far below that of hour partitions. Tables are created by this class, which
only ever deletes day partitions of tables it created.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_KEY = "day_key"


def day_key(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 86400).cast("long")


@dataclass
class ServingFiles:
    spark: SparkSession
    root: str

    def _fs_path(self, path: str):
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def append(self, df: DataFrame, table: str, date_col: str = "date") -> None:
        rows = df.withColumn(DAY_KEY, day_key(F.col(date_col)))
        # A day's rows in one task, so that it does not get a file from every task. The number of tasks is fixed: creating
        # files takes longer than filling them if the days are many and small, so it must not fall to one task.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(tasks, DAY_KEY).write.mode("append").partitionBy(DAY_KEY).parquet(self.path(table))

    def delete_days(self, table: str, keys: list[int]) -> None:
        fs, _ = self._fs_path(self.path(table))
        for k in keys:
            fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{DAY_KEY}={k}"), True)

    def replace_days(self, df: DataFrame, table: str, keys: list[int], date_col: str = "date") -> None:
        """Delete the given days of ``table``, then append ``df`` (their recomputed rows)."""
        self.delete_days(table, keys)
        self.append(df, table, date_col)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table)).drop(DAY_KEY)
