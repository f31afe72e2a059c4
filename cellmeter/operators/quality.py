"""Data-quality counts for the subscriber table."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cellmeter.operators.subscribers import SURROUNDING_SPACE
from cellmeter.schemas import SUBSCRIBER_COLUMNS


@F.pandas_udf(BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """Whether each string is already in Unicode NFC form (NULL stays NULL)."""
    return text.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))


def subscriber_quality_report(subscribers: DataFrame) -> DataFrame:
    """One row of counts: repeats, conflicts, missing fields and irregular text.

    Computed as a chain of aggregations: distinct rows with their multiplicity,
    then per id, then one total row. Text checks run once per distinct row.
    """
    rows = subscribers.select(*SUBSCRIBER_COLUMNS)
    per_row = rows.groupBy(*SUBSCRIBER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    flags = {
        "null_email": F.col("email").isNull(),
        "null_quota": F.col("quota").isNull(),
        "null_name": F.col("name").isNull(),
        "zero_quota": F.coalesce(F.col("quota") == 0, F.lit(False)),
        "untrimmed_email": F.coalesce(F.col("email").rlike(SURROUNDING_SPACE), F.lit(False)),
        "non_nfc_name": F.coalesce(~is_nfc(F.col("name")), F.lit(False)),
    }
    flagged = per_row.select("id", "n", *[(c.cast("long") * n).alias(k) for k, c in flags.items()])
    per_id = flagged.groupBy("id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(n - 1).alias("extra"),
        *[F.sum(k).alias(k) for k in flags],
    )
    known = F.col("id").isNotNull()
    total = per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.count("id").alias("distinct_ids"),
        F.sum((known & (F.col("rows") > 1)).cast("long")).alias("repeated_ids"),
        F.sum((known & (F.col("versions") > 1)).cast("long")).alias("conflicting_ids"),
        F.sum("extra").alias("identical_repeats"),
        *[F.sum(k).alias(k) for k in flags],
    )
    cols = [
        "total_rows", "distinct_ids", "repeated_ids", "conflicting_ids", "identical_repeats",
        *flags,
    ]
    return total.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
