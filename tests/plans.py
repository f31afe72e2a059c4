"""Physical-plan text of a DataFrame, for checks on pruning and pushdown."""

from pyspark.sql import DataFrame


def formatted_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def executed_plan(df: DataFrame) -> str:
    """The final adaptive plan, after running ``df`` (use on small inputs)."""
    qe = df._jdf.queryExecution()
    qe.toRdd().count()
    return df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(qe, "formatted")
