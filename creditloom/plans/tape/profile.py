"""Column-level profiling of the loan tape."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from creditloom.operators.profiling import profile_columns
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.sources.tables import get_columns_by_type, read_table

REPORTED_PERCENTILES = (1, 10, 25, 30, 50, 75, 90, 99)


def tape_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every tape column: type, missing values, distinct values and numeric range."""
    tape = read_table(spark, data_dir, "loan_tape").drop("row_id")
    return profile_columns(tape, tape.columns)


def approx_tape_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of every numeric tape column in a single scan."""
    tape = read_table(spark, data_dir, "loan_tape")
    return approximate_quantiles(
        tape, get_columns_by_type(tape, DoubleType), REPORTED_PERCENTILES
    )
