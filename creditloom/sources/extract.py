"""CSV extracts for dashboard tools, with ISO dates, rounded decimals and a UTF-8 byte-order mark (BOM)."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from creditloom.functions.sql import quote
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import TEXT, layout

DECIMAL_PLACES = 4

_BYTE_ORDER_MARK = "\ufeff"
_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(output: OutputFolder, name: str, df: DataFrame) -> None:
    """Overwrite a CSV extract. Each task writes its own file, which starts with a BOM and a header row."""
    formatted_df = df.selectExpr(
        *(f"{_format_as_string(field)} AS {quote(field.name)}" for field in df.schema)
    )
    bom_df = formatted_df.withColumnRenamed(
        df.columns[0], _BYTE_ORDER_MARK + df.columns[0]
    )
    bom_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(output.path(name))


def read_extract(output: OutputFolder, name: str, schema: StructType) -> DataFrame:
    """Read a CSV extract using its source table's ``schema``, keeping dates as strings as a dashboard tool would."""
    column_types = {
        field.name: TEXT if isinstance(field.dataType, _DATE_TYPES) else field.dataType
        for field in schema
    }
    reader = output.spark.read.schema(layout(**column_types)).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(output.path(name))


def _format_as_string(field: StructField) -> str:
    column = quote(field.name)
    if isinstance(field.dataType, _DATE_TYPES):
        return f"string(date({column}))"
    if isinstance(field.dataType, DoubleType):
        # Doubles outside the range below would be formatted in scientific notation, so cast them to decimal.
        rounded = f"bround({column}, {DECIMAL_PLACES})"
        fixed_point = f"coalesce(string(try_cast({rounded} AS DECIMAL(38, {DECIMAL_PLACES}))), string({column}))"
        return f"if(abs({column}) BETWEEN 0.001D AND 9999999D OR {column} = 0, string({rounded}), {fixed_point})"
    return f"nullif(string({column}), '')"
