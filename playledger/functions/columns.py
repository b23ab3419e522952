"""Helpers that let expression builders accept a Column or a column name, like Spark's built-in functions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots or other special characters."""
    return "`{}`".format(name.replace("`", "``"))


def expression_to_sql(spark: SparkSession, expression: Column) -> str:
    """Render an expression of built-in scalar functions as SQL text, e.g. for a persistent view definition."""
    return spark._jsparkSession.expression(expression._jc).sql()
