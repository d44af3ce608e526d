"""Column expressions, all composed from Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
