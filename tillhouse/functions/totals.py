"""Sum aggregations that return zero instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.model.schemas import MONEY_TOTAL


def total(amount: ColumnOrName) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def money_total(amount: ColumnOrName) -> Column:
    return total(amount).cast(MONEY_TOTAL)
