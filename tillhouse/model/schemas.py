"""Schemas of the input tables and the twelve warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

BIGINT = LongType()
INT = IntegerType()
MONEY = DecimalType(7, 2)
MONEY_TOTAL = DecimalType(17, 2)
RATE = DecimalType(5, 2)
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRING = StringType()


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table name and its ordered column definitions. All columns are nullable."""

    name: str
    fields: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def struct(self) -> StructType:
        """The Spark schema. VARCHAR is stored as STRING, so over-length values are reported, never truncated."""
        storage_types = self.fields | dict.fromkeys(self.max_lengths, STRING)
        return StructType(
            [StructField(name, dtype) for name, dtype in storage_types.items()]
        )

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.fields.items()
            if isinstance(dtype, VarcharType)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df`, in order, and cast them to the declared types."""
        return df.selectExpr(*self._casts(given=self.columns))

    def pad(self, df: DataFrame) -> DataFrame:
        """Like `conform`, but fill columns missing from `df` with nulls."""
        return df.selectExpr(*self._casts(given=df.columns))

    def empty(self, spark: SparkSession) -> DataFrame:
        return (
            spark.range(0, numPartitions=1).selectExpr(*self._casts(given=[])).limit(0)
        )

    def _casts(self, given: list[str]) -> list[str]:
        sql_types = {field.name: field.dataType.simpleString() for field in self.struct}
        return [
            f"CAST({name if name in given else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in sql_types.items()
        ]


def define_schema(name: str, /, **fields: DataType) -> TableSchema:
    return TableSchema(name, fields)


# Source extracts: same columns as the corresponding TPC-DS tables.

SRC_CUSTOMER = define_schema(
    "src_customer",
    c_customer_sk=BIGINT,
    c_customer_id=VarcharType(16),
    c_current_cdemo_sk=BIGINT,
    c_current_hdemo_sk=BIGINT,
    c_current_addr_sk=BIGINT,
    c_first_shipto_date_sk=BIGINT,
    c_first_sales_date_sk=BIGINT,
    c_salutation=VarcharType(10),
    c_first_name=VarcharType(20),
    c_last_name=VarcharType(30),
    c_preferred_cust_flag=VarcharType(1),
    c_birth_day=BIGINT,
    c_birth_month=BIGINT,
    c_birth_year=BIGINT,
    c_birth_country=VarcharType(20),
    c_login=VarcharType(13),
    c_email_address=VarcharType(50),
    c_last_review_date=VarcharType(10),
)

SRC_ITEM = define_schema(
    "src_item",
    i_item_sk=BIGINT,
    i_item_id=VarcharType(16),
    i_rec_start_date=DATE,
    i_rec_end_date=DATE,
    i_item_desc=VarcharType(200),
    i_current_price=MONEY,
    i_wholesale_cost=MONEY,
    i_brand_id=BIGINT,
    i_brand=VarcharType(50),
    i_class_id=BIGINT,
    i_class=VarcharType(50),
    i_category_id=BIGINT,
    i_category=VarcharType(50),
    i_manufact_id=BIGINT,
    i_manufact=VarcharType(50),
    i_size=VarcharType(20),
    i_formulation=VarcharType(20),
    i_color=VarcharType(20),
    i_units=VarcharType(10),
    i_container=VarcharType(10),
    i_manager_id=BIGINT,
    i_product_name=VarcharType(50),
)

SRC_STORE = define_schema(
    "src_store",
    s_store_sk=BIGINT,
    s_store_id=VarcharType(16),
    s_rec_start_date=DATE,
    s_rec_end_date=DATE,
    s_closed_date_sk=BIGINT,
    s_store_name=VarcharType(50),
    s_number_employees=BIGINT,
    s_floor_space=BIGINT,
    s_hours=VarcharType(20),
    s_manager=VarcharType(40),
    s_market_id=BIGINT,
    s_geography_class=VarcharType(100),
    s_market_desc=VarcharType(100),
    s_market_manager=VarcharType(40),
    s_division_id=BIGINT,
    s_division_name=VarcharType(50),
    s_company_id=BIGINT,
    s_company_name=VarcharType(50),
    s_street_number=VarcharType(10),
    s_street_name=VarcharType(60),
    s_street_type=VarcharType(15),
    s_suite_number=VarcharType(10),
    s_city=VarcharType(60),
    s_county=VarcharType(30),
    s_state=VarcharType(2),
    s_zip=VarcharType(10),
    s_country=VarcharType(20),
    s_gmt_offset=RATE,
    s_tax_precentage=RATE,
)

SRC_STORE_SALES = define_schema(
    "src_store_sales",
    ss_sold_date_sk=BIGINT,
    ss_sold_time_sk=BIGINT,
    ss_item_sk=BIGINT,
    ss_customer_sk=BIGINT,
    ss_cdemo_sk=BIGINT,
    ss_hdemo_sk=BIGINT,
    ss_addr_sk=BIGINT,
    ss_store_sk=BIGINT,
    ss_promo_sk=BIGINT,
    ss_ticket_number=BIGINT,
    ss_quantity=BIGINT,
    ss_wholesale_cost=MONEY,
    ss_list_price=MONEY,
    ss_sales_price=MONEY,
    ss_ext_discount_amt=MONEY,
    ss_ext_sales_price=MONEY,
    ss_ext_wholesale_cost=MONEY,
    ss_ext_list_price=MONEY,
    ss_ext_tax=MONEY,
    ss_coupon_amt=MONEY,
    ss_net_paid=MONEY,
    ss_net_paid_inc_tax=MONEY,
    ss_net_profit=MONEY,
)

DATE_DIM = define_schema("date_dim", d_date_sk=BIGINT, d_date=DATE)
TIME_DIM = define_schema(
    "time_dim", t_time_sk=BIGINT, t_hour=BIGINT, t_minute=BIGINT, t_second=BIGINT
)

EXTRACTS = (SRC_CUSTOMER, SRC_ITEM, SRC_STORE, SRC_STORE_SALES, DATE_DIM, TIME_DIM)

# Bronze: the extracts with their date and time keys resolved.

BRONZE_CUSTOMER = define_schema("customer", **SRC_CUSTOMER.fields, c_created_date=DATE)
BRONZE_ITEM = define_schema("item", **SRC_ITEM.fields)
BRONZE_STORE = define_schema("store", **SRC_STORE.fields, closed_date=DATE)
BRONZE_STORE_SALES = define_schema(
    "store_sales", **SRC_STORE_SALES.fields, ss_sold_date=DATE, ss_sold_time=STRING
)

# Silver: cleaned rows with warehouse column names. Rows are soft-deleted with `is_deleted`.

SILVER_CUSTOMER = define_schema(
    "customer",
    customer_id=BIGINT,
    customer_ext_id=VarcharType(16),
    first_name=VarcharType(20),
    email_address_hash=VarcharType(32),
    last_name=VarcharType(30),
    preferred_cust_flag=VarcharType(1),
    birth_day=BIGINT,
    birth_month=BIGINT,
    birth_year=BIGINT,
    created_date=DATE,
    is_deleted=FLAG,
    attribute_hash=VarcharType(32),
)

SILVER_ITEM = define_schema(
    "item",
    item_id=BIGINT,
    item_ext_id=VarcharType(16),
    product_name=VarcharType(50),
    category=VarcharType(50),
    brand=VarcharType(50),
    color=VarcharType(20),
    size=VarcharType(20),
    add_date=DATE,
    discontinued_date=DATE,
    is_deleted=FLAG,
)

SILVER_STORE = define_schema(
    "store",
    store_id=BIGINT,
    store_ext_id=VarcharType(16),
    store_name=VarcharType(50),
    store_company_name=VarcharType(50),
    store_city=VarcharType(60),
    store_county=VarcharType(30),
    store_state=VarcharType(2),
    store_zip=VarcharType(10),
    store_country=VarcharType(20),
    add_date=DATE,
    discontinued_date=DATE,
    is_deleted=FLAG,
    attribute_hash=VarcharType(32),
)

SILVER_STORE_SALES = define_schema(
    "store_sales",
    ticket_number=BIGINT,
    customer_id=BIGINT,
    store_id=BIGINT,
    item_id=BIGINT,
    quantity=BIGINT,
    sales_price=MONEY,
    ext_sales_price=MONEY,
    coupon_amt=MONEY,
    paid_amount=MONEY,
    ss_sold_date=DATE,
    sold_at=TIMESTAMP,
    is_deleted=FLAG,
)

# Gold: the star schema. An SCD2 version is valid from `from_dt` (inclusive) to `to_dt` (exclusive).

DIM_CUSTOMER = define_schema(
    "dim_customer",
    customer_id=BIGINT,
    customer_ext_id=VarcharType(16),
    first_name=VarcharType(20),
    last_name=VarcharType(30),
    email_address_hash=VarcharType(32),
    preferred_cust_flag=VarcharType(1),
    birth_day=BIGINT,
    birth_month=BIGINT,
    birth_year=BIGINT,
    created_date=DATE,
    from_dt=TIMESTAMP,
    to_dt=TIMESTAMP,
    current_flag=FLAG,
    attribute_hash=VarcharType(32),
)

DIM_ITEM = define_schema(
    "dim_item",
    item_id=BIGINT,
    item_ext_id=VarcharType(16),
    product_name=VarcharType(50),
    category=VarcharType(50),
    brand=VarcharType(50),
    color=VarcharType(20),
    size=VarcharType(20),
    add_date=DATE,
    discontinued_date=DATE,
)

DIM_STORE = define_schema(
    "dim_store",
    store_id=BIGINT,
    store_ext_id=VarcharType(16),
    store_name=VarcharType(50),
    store_company_name=VarcharType(50),
    store_city=VarcharType(60),
    store_county=VarcharType(30),
    store_state=VarcharType(2),
    store_zip=VarcharType(10),
    store_country=VarcharType(20),
    add_date=DATE,
    discontinued_date=DATE,
    from_dt=TIMESTAMP,
    to_dt=TIMESTAMP,
    current_flag=FLAG,
    attribute_hash=VarcharType(32),
)

FACT_STORE_SALES = define_schema(
    "fact_store_sales",
    ticket_number=BIGINT,
    customer_id=BIGINT,
    item_id=BIGINT,
    store_id=BIGINT,
    quantity=BIGINT,
    sales_price=MONEY,
    ext_sales_price=MONEY,
    coupon_amt=MONEY,
    paid_amount=MONEY,
    sold_at=TIMESTAMP,
    sale_year=INT,
    sale_month=INT,
    sale_day=INT,
    sale_hour=INT,
    sale_minute=INT,
)

# Operational inputs. A change log has these three metadata columns, followed by the full bronze row.

CHANGE_HEADER = {"change_seq": BIGINT, "change_action": STRING, "batch_ts": TIMESTAMP}

TASK_RUNS = define_schema(
    "task_runs",
    run_id=BIGINT,
    cycle_id=BIGINT,
    deployment=STRING,
    task_name=STRING,
    predecessors=ArrayType(STRING),
    task_state=STRING,
    scheduled_time=TIMESTAMP,
    started_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    error_message=STRING,
)

SALE_REQUESTS = define_schema(
    "sale_requests",
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    no_of_records=INT,
    create_new_customer=FLAG,
    customer_id=BIGINT,
    receipt_json=STRING,
)
