"""Definitions of the four business entities.

The initial load and the incremental refresh share these definitions, so both clean, validate and
hash rows in the same way.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import time_of_day, timestamp_at
from tillhouse.functions.hashing import fingerprint
from tillhouse.model import schemas
from tillhouse.model.schemas import TableSchema, define_schema


@dataclass(frozen=True, eq=False)
class Entity:
    """Schemas and transformation rules for one entity across the source, bronze, silver and gold layers.

    Attributes:
        key: Silver columns that form the merge key.
        renamed: Mapping from silver column names to the bronze columns they are copied from.
        quality_rule: SQL predicate that a bronze row must satisfy to be loaded into silver.
        derived: Silver columns that are computed from a bronze row.
        tracked: Bronze columns hashed into `attribute_hash`, in order. A change in any creates a new SCD2 version.
        valid_from: Silver date column that starts a loaded row's first version; None if gold keeps no history.
    """

    source: TableSchema
    bronze: TableSchema
    silver: TableSchema
    gold: TableSchema
    key: list[str]
    renamed: dict[str, str]
    quality_rule: str
    derived: dict[str, Callable[[DataFrame], Column]] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()
    valid_from: str | None = None

    @property
    def name(self) -> str:
        return self.bronze.name

    @property
    def bronze_key(self) -> list[str]:
        return [self.renamed[column] for column in self.key]

    @property
    def log(self) -> TableSchema:
        """Schema of the change log for the entity's bronze table."""
        return define_schema(
            f"{self.name}_changes", **schemas.CHANGE_HEADER, **self.bronze.fields
        )

    @property
    def journal(self) -> TableSchema:
        """Schema of the journal, which stores changes as silver rows with an effective timestamp."""
        header = {**schemas.CHANGE_HEADER, "effective_ts": schemas.TIMESTAMP}
        return define_schema(f"{self.name}_journal", **header, **self.silver.fields)

    def attribute_hash(self) -> Column:
        """Return the hash of a bronze row's tracked columns."""
        return fingerprint(self.tracked)

    def project(
        self, bronze: DataFrame, is_deleted: str, *extra_exprs: str
    ) -> DataFrame:
        """Project bronze rows to the silver columns, preceded by the SQL expressions in `extra_exprs`."""
        derived_columns = {
            name: build_column(bronze) for name, build_column in self.derived.items()
        }
        if self.tracked:
            derived_columns["attribute_hash"] = self.attribute_hash()
        source_exprs = {**self.renamed, "is_deleted": is_deleted}
        silver_exprs = (
            f"{source_exprs.get(name, name)} AS {name}" for name in self.silver.columns
        )
        return bronze.withColumns(derived_columns).selectExpr(
            *extra_exprs, *silver_exprs
        )


def _sale_timestamp(bronze: DataFrame) -> Column:
    """Build the sale timestamp, reusing `time_of_day` if present, as parsing the time costs more than reading a row."""
    has_parsed_time = "time_of_day" in bronze.columns
    return timestamp_at(
        "ss_sold_date",
        "time_of_day" if has_parsed_time else time_of_day("ss_sold_time"),
    )


CUSTOMER = Entity(
    source=schemas.SRC_CUSTOMER,
    bronze=schemas.BRONZE_CUSTOMER,
    silver=schemas.SILVER_CUSTOMER,
    gold=schemas.DIM_CUSTOMER,
    key=["customer_id"],
    renamed={
        "customer_id": "c_customer_sk",
        "customer_ext_id": "c_customer_id",
        "first_name": "c_first_name",
        "last_name": "c_last_name",
        "preferred_cust_flag": "c_preferred_cust_flag",
        "birth_day": "c_birth_day",
        "birth_month": "c_birth_month",
        "birth_year": "c_birth_year",
        "created_date": "c_created_date",
    },
    quality_rule="c_customer_sk IS NOT NULL",
    derived={"email_address_hash": lambda bronze: F.md5(bronze["c_email_address"])},
    tracked=(
        "c_first_name",
        "c_last_name",
        "c_email_address",
        "c_preferred_cust_flag",
        "c_birth_day",
        "c_birth_month",
        "c_birth_year",
        "c_created_date",
    ),
    valid_from="created_date",
)

ITEM = Entity(
    source=schemas.SRC_ITEM,
    bronze=schemas.BRONZE_ITEM,
    silver=schemas.SILVER_ITEM,
    gold=schemas.DIM_ITEM,
    key=["item_id"],
    renamed={
        "item_id": "i_item_sk",
        "item_ext_id": "i_item_id",
        "product_name": "i_product_name",
        "category": "i_category",
        "brand": "i_brand",
        "color": "i_color",
        "size": "i_size",
        "add_date": "i_rec_start_date",
        "discontinued_date": "i_rec_end_date",
    },
    quality_rule="i_item_sk IS NOT NULL",
)

STORE = Entity(
    source=schemas.SRC_STORE,
    bronze=schemas.BRONZE_STORE,
    silver=schemas.SILVER_STORE,
    gold=schemas.DIM_STORE,
    key=["store_id"],
    renamed={
        "store_id": "s_store_sk",
        "store_ext_id": "s_store_id",
        "store_name": "s_store_name",
        "store_company_name": "s_company_name",
        "store_city": "s_city",
        "store_county": "s_county",
        "store_state": "s_state",
        "store_zip": "s_zip",
        "store_country": "s_country",
        "add_date": "s_rec_start_date",
        "discontinued_date": "s_rec_end_date",
    },
    quality_rule="s_store_sk IS NOT NULL",
    tracked=(
        "s_store_id",
        "s_store_name",
        "s_company_name",
        "s_city",
        "s_county",
        "s_state",
        "s_zip",
        "s_country",
        "s_rec_start_date",
        "s_rec_end_date",
    ),
    valid_from="add_date",
)

SALES = Entity(
    source=schemas.SRC_STORE_SALES,
    bronze=schemas.BRONZE_STORE_SALES,
    silver=schemas.SILVER_STORE_SALES,
    gold=schemas.FACT_STORE_SALES,
    key=["ticket_number", "item_id"],
    renamed={
        "ticket_number": "ss_ticket_number",
        "customer_id": "ss_customer_sk",
        "store_id": "ss_store_sk",
        "item_id": "ss_item_sk",
        "quantity": "ss_quantity",
        "sales_price": "ss_sales_price",
        "ext_sales_price": "ss_ext_sales_price",
        "coupon_amt": "ss_coupon_amt",
        "paid_amount": "ss_net_paid",
        "ss_sold_date": "ss_sold_date",
    },
    quality_rule=(
        "ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_sales_price IS NOT NULL AND ss_quantity > 0"
    ),
    derived={"sold_at": _sale_timestamp},
)

DIMENSIONS = (CUSTOMER, ITEM, STORE)
ENTITIES = (*DIMENSIONS, SALES)
