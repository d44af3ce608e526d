"""Erase deleted customers' personal data retained by soft deletes, version history and journals.

Values are set to null and rows are kept, so no sales are lost and every key still joins. Parquet files are
immutable, so each affected table is rewritten: run erasures in batches, while the refresh is suspended.

The customers to erase come from silver's delete flags, which erasure does not modify, and each table is swapped
atomically. An interrupted erasure therefore leaves every table readable, and the next run handles the rest.
Change logs, backups, editions of the flat sales table and the state of earlier loads are not modified.
"""

import logging
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.operators.joins import flag_matching, lookup_join, matching, union_all
from tillhouse.plans.layers import LoadedTables
from tillhouse.plans.load import ensure_bronze
from tillhouse.plans.merges import (
    customer_feed,
    merge_bronze,
    merge_silver_and_dimension,
)
from tillhouse.session import run_concurrently, staging
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, WarehouseNotLoaded

PII_COLUMNS = (
    "customer_ext_id",
    "first_name",
    "last_name",
    "email_address_hash",
    "birth_day",
    "birth_month",
    "birth_year",
)
PERSONAL_DATA_COLUMNS = (*PII_COLUMNS, "attribute_hash")
PROFILE_KEYS = ("ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk")

_TOKEN_PREFIX = "erased:"
_FINGERPRINT_LENGTH = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ErasureTarget:
    """A table, its personal data `columns`, and the `owner` column that identifies the customer.

    With `is_replayed`, attribute hashes are replaced by tokens that preserve only equality. Replaying a
    reactivated customer then produces the same historical versions.
    """

    table: Table
    owner: str
    columns: Sequence[str]
    is_replayed: bool = False

    def erase(self, customer_ids_df: DataFrame) -> list[str]:
        owner_ids_df = customer_ids_df.toDF(self.owner)
        has_personal_data = _any_not_null(self.columns)
        if self.is_replayed:
            has_personal_data += (
                f" OR NOT startswith(attribute_hash, '{_TOKEN_PREFIX}')"
            )
        if not matching(
            self.table.read_with_outdated().filter(has_personal_data),
            owner_ids_df,
            [self.owner],
        ).isEmpty():
            self.table.rewrite(partial(self._blank, owner_ids_df))
        return self.table.release_superseded()

    def _blank(self, owner_ids_df: DataFrame, df: DataFrame) -> DataFrame:
        masked_cols = {
            name: F.when(~F.col("_is_erased"), F.col(name)) for name in self.columns
        }
        if self.is_replayed:
            fingerprint = F.col("attribute_hash")
            # The salt is not stored in any table, so a token cannot be checked against guessed values.
            token = F.concat(
                F.lit(_TOKEN_PREFIX),
                F.sha2(F.concat(F.lit(secrets.token_hex()), fingerprint), 256),
            )
            needs_token = F.col("_is_erased") & ~fingerprint.startswith(_TOKEN_PREFIX)
            masked_cols["attribute_hash"] = F.when(
                needs_token, token.substr(1, _FINGERPRINT_LENGTH)
            ).otherwise(fingerprint)
        return (
            flag_matching(df, owner_ids_df, [self.owner], "_is_erased")
            .withColumns(masked_cols)
            .drop("_is_erased")
        )


def erase_customers(warehouse: Warehouse) -> list[str]:
    """Erase the personal data of every customer flagged as deleted in silver. This operation is idempotent.

    Superseded copies written through this `warehouse` object are removed. Copies from earlier runs are never
    deleted here: their paths are returned, and the erasure is complete once their owner has removed them.
    """
    if not warehouse.silver(CUSTOMER).exists():
        raise WarehouseNotLoaded(
            f"{warehouse.root} has no silver customers to tell who was deleted."
        )
    targets = [
        target for target in _get_erasure_targets(warehouse) if target.table.exists()
    ]
    with staging(warehouse.spark) as stage:
        deleted_ids_df = stage(
            warehouse.silver(CUSTOMER)
            .read()
            .filter("is_deleted")
            .select(*CUSTOMER.key)
            .distinct()
        )
        remaining_paths = run_concurrently(
            warehouse.spark,
            (partial(target.erase, deleted_ids_df) for target in targets),
        )
    return [path for paths in remaining_paths for path in paths]


def audit_personal_data(warehouse: Warehouse) -> DataFrame:
    """Report personal data per silver row and gold version, and count the customer's bronze sales with profile keys."""
    layers = {"silver": warehouse.silver(CUSTOMER), "gold": warehouse.gold(CUSTOMER)}
    customers_df = union_all(
        (
            table.read().withColumn("layer", F.lit(layer))
            for layer, table in layers.items()
        ),
        pad=True,
    )
    profiled_sales_df = (
        warehouse.bronze(SALES).read().filter(_any_not_null(PROFILE_KEYS))
    )
    counts_df = profiled_sales_df.groupBy(
        F.col("ss_customer_sk").alias("customer_id")
    ).count()
    return lookup_join(customers_df, counts_df, CUSTOMER.key).select(
        "layer",
        "customer_id",
        *PERSONAL_DATA_COLUMNS,
        "from_dt",
        "to_dt",
        F.coalesce("count", F.lit(0)).alias("profiled_lines"),
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge customer changes into all three layers, erase deleted customers and report the remaining personal data."""
    warehouse = Warehouse(spark, root)
    loaded_tables = LoadedTables(spark, data_dir)

    def ensure_bronze_sales() -> None:
        if not warehouse.bronze(SALES).exists():
            warehouse.bronze(SALES).replace(loaded_tables.bronze(SALES))

    def merge_bronze_customers() -> None:
        ensure_bronze(warehouse, loaded_tables.inputs, CUSTOMER)
        merge_bronze(warehouse, CUSTOMER, loaded_tables.inputs.read(CUSTOMER.log))

    merge_silver_and_gold_customers = partial(
        merge_silver_and_dimension, warehouse, loaded_tables, CUSTOMER
    )
    run_concurrently(
        spark,
        (ensure_bronze_sales, merge_bronze_customers, merge_silver_and_gold_customers),
    )
    if remaining_paths := erase_customers(warehouse):
        _log.warning(
            "Copies from earlier runs may still hold erased values. Remove: %s",
            ", ".join(remaining_paths),
        )
    return audit_personal_data(warehouse)


def _get_erasure_targets(warehouse: Warehouse) -> list[_ErasureTarget]:
    raw_value_cols = [
        name for name in CUSTOMER.bronze.columns if name not in CUSTOMER.bronze_key
    ]
    raw_table_getters = (warehouse.bronze, warehouse.mirrored, warehouse.landed)
    return [
        _ErasureTarget(
            warehouse.silver(CUSTOMER), "customer_id", PERSONAL_DATA_COLUMNS
        ),
        _ErasureTarget(warehouse.gold(CUSTOMER), "customer_id", PERSONAL_DATA_COLUMNS),
        _ErasureTarget(
            warehouse.journal(CUSTOMER), "customer_id", PII_COLUMNS, is_replayed=True
        ),
        _ErasureTarget(
            customer_feed(warehouse),
            "customer_id",
            ("customer_ext_id", "attribute_hash"),
        ),
        *(
            _ErasureTarget(get_table(CUSTOMER), "c_customer_sk", raw_value_cols)
            for get_table in raw_table_getters
        ),
        *(
            _ErasureTarget(get_table(SALES), "ss_customer_sk", PROFILE_KEYS)
            for get_table in raw_table_getters
        ),
    ]


def _any_not_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NOT NULL" for name in columns)
