"""Derivable hash columns are excluded from shuffles without changing the loaded tables."""

from dataclasses import replace

import pytest

from strongroom import Link, Run, Warehouse
from strongroom.operators.picking import KEY_HASH
from strongroom.shop.definitions import PRODUCT_HUB, PRODUCT_STAGE, STOCK_SATELLITE
from strongroom.shop.landing import SCHEMAS
from strongroom.shop.warehouses import load_stock_vault
from tests.support import (
    to_multiset,
    day,
    create_df,
    load_batches,
    get_shuffled_columns,
)

# Synthetic stock reports: (shop, SKU, quantity, load day, sequence number).
FIRST_BATCH = [
    *(("DE", "tea", load_day // 3 % 2, load_day, 1) for load_day in range(2, 20)),
    (" de", "Tea ", 9, 2, 2),
    ("DE", "jam", None, 2, 3),
    ("DE", "jam", None, 3, 3),
    ("DE", "jam", 0, 4, 3),
    (None, "", 5, 2, 4),
    (None, "", 5, 2, 4),
    ("A|", "B", 1, 2, 5),
    ("A", "|B", 2, 2, 6),
    ("DE", "oil", 7, None, None),
    ("DE", "oil", 6, None, None),
]
LATE = [
    ("DE", "tea", 4, 1, 1),
    ("DE", "jam", 0, 21, 1),
    ("DE", "jam", None, 22, 1),
    ("FR", None, 3, 22, 2),
]
CUMULATIVE_BATCHES = [[], FIRST_BATCH, FIRST_BATCH + LATE, FIRST_BATCH + LATE]


def create_stock_df(spark, rows):
    landing_rows = [
        (shop, sku, qty, day(1), load_day and day(load_day), seq, "wms")
        for shop, sku, qty, load_day, seq in rows
    ]
    return create_df(spark, SCHEMAS["load_product_stock"], landing_rows)


def test_derivable_hashes_are_not_shuffled(spark, tmp_path):
    shuffled_columns = {}

    class SpyWarehouse(Warehouse):
        def write(self, name, changes, run):
            shuffled_columns[name, run.number] = get_shuffled_columns(changes.rows)
            return super().write(name, changes, run)

    warehouse = SpyWarehouse(spark, str(tmp_path))
    load_stock_vault(warehouse, create_stock_df(spark, FIRST_BATCH), Run(1))
    load_stock_vault(warehouse, create_stock_df(spark, FIRST_BATCH + LATE), Run(2))
    assert all(
        "sku" in columns and PRODUCT_HUB.hash_key not in columns
        for columns in shuffled_columns.values()
    )
    assert (
        KEY_HASH
        not in shuffled_columns["sat_stock", 1] | shuffled_columns["sat_stock", 2]
    )
    assert "dss_change_hash" not in shuffled_columns["sat_stock", 1]


def test_deferred_hashing_matches_staged_hashing(spark, either, tmp_path):
    warehouse = Warehouse(either, str(tmp_path))
    for run_no, rows in enumerate(CUMULATIVE_BATCHES, start=1):
        load_stock_vault(
            warehouse, create_stock_df(either, rows), Run(run_no, day(100 + run_no))
        )

    stage = replace(
        PRODUCT_STAGE, change_hashes={"dss_change_hash": STOCK_SATELLITE.payload}
    )
    patterns = {
        "hub_stock_product": PRODUCT_HUB,
        "sat_stock": replace(STOCK_SATELLITE, key=PRODUCT_HUB.key),
    }
    for name, pattern in patterns.items():
        expected_df = load_batches(
            pattern,
            *(stage.rows(create_stock_df(spark, rows)) for rows in CUMULATIVE_BATCHES)
        )
        assert (warehouse.read(name).dtypes, to_multiset(warehouse.read(name))) == (
            expected_df.dtypes,
            to_multiset(expected_df),
        )


def test_hash_last_preserves_hub_backdating(spark):
    hub = replace(PRODUCT_HUB, backdate=True)
    batches = [
        PRODUCT_STAGE.rows(create_stock_df(spark, rows)) for rows in CUMULATIVE_BATCHES
    ]
    assert to_multiset(
        load_batches(replace(hub, hash_last=True), *batches)
    ) == to_multiset(load_batches(hub, *batches))


def test_hash_last_requires_matching_on_business_key():
    with pytest.raises(ValueError, match="business key"):
        replace(PRODUCT_HUB, hash_last=True, match_on_hash=True)
    with pytest.raises(ValueError, match="business key"):
        Link(hash_key="link_key", hub_keys=["a", "b"], hash_last=True)
