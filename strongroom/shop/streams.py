"""Streaming loads.

Given an `inbox`, a job streams the files that have landed under `<inbox>/<landing table>/` since its last
call. Otherwise, it replays the landing table as a series of micro-batches. In both cases it returns the current
state of its tables. Unless a job says otherwise, batches must arrive complete and in load-time order.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.conventions import DSS
from strongroom.operators.changes import LoadPattern
from strongroom.operators.dimensions import Dimension
from strongroom.operators.facts import Fact
from strongroom.operators.hubs import Hub, Link
from strongroom.operators.lookups import lookup
from strongroom.operators.satellites import LatestState, Satellite
from strongroom.operators.staging import Lookup, Stage
from strongroom.operators.tracking import Presence
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.shop.definitions import (
    EVENT_ORDER,
    LINE_HISTORY,
    LINE_STATE,
    LINE_STATE_STAGE,
    PRODUCT_STAGE,
    REQUEST_COLUMNS,
    REQUEST_PAYLOAD,
    STAGED_REQUEST,
    STAGED_SESSION,
    STOCK_EVENT_SATELLITE,
    STOCK_SATELLITE,
    SUPPLY_SATELLITE,
    SUPPLY_STAGE,
)
from strongroom.shop.landing import (
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    REQUEST,
    SCHEMAS,
    SESSION,
    LandingZone,
)
from strongroom.shop.reports import (
    SYSTEM_INTERVAL_COLUMNS,
    LINEAGE_COLUMNS,
    VERSION_COLUMNS,
    report,
    union_vault_tables,
)
from strongroom.streaming.loads import (
    BatchLoad,
    DeliveryLog,
    split_into_bounded_runs,
    read_landing_stream,
    make_staged_batch_load,
    start_streaming_load,
)
from strongroom.streaming.replay import replay_as_stream

# Approximate row limit per run when loading a backlog.
MAX_ROWS_PER_RUN = 200_000_000


class _StreamJobContext:
    """The source locations and target warehouse of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        warehouse_dir: str | None,
        inbox: str | None,
    ):
        self.landing = LandingZone(spark, landing_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.inbox = inbox

    def into(
        self,
        tables: Mapping[str, LoadPattern],
        source: str,
        stage: Stage,
        **replay_options,
    ) -> None:
        """Stage each micro-batch of a source and load it into the target tables."""
        self.run(
            next(iter(tables)),
            source,
            make_staged_batch_load(self.warehouse, stage, tables),
            **replay_options,
        )

    def run(
        self,
        name: str,
        source: str,
        load_batch: BatchLoad,
        in_load_order: bool = True,
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Process all available source data, resuming from the named stream's checkpoint."""
        stream_dir = self.warehouse.stream_folder(name)
        load_batch = split_into_bounded_runs(load_batch, MAX_ROWS_PER_RUN)
        if self.inbox is None:
            replay_as_stream(
                self.landing.read(source).select(*columns),
                load_batch,
                stream_dir / "replay",
                in_load_order=in_load_order,
            )
        else:
            stream_df = read_landing_stream(
                self.warehouse.spark, f"{self.inbox}/{source}", SCHEMAS[source]
            )
            start_streaming_load(
                stream_df, load_batch, (stream_dir / "checkpoint").path
            ).awaitTermination()


def stream_stage_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Clean and hash the web log stream, writing each delivery exactly once. Data may arrive out of order."""
    stage = Stage(
        columns=REQUEST_COLUMNS,
        hash_keys={"hub_session_key": STAGED_SESSION, "hub_request": STAGED_REQUEST},
        change_hashes={DSS.change_hash: REQUEST_PAYLOAD},
    )
    key_columns = [*stage.hash_keys, *STAGED_REQUEST]
    delivery_log = DeliveryLog(
        payload=[*key_columns, *REQUEST_PAYLOAD, DSS.record_source, DSS.change_hash],
        times_as_landed=True,
    )
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    context.into(
        {"live_stage_request": delivery_log},
        "load_web_request",
        stage,
        in_load_order=False,
    )
    return report(
        context.warehouse.read("live_stage_request"),
        *key_columns,
        *DSS.arrival,
        DSS.change_hash,
    )


def stream_hub_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load the session hub from an out-of-order stream, backdating a session when an earlier row arrives late."""
    hub = Hub(hash_key="hub_session_key", business_key=SESSION, store_tie_order=True)
    stage = Stage(hash_keys={hub.hash_key: SESSION})
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    columns = [*SESSION, *DSS.lineage]
    context.into(
        {"live_hub_session": hub},
        "load_web_request",
        stage,
        in_load_order=False,
        columns=columns,
    )
    return report(
        context.warehouse.read("live_hub_session"), *hub.key, *LINEAGE_COLUMNS
    )


def stream_vault_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream orders into a Data Vault, inserting each micro-batch into two hubs, their link and a satellite."""
    hub_keys = {"hub_request_key": REQUEST, "hub_order_key": ORDER}
    stage = Stage(
        hash_keys={**hub_keys, "link_request_order_key": (*REQUEST, "order_id")}
    )
    insert_only_options = {"backdate": False, "match_on_hash": True}
    vault_tables = {
        "hub_request": Hub(
            hash_key="hub_request_key", business_key=REQUEST, **insert_only_options
        ),
        "hub_order": Hub(
            hash_key="hub_order_key", business_key=ORDER, **insert_only_options
        ),
        "link_request_order": Link(
            hash_key="link_request_order_key",
            hub_keys=list(hub_keys),
            **insert_only_options,
        ),
        "sat_order": Satellite(key=["hub_order_key"], payload=["total_price"]),
    }
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    context.into(vault_tables, "load_request_order", stage)
    return report(
        union_vault_tables(context.warehouse, vault_tables),
        "target",
        "hash_key",
        *LINEAGE_COLUMNS,
        "total_price",
    )


def stream_history_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 order line history, expiring old versions and inserting new ones in each micro-batch."""
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    context.into({"live_hist_line": LINE_HISTORY}, "load_order_line", LINE_STATE_STAGE)
    columns = [*LINE, *LINE_STATE, DSS.load_time, *VERSION_COLUMNS]
    return report(
        context.warehouse.read("live_hist_line"),
        *columns,
        as_text=SYSTEM_INTERVAL_COLUMNS,
    )


def stream_satellite_current(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert current stock per product from an out-of-order stream, applying corrections and ignoring stale reports."""
    latest_state = LatestState(
        key=STOCK_SATELLITE.key, payload=STOCK_SATELLITE.payload, order=EVENT_ORDER
    )
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    context.into(
        {"live_stock": latest_state},
        "load_product_stock",
        PRODUCT_STAGE,
        in_load_order=False,
    )
    return report(
        context.warehouse.read("live_stock"),
        *latest_state.key,
        *latest_state.payload,
        DSS.event_time,
        *LINEAGE_COLUMNS,
    )


def stream_star_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge streamed order lines into a fact table, first adding inferred members for customers without an account."""
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    surrogate_key = "dim_customer_key"
    warehouse = context.warehouse
    dimension = Dimension(surrogate_key=surrogate_key, business_key=CUSTOMER)
    stage = Stage(clean=LINE, lookups=[Lookup("customers", CUSTOMER, surrogate_key)])
    fact = Fact(
        key=LINE,
        payload=[surrogate_key, *LINE_STATE],
        tracked=[surrogate_key, *LINE_STATE],
    )
    warehouse.load("live_dim_customer", dimension, context.landing.customers())

    def load_batch(lines_df: DataFrame, run: Run) -> None:
        warehouse.infer_members("live_dim_customer", dimension, lines_df, run)
        staged_df = stage.rows(
            lines_df, tables={"customers": warehouse.read("live_dim_customer")}
        )
        warehouse.load("live_fact_line", fact, staged_df, run)

    context.run("live_fact_line", "load_order_line", load_batch)
    members_df = warehouse.read("live_dim_customer").select(
        surrogate_key, *CUSTOMER, dimension.member_kind().alias("member_kind")
    )
    return report(
        lookup(warehouse.read("live_fact_line"), members_df, [surrogate_key]),
        *LINE,
        *members_df.columns,
        *LINE_STATE,
    )


def stream_record_tracking(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track each product's presence and removal count from a stream of full assortment extracts."""
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    context.into(
        {"live_product_presence": Presence(key=PRODUCT)},
        "load_assortment",
        Stage(clean=PRODUCT),
    )
    return context.warehouse.read("live_product_presence")


def stream_event_time_satellite_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream late-arriving and corrected records into the stock satellite and the driving-key supply satellite.

    Each micro-batch is deduplicated against existing rows along both the load-time and event-time axes.
    """
    context = _StreamJobContext(spark, landing_dir, warehouse_dir, inbox)
    stock_tables = {"live_sat_stock": STOCK_EVENT_SATELLITE}
    supply_tables = {"live_sat_supply": SUPPLY_SATELLITE}
    context.warehouse.in_parallel(
        [
            partial(context.into, stock_tables, "load_product_stock", PRODUCT_STAGE),
            partial(context.into, supply_tables, "load_product_supplier", SUPPLY_STAGE),
        ]
    )
    payload_columns = [*STOCK_EVENT_SATELLITE.payload, *SUPPLY_SATELLITE.payload]
    columns = [
        "target",
        "hash_key",
        "hub_product_key",
        *payload_columns,
        DSS.event_time,
        *DSS.lineage,
        DSS.change_hash,
    ]
    return report(
        union_vault_tables(context.warehouse, stock_tables | supply_tables), *columns
    )
