"""Parse models from TOML. See `strongroom/shop/model.toml` for a full example.

[system_columns]            optional: column name overrides for `SystemColumns`
[sources.NAME]              a landing table: `location`, and optionally `schema`, `format`, `options`
[tables.NAME]               a table or view: `kind`, the fields of `Definition`, and kind-specific fields
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from strongroom.conventions import SystemColumns
from strongroom.operators.declared import DeclaredColumn, conform_to_schema
from strongroom.operators.dimensions import Dimension, build_dimension_view
from strongroom.operators.facts import AccumulatingFact, Fact, KeylessFact
from strongroom.operators.history import History, get_current_versions
from strongroom.operators.hubs import Hub, Link
from strongroom.operators.joins import Between, Join
from strongroom.operators.satellites import LatestState, Satellite
from strongroom.operators.snapshots import SnapshotCalendar, build_point_in_time
from strongroom.operators.staging import Lookup, Stage, build_projection_view
from strongroom.operators.timelines import (
    get_current_satellite_rows,
    build_satellite_timeline,
)
from strongroom.operators.tracking import Presence, RecordTracking
from strongroom.plans.model import Definition, Logic, Model
from strongroom.sources.readers import read_source


def _build_point_in_time(
    hub: DataFrame,
    *satellites: DataFrame,
    key: list[str],
    load_time_columns: list[str],
    first: datetime,
    last: datetime,
    step_days: int,
    names: SystemColumns,
) -> DataFrame:
    calendar = SnapshotCalendar(first, last, timedelta(days=step_days))
    return build_point_in_time(
        hub, dict(zip(load_time_columns, satellites, strict=True)), key, calendar, names
    )


def _conform_to_declaration(
    rows: DataFrame, declaration: list[DeclaredColumn]
) -> DataFrame:
    return conform_to_schema(rows, declaration)


def _parse_join(between: dict | None = None, **fields) -> Join:
    return Join(between=between and Between(**between), **fields)


KINDS = {
    "stage": Stage,
    "declared": _conform_to_declaration,
    "history": History,
    "hub": Hub,
    "link": Link,
    "satellite": Satellite,
    "latest_state": LatestState,
    "record_tracking": RecordTracking,
    "presence": Presence,
    "point_in_time": _build_point_in_time,
    "dimension": Dimension,
    "fact": Fact,
    "keyless_fact": KeylessFact,
    "accumulating_fact": AccumulatingFact,
    "projection": build_projection_view,
    "history_current": get_current_versions,
    "satellite_current": get_current_satellite_rows,
    "satellite_timeline": build_satellite_timeline,
    "dimension_presentation": build_dimension_view,
}
_LIST_ITEM_PARSERS = {
    "joins": _parse_join,
    "lookups": Lookup,
    "declaration": DeclaredColumn,
}


@dataclass(frozen=True)
class ModelFile:
    """A parsed model and the source configuration of its landing tables."""

    model: Model
    sources: Mapping[str, Mapping]

    @classmethod
    def parse(cls, text: str) -> "ModelFile":
        """Parse and validate a model from TOML text."""
        document = tomllib.loads(text)
        names = SystemColumns(**document.get("system_columns", {}))
        sources = document.get("sources", {})
        tables = document.get("tables", {})
        definitions = {
            name: _parse_definition(name, dict(fields), names)
            for name, fields in tables.items()
        }
        for name, definition in definitions.items():
            if unknown := [
                dep
                for dep in definition.needs
                if dep not in sources and dep not in tables
            ]:
                raise ValueError(
                    f"{name} reads {unknown}, which the model does not define"
                )
        return cls(Model(definitions), sources)

    def read_landed(
        self, spark: SparkSession, landing_dir: str, name: str
    ) -> DataFrame:
        """Read a landing table, replacing `{landing}` in its location with `landing_dir`."""
        source = self.sources[name]
        location = source["location"].replace("{landing}", landing_dir)
        options = source.get("options", {})
        return read_source(
            spark,
            location,
            source.get("schema"),
            source.get("format", "parquet"),
            **options,
        )


def _parse_definition(name: str, fields: dict, names: SystemColumns) -> Definition:
    kind = fields.pop("kind", None)
    if kind not in KINDS:
        raise ValueError(
            f"the kind of {name} must be one of {sorted(KINDS)}, not {kind!r}"
        )
    kind_params = signature(KINDS[kind]).parameters
    try:
        fields |= {
            key: [parser(**item) for item in fields[key]]
            for key, parser in _LIST_ITEM_PARSERS.items()
            if key in fields
        }
        common_fields = {
            key: fields.pop(key)
            for key in signature(Definition).parameters
            if key in fields and key not in kind_params
        }
        return Definition(
            _build_logic(
                KINDS[kind],
                fields | ({"names": names} if "names" in kind_params else {}),
            ),
            **common_fields,
        )
    except (TypeError, ValueError) as error:
        raise ValueError(f"{name} is not a valid {kind}: {error}") from error


def _build_logic(kind, fields: dict) -> Logic:
    if isinstance(kind, type):
        return kind(**fields)
    signature(kind).bind(None, **fields)
    return partial(kind, **fields)
