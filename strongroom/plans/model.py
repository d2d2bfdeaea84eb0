"""Model a warehouse as a dependency graph of table definitions that can be loaded by name."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.columns import (
    Columns,
    Expression,
    normalize_join_columns,
    union_all,
    unique_names,
)
from strongroom.operators.changes import Changes, LoadPattern
from strongroom.operators.dimensions import Dimension
from strongroom.operators.facts import Fact
from strongroom.operators.history import History
from strongroom.operators.hubs import HubLinkBase
from strongroom.operators.joins import Join
from strongroom.operators.satellites import Satellite
from strongroom.operators.staging import (
    Lookup,
    Stage,
    filter_after_high_water_mark,
    get_high_water_mark,
    filter_complete_keys,
)
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.sources.audit import LoadReport

Logic = Stage | LoadPattern | Callable[..., DataFrame]


@dataclass(frozen=True)
class Definition:
    """The definition of a table or view in a model.

    Attributes:
        logic: A stage, a load pattern, or a function that takes the source DataFrames.
        sources: Names of the input landing tables or definitions. A stage processes each source
            separately, a hub or link prefers the first on a tie, and other patterns union them.
        virtual: Whether this is a view rather than a materialized table.
        delta_target: For a stage, the table whose high-water mark bounds the incremental read. If another
            downstream table lags, the stage uses the lowest high-water mark and each table filters by its own.
            A multi-source table's high-water mark is not valid for any one source, so it forces a full read.
        joins: Additional sources to join to each source.
        where: A filter applied to each source after the joins.
        columns: A column mapping applied to each source after the joins.
        hash_keys: Hub and link hash keys to add after the column mapping.
    """

    logic: Logic
    sources: Sequence[str]
    virtual: bool = False
    delta_target: str | None = None
    joins: Sequence[Join] = ()
    where: Expression | None = None
    columns: Columns | None = None
    hash_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def names(self) -> SystemColumns:
        """Its system columns."""
        if isinstance(self.logic, (Stage, LoadPattern)):
            return self.logic.names
        return getattr(self.logic, "keywords", {}).get("names", DSS)

    @property
    def consulted(self) -> list[str]:
        """The names of the tables used in joins and lookups."""
        stage = self.logic if isinstance(self.logic, Stage) else Stage()
        join_sources = (join.source for join in (*self.joins, *stage.joins))
        return unique_names(
            join_sources, (lookup.dimension for lookup in stage.lookups)
        )

    @property
    def needs(self) -> list[str]:
        """The names of all direct dependencies."""
        return unique_names(self.sources, self.consulted)

    @property
    def accumulates(self) -> bool:
        """Whether the table retains rows across loads instead of being recomputed from its input."""
        return isinstance(self.logic, LoadPattern) and not self.virtual

    def keeps_load_times_of(self, source: str) -> bool:
        """Return whether all load times are inherited from the given source."""
        joins = [
            *self.joins,
            *(self.logic.joins if isinstance(self.logic, Stage) else ()),
        ]
        return list(self.sources) == [source] and all(
            join.keeps_load_time for join in joins
        )

    @property
    def inferring_lookups(self) -> list[Lookup]:
        """The lookups that insert inferred members into their dimension."""
        lookups = self.logic.lookups if isinstance(self.logic, Stage) else ()
        return [lookup for lookup in lookups if lookup.infer_members]


class Model:
    """A set of named definitions, validated on construction before any data is read."""

    def __init__(self, definitions: Mapping[str, Definition]):
        self.definitions = dict(definitions)
        for name, definition in self.definitions.items():
            self._check(name, definition)
        self.layers()

    def layers(
        self, targets: Iterable[str] | None = None, upstream: bool = True
    ) -> list[list[str]]:
        """Topologically sort the targets into layers, including their upstream dependencies by default."""
        selected = set(self.definitions if targets is None else targets)
        if unknown := selected - self.definitions.keys():
            raise ValueError(f"the model does not define {sorted(unknown)}")
        while upstream and (new_dependencies := self._needed_by(selected) - selected):
            selected |= new_dependencies
        sorter = TopologicalSorter(
            {name: self._needed_by([name]) & selected for name in selected}
        )
        sorter.prepare()
        layers = []
        while sorter.is_active():
            layers.append(sorted(sorter.get_ready()))
            sorter.done(*layers[-1])
        return layers

    def delta_consumers(self, stage_name: str) -> set[str] | None:
        """Return the tables whose high-water marks bound a stage's delta, or None if any consumer's is unusable."""
        consumers = {self.definitions[stage_name].delta_target}
        queue = [stage_name]
        for source in queue:
            for name, definition in self.definitions.items():
                if source not in definition.needs:
                    continue
                if not definition.keeps_load_times_of(source):
                    return None
                if definition.accumulates:
                    consumers.add(name)
                else:
                    queue.append(name)
        return consumers

    def tables_sharing_a_delta(self) -> set[str]:
        """Return the single-source tables whose stage may replay already loaded rows for another consumer."""
        queue = [name for name, stage in self.definitions.items() if stage.delta_target]
        queue = [
            name
            for name in queue
            if self.delta_consumers(name) != {self.definitions[name].delta_target}
        ]
        tables = set()
        for source in queue:
            for name, definition in self.definitions.items():
                if definition.keeps_load_times_of(source):
                    (tables.add if definition.accumulates else queue.append)(name)
        return tables

    def views_over(self, names: Iterable[str]) -> set[str]:
        """Return the views that depend on the given tables, directly or through other views."""
        visited, views = set(names), {
            name for name, definition in self.definitions.items() if definition.virtual
        }
        while dependents := {
            view for view in views - visited if self._needed_by([view]) & visited
        }:
            visited |= dependents
        return visited & views

    def _needed_by(self, names: Iterable[str]) -> set[str]:
        return {
            dep
            for name in names
            for dep in self.definitions[name].needs
            if dep in self.definitions
        }

    def _check(self, name: str, definition: Definition) -> None:
        if not definition.sources:
            raise ValueError(f"{name} has no source")
        if definition.delta_target:
            if not isinstance(definition.logic, Stage):
                raise ValueError(
                    f"{name} is not a stage, so it cannot have a delta target"
                )
            if not self._is_stored(definition.delta_target):
                raise ValueError(
                    f"the delta target of {name}, {definition.delta_target}, is not a stored table"
                )
        for source in self._needed_by([name]):
            stage = self.definitions[source].logic
            if isinstance(stage, Stage) and definition.columns is None:
                _check_change_hash(name, definition.logic, stage)
        for lookup in definition.inferring_lookups:
            if definition.virtual:
                raise ValueError(
                    f"{name} is a view, so it cannot add members to {lookup.dimension}"
                )
            if not self._is_stored(lookup.dimension, Dimension):
                raise ValueError(
                    f"{name} infers members of {lookup.dimension}, which is not a stored dimension"
                )

    def _is_stored(self, name: str, logic_type: type = object) -> bool:
        definition = self.definitions.get(name)
        return (
            definition is not None
            and not definition.virtual
            and isinstance(definition.logic, logic_type)
        )


def _check_change_hash(name: str, logic: Logic, stage: Stage) -> None:
    """Validate that a table that uses its stage's change hash stores exactly the hashed columns."""
    if isinstance(logic, Satellite):
        hash_column = logic.change_hash or logic.names.change_hash
        payload = logic.payload
    elif isinstance(logic, (History, Fact, Dimension)) and logic.tracked is None:
        hash_column = logic.names.change_hash
        payload = logic.attributes if isinstance(logic, Dimension) else logic.payload
    else:
        return
    hashed_columns = stage.change_hashes.get(hash_column, payload)
    if set(hashed_columns) != set(payload):
        raise ValueError(
            f"{name} holds {sorted(payload)}, but its change hash covers {sorted(hashed_columns)}"
        )


class ModelRun:
    """A single run of a model against a warehouse. `read_landing` reads a landing table by name."""

    def __init__(
        self,
        model: Model,
        warehouse: Warehouse,
        read_landing: Callable[[str], DataFrame],
        run: Run | None = None,
    ):
        self.model = model
        self.warehouse = warehouse
        self.run = run or Run()
        # List each landing table's files only once, so all loads in the run see the same files.
        self.landed = cache(read_landing)

    def load(
        self, targets: Iterable[str] | None = None, upstream: bool = True
    ) -> list[LoadReport]:
        """Load the target tables (all by default) in dependency order.

        Selected views are registered in the session. Downstream views that are already registered are refreshed.
        """
        reports = []
        layers = self.model.layers(targets, upstream)
        for layer in layers:
            table_names = [
                name for name in layer if not self.model.definitions[name].virtual
            ]
            # Infer members sequentially, because two stages may write to the same dimension.
            for name in table_names:
                reports += self._infer_members(name)
            reports += self.warehouse.in_parallel(
                partial(
                    self.warehouse.apply, name, partial(self._changes, name), self.run
                )
                for name in table_names
            )
            for name in layer:
                if name not in table_names:
                    self.warehouse.define_view(name, partial(self.read, name), self.run)
        loaded = {name for layer in layers for name in layer}
        for name in filter(
            self.warehouse.spark.catalog.tableExists,
            self.model.views_over(loaded) - loaded,
        ):
            self.warehouse.define_view(name, partial(self.read, name), self.run)
        return reports

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a landing table, stored table or view."""
        definition = self.model.definitions.get(name)
        if definition is None:
            return self.landed(name)
        if not definition.virtual:
            return self.warehouse.read(name)
        if isinstance(definition.logic, Dimension):
            return definition.logic.view(
                union_all(self._sources(definition).values()), self.run.time
            )
        return self._changes(name, None).applied_to(None)

    def _sources(self, definition: Definition) -> dict[str, DataFrame]:
        stage_kwargs = {
            name: getattr(definition, name)
            for name in ("joins", "where", "columns", "hash_keys", "names")
        }
        tables = {join.source: self.read(join.source) for join in definition.joins}
        return {
            name: Stage(**stage_kwargs).rows(self.read(name), tables=tables)
            for name in definition.sources
        }

    def _changes(self, name: str, target_df: DataFrame | None) -> Changes:
        logic = self.model.definitions[name].logic
        if isinstance(logic, Stage):
            return Changes.replacing(self._staged(name, logic))
        sources = list(self._sources(self.model.definitions[name]).values())
        if not isinstance(logic, LoadPattern):
            return Changes.replacing(logic(*sources))
        if isinstance(logic, HubLinkBase) and len(sources) > 1:
            return replace(
                logic.changes_from_sources(target_df, sources, self.run.time),
                layout=logic.layout,
            )
        staged_df = union_all(sources, fill_missing=True)
        if (
            name in self.model.tables_sharing_a_delta()
            and (latest_df := self._newest_rows(name)) is not None
        ):
            staged_df = filter_after_high_water_mark(
                staged_df, get_high_water_mark(latest_df, logic.names), logic.names
            )
        return replace(
            logic.changes(target_df, staged_df, self.run.time), layout=logic.layout
        )

    def _staged(self, name: str, stage: Stage) -> DataFrame:
        definition = self.model.definitions[name]
        target_df = self._furthest_behind(name) if definition.delta_target else None
        tables = {
            table_name: self.read(table_name) for table_name in definition.consulted
        }
        return stage.merged_rows(
            self._sources(definition),
            now=self.run.time,
            target=target_df,
            tables=tables,
        )

    def _furthest_behind(self, stage_name: str) -> DataFrame | None:
        """Return the latest rows of the consumer with the lowest high-water mark, or None if any needs a full read."""
        latest_dfs = [
            self._newest_rows(name)
            for name in self.model.delta_consumers(stage_name) or ()
        ]
        if not latest_dfs or any(df is None for df in latest_dfs):
            return None
        names = self.model.definitions[stage_name].names
        return (
            latest_dfs[0]
            if len(latest_dfs) == 1
            else min(latest_dfs, key=lambda df: get_high_water_mark(df, names))
        )

    def _newest_rows(self, name: str) -> DataFrame | None:
        return self.warehouse.table(name).newest_rows(
            self.model.definitions[name].names.load_time
        )

    def _infer_members(self, name: str) -> list[LoadReport]:
        """Insert inferred members ahead of a stage's lookups, so the stage only has to be written once."""
        definition = self.model.definitions[name]
        reports = []
        for index, lookup in enumerate(definition.inferring_lookups):
            dimension = self.model.definitions[lookup.dimension].logic
            prior_lookups = definition.logic.lookups[
                : definition.logic.lookups.index(lookup)
            ]
            is_chained = any(
                column in lookup.on
                for prior in prior_lookups
                for column in prior.added_columns
            )
            required_lookups = prior_lookups if is_chained else ()
            staged_df = self._staged(
                name,
                replace(definition.logic, lookups=required_lookups, change_hashes={}),
            )
            facts_df = filter_complete_keys(
                staged_df, list(normalize_join_columns(lookup.on))
            )
            run = replace(
                self.run, label=self.run.label and f"{self.run.label}-{name}-{index}"
            )
            reports.append(
                self.warehouse.infer_members(
                    lookup.dimension, dimension, facts_df, run, lookup.on
                )
            )
        return reports
