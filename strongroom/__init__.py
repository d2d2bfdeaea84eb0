"""Data Vault, SCD Type 2 and star schema loads on PySpark."""

from strongroom.conventions import DSS, MAX_TIME, MIN_TIME, SystemColumns
from strongroom.operators.changes import Changes, LoadPattern
from strongroom.operators.dimensions import Dimension
from strongroom.operators.facts import AccumulatingFact, Fact, KeylessFact
from strongroom.operators.history import History
from strongroom.operators.hubs import Hub, Link
from strongroom.operators.joins import Between, Join
from strongroom.operators.satellites import LatestState, Satellite
from strongroom.operators.staging import Lookup, Stage
from strongroom.operators.tracking import Presence, RecordTracking
from strongroom.plans.model import Definition, Model, ModelRun
from strongroom.plans.warehouse import LoadFailed, Run, Warehouse
from strongroom.session import build_session
from strongroom.sources.catalog import as_view
from strongroom.sources.readers import read_source

__all__ = [
    "DSS",
    "MAX_TIME",
    "MIN_TIME",
    "AccumulatingFact",
    "Between",
    "Changes",
    "Definition",
    "Dimension",
    "Fact",
    "History",
    "Hub",
    "Join",
    "KeylessFact",
    "LatestState",
    "Link",
    "LoadFailed",
    "LoadPattern",
    "Lookup",
    "Model",
    "ModelRun",
    "Presence",
    "RecordTracking",
    "Run",
    "Satellite",
    "Stage",
    "SystemColumns",
    "Warehouse",
    "as_view",
    "build_session",
    "read_source",
]
