"""SCD Type 2 history and warehouse dimensions on PySpark.

The top-level exports cover the pipeline from extract to published dimension. See the subpackages for the rest.
"""

from chronomart.jobs.dimension import StoredDimension
from chronomart.jobs.facts import FactTable
from chronomart.jobs.history import StoredHistory
from chronomart.jobs.mart import Entity, Mart, RunPolicy, Schemas
from chronomart.operators.checks import CheckFailed, Rule, RuleSwitches, evaluate_rules
from chronomart.operators.dimension import (
    build_dimension,
    refresh_dimension,
    unknown_member,
)
from chronomart.operators.merge import apply_changes
from chronomart.operators.point_in_time import VersionKeys
from chronomart.operators.schemas import TypeChanged
from chronomart.operators.snapshot import UnsoundTimes, change_set, snapshot
from chronomart.operators.staging import stage
from chronomart.session import start_session
from chronomart.sources.declared import Source
from chronomart.sources.warehouse import Warehouse
from chronomart.spec import HistorySpec

__all__ = [
    "CheckFailed",
    "Entity",
    "FactTable",
    "HistorySpec",
    "Mart",
    "Rule",
    "RuleSwitches",
    "RunPolicy",
    "Schemas",
    "Source",
    "StoredDimension",
    "StoredHistory",
    "TypeChanged",
    "UnsoundTimes",
    "VersionKeys",
    "Warehouse",
    "apply_changes",
    "build_dimension",
    "change_set",
    "evaluate_rules",
    "refresh_dimension",
    "snapshot",
    "stage",
    "start_session",
    "unknown_member",
]
