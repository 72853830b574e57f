"""Gatewright: a rule-driven data-quality gate for Spark."""

from gatewright.errors import (
    BadControlTable,
    BadParams,
    CheckError,
    EmptySource,
    GateError,
    NoActiveRules,
    UnsafeTarget,
    WriteRefused,
)
from gatewright.gate.evaluation import Evaluation, evaluate
from gatewright.gate.run import GateRun, gate_tables, publish, run_gate
from gatewright.gate.targets import Targets
from gatewright.plans.rules import Rule, RuleSet, load_rules
from gatewright.plans.standard import standard_catalog
from gatewright.session import build_session
from gatewright.sources.ledger import Ledger
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import CatalogTable, FolderTable, Table

__all__ = [
    "BadControlTable",
    "BadParams",
    "CatalogTable",
    "CheckError",
    "EmptySource",
    "Evaluation",
    "FolderTable",
    "GateError",
    "GateRun",
    "Ledger",
    "NoActiveRules",
    "Rule",
    "RuleSet",
    "StoragePath",
    "Table",
    "Targets",
    "UnsafeTarget",
    "WriteRefused",
    "build_session",
    "evaluate",
    "gate_tables",
    "load_rules",
    "publish",
    "run_gate",
    "standard_catalog",
]
