"""Exceptions that abort a gate run."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError


class GateError(RuntimeError):
    """A run was aborted before writing any output. ``outcome`` is a stable code for schedulers and reports."""

    outcome = "stopped"


class NoActiveRules(GateError):
    outcome = "no_active_rules"


class EmptySource(GateError):
    outcome = "empty_source"


class BadControlTable(GateError, ValueError):
    """The rule table or the check catalog is ambiguous or incomplete."""

    outcome = "bad_control_table"


class BadParams(GateError, ValueError):
    """A rule's parameters are not a JSON object, or leave a placeholder unresolved."""

    outcome = "bad_params"


class CheckError(GateError):
    """A rule's rendered SQL fails during analysis or execution."""

    outcome = "check_error"


class UnsafeTarget(GateError, ValueError):
    """Writing a target would overwrite or corrupt an input or another target."""

    outcome = "unsafe_target"


class WriteRefused(RuntimeError):
    """The database rejected a write, leaving that table unchanged. Earlier targets have already been written."""


def get_sql_states(error: Exception) -> list[str]:
    """Return the Spark or database SQLSTATE codes of an error and its causes, outermost first."""
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    sql_states = []
    while cause is not None:
        sql_states += [
            getattr(cause, getter)()
            for getter in {"getSQLState", "getSqlState"}.intersection(dir(cause))
        ]
        cause = cause.getCause()
    return list(filter(None, sql_states))
