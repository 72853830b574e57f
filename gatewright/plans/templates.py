"""Render check templates by substituting their ``{placeholders}``."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

TABLE_PLACEHOLDER = "table_name"
COLUMN = "column_name"

# Placeholder names cannot start with a digit, so regex quantifiers such as {3} are not matched.
_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


class _RawNumber(str):
    """A JSON number kept as its original text to avoid floating-point precision loss."""


def parse_params(check_params: str | None) -> dict[str, str]:
    """Parse a rule's JSON parameters into a mapping from name to SQL fragment.

    Strings, numbers and booleans are rendered verbatim, null as ``NULL`` and lists as
    comma-separated literals. Raises ``ValueError`` unless the input is None, empty or a JSON object.
    """
    if not check_params:
        return {}
    raw_params = json.loads(
        check_params,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )
    if not isinstance(raw_params, dict):
        raise ValueError("the parameters are not a JSON object")
    return {
        name: value if isinstance(value, str) else _to_sql_literal(value)
        for name, value in raw_params.items()
    }


def missing_names(template: str, params: Mapping[str, str]) -> list[str]:
    """Return the sorted names of the placeholders not supplied by the rule or its parameters."""
    return sorted(
        set(_PLACEHOLDER.findall(template)) - {TABLE_PLACEHOLDER, COLUMN, *params}
    )


def render_template(
    template: str, table: str, column: str, params: Mapping[str, str]
) -> str:
    """Substitute all placeholders in a single pass, so braces inside values are preserved."""
    substitutions = {**params, TABLE_PLACEHOLDER: table, COLUMN: column}
    return _PLACEHOLDER.sub(lambda match: substitutions[match[1]], template)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _to_sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, _RawNumber):
        return str(value)
    if isinstance(value, list):
        return ", ".join(
            (
                f"({_to_sql_literal(item)})"
                if isinstance(item, list)
                else _to_sql_literal(item)
            )
            for item in value
        )
    if isinstance(value, dict):
        return f"named_struct({_to_sql_literal([item for pair in value.items() for item in pair])})"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "''") + "'"
