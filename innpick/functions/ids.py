"""Parse and format ids such as ``ROOM_96``: strings in input and output, integers internally."""

from __future__ import annotations

from collections.abc import Iterable

from innpick.functions.expressions import quoted

ORDER_PREFIX = "ORDER_"
ROOM_PREFIX = "ROOM_"

# The second underscore-separated token is the number: 1 to 18 ASCII digits, so it fits in 64 bits.
_VALID_ID_PATTERN = "^[^_]*_[0-9]{1,18}(?![^_])"


def _is_missing(name: str) -> str:
    return f"coalesce({quoted(name)}, '') = ''"


def _is_well_formed(name: str) -> str:
    return f"{quoted(name)} RLIKE '{_VALID_ID_PATTERN}'"


def is_malformed(name: str) -> str:
    """Return a SQL predicate, never null, for an id that is present but not well formed."""
    return f"NOT ({_is_missing(name)} OR {_is_well_formed(name)})"


def any_malformed(columns: Iterable[str]) -> str:
    """Return a SQL predicate, never null, that is true if any of the id columns is malformed."""
    return "(" + " OR ".join(map(is_malformed, columns)) + ")"


def parse_validated_id(name: str) -> str:
    """Return SQL for the numeric part of an already validated id, or 0 if it is null or empty."""
    token = f"substring_index(substring_index({quoted(name)}, '_', 2), '_', -1)"
    return f"IF({_is_missing(name)}, 0L, try_cast({token} AS BIGINT))"


def id_number(name: str) -> str:
    """Return SQL for the numeric part of any id: 0 if it is null or empty, null if malformed."""
    return f"IF({is_malformed(name)}, NULL, {parse_validated_id(name)})"


def format_id(prefix: str, name: str) -> str:
    """Return SQL that formats a numeric id as a prefixed string."""
    return f"concat('{prefix}', CAST({quoted(name)} AS STRING))"
