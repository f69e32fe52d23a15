"""Extract the calendar key and state from a trade union's free-text name.

In the patterns, ``(?U)`` makes ``\\s`` match all Unicode whitespace, including the no-break space.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from tallyhouse.functions.sql import SqlFunction, literal
from tallyhouse.schemas import STATES


@SqlFunction
def union_key(name: str) -> str:
    """Return the join key for the union's calendar: the first two words of the uppercased name."""
    words = rf"regexp_extract(upper({name}), r'(?U)\S+(?:\s+\S+)?', 0)"
    return rf"nullif(regexp_replace({words}, r'(?U)\s+', ' '), '')"


@SqlFunction
def state_from_union(name: str, states: Sequence[tuple[str, str]] = STATES) -> str:
    """Return the state whose rate applies to a union's members.

    Uses the last state code delimited by whitespace, dots or hyphens. If there is none, falls back
    to the first entry in ``states`` whose full name occurs in the text.
    """
    codes = "|".join(re.escape(code) for code, _ in states)
    last_code_pattern = literal(rf"(?sU)^.*(?<![^\s.-])({codes})(?![^\s.-])")
    map_entries = ", ".join(literal(part) for state in states for part in state)
    name_matches = ", ".join(
        f"if(contains(upper({name}), {literal(state.upper())}), {literal(state)}, NULL)"
        for _, state in states
    )
    code_match = f"try_element_at(map({map_entries}), regexp_extract(upper({name}), {last_code_pattern}, 1))"
    return f"coalesce({code_match}, {name_matches})"
