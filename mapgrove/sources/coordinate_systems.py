"""Parse the coordinate reference system (CRS) from the well-known text (WKT) in a shapefile's ``.prj`` file."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

_CRS_KIND_BY_KEYWORD = {"GEOGCS": "geographic", "PROJCS": "projected"}

# Matches a keyword with its opening bracket, a quoted name, a number, a bare word or a closing bracket,
# followed by an optional comma.
_WKT_TOKEN_PATTERN = re.compile(
    r"""\s*(?:([a-z_]\w*)\s*[\[(]|"((?:[^"]|"")*)"|([-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?)|\w+|([\])]))\s*,?""",
    re.IGNORECASE | re.ASCII,
)


class CoordinateSystem(NamedTuple):
    crs_kind: str
    crs_name: str
    unit_name: str
    unit_factor: float
    in_degrees: bool


def parse_coordinate_system(wkt: str) -> CoordinateSystem | None:
    """Parse a complete ``GEOGCS`` or ``PROJCS`` with a direct ``UNIT`` child. Return None for any other input.

    ``in_degrees`` is true if the coordinates are latitude and longitude in degrees with Greenwich as prime meridian.
    """
    match _parse_wkt_elements(wkt.strip("\N{BYTE ORDER MARK}\0 \t\r\n")):
        case [[keyword, str(name), *parts]] if keyword in _CRS_KIND_BY_KEYWORD:
            children = {
                part[0]: part[1:] for part in reversed(parts) if isinstance(part, list)
            }
        case _:
            return None
    match children.get("UNIT"):
        case [str(unit), float(factor), *_]:
            is_greenwich = not any(children.get("PRIMEM", [])[1:2])
            in_degrees = (
                keyword == "GEOGCS"
                and is_greenwich
                and abs(factor - math.pi / 180) <= 1e-9
            )
            return CoordinateSystem(
                _CRS_KIND_BY_KEYWORD[keyword], name, unit, factor, in_degrees
            )
    return None


def _parse_wkt_elements(wkt: str) -> list | None:
    """Return the top-level WKT elements as ``[keyword, *contents]`` lists, or None if the input is malformed."""
    stack, position = [[]], 0
    while stack and (token := _WKT_TOKEN_PATTERN.match(wkt, position)):
        (keyword, name, number, closing_bracket), position = token.groups(), token.end()
        if keyword:
            stack[-1].append([keyword.upper()])
            stack.append(stack[-1][-1])
        elif closing_bracket:
            stack.pop()
        else:
            stack[-1].append(float(number) if number else name)
    return stack[0] if len(stack) == 1 and position == len(wkt) else None
