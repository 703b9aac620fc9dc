"""Number spelling for text encodings.

Both WKT and GeoJSON output use the shortest decimal that reads back as
the same double, written in plain notation (never with an exponent).
Python's ``repr`` finds the shortest digits; ``Decimal`` re-spells them
without the exponent.
"""

from __future__ import annotations

from decimal import Decimal


def _plain(v: float) -> str:
    r = repr(float(v))
    if "e" in r or "E" in r:
        r = format(Decimal(r), "f")
        if "." not in r:
            r += ".0"
    return r


def wkt_number(v: float) -> str:
    """Shortest round-trip form with no ``.0`` on whole values; -0 is 0."""
    if v == 0:
        return "0"
    r = _plain(v)
    if r.endswith(".0"):
        r = r[:-2]
    return r


def json_number(v: float) -> str:
    """Shortest round-trip form with at least one digit after the point."""
    return _plain(v)
