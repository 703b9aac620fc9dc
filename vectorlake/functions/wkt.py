"""Well-known text (WKT) reader and writer for one value.

The reader accepts the spellings that exports produce: keywords in any
case, optional ``Z``/``M``/``ZM`` markers, any white space (or none)
between tokens, ``EMPTY``, exponents, MULTIPOINT members with or
without their own parentheses and an ``SRID=n;`` prefix.  The writer
emits one canonical form: upper-case keyword, the dimension marker
after one space, no space before the parentheses, ``", "`` between
points and members, and shortest round-trip numbers.
"""

from __future__ import annotations

import math
import re

from .numbers import wkt_number
from .wkb import MAX_DEPTH, TYPE_NAMES, Geom

KEYWORDS = {name.upper(): code for code, name in TYPE_NAMES.items()}

# A dimension marker may follow its keyword without a space.
_KEYWORD = re.compile(f"({'|'.join(KEYWORDS)})(ZM|Z|M|)")
_TOKEN = re.compile(
    r"\s*(?:(?P<num>[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?(?![\w.+-]))|(?P<word>[A-Za-z]+)|(?P<punct>[(),]))"
)
_SRID = re.compile(r"\s*SRID\s*=\s*(-?\d+)\s*;", re.IGNORECASE)


class WktError(ValueError):
    """The text is not valid WKT."""


class _Tokens:
    def __init__(self, text: str):
        self.toks: list[tuple[str, str]] = []
        pos = 0
        n = len(text)
        while pos < n:
            m = _TOKEN.match(text, pos)
            if not m:
                if text[pos:].strip() == "":
                    break
                raise WktError(f"unexpected character at {pos}")
            kind = m.lastgroup
            self.toks.append((kind, m.group(kind)))
            pos = m.end()
        self.i = 0

    def peek(self) -> tuple[str, str] | None:
        return self.toks[self.i] if self.i < len(self.toks) else None

    def take(self) -> tuple[str, str]:
        t = self.peek()
        if t is None:
            raise WktError("truncated")
        self.i += 1
        return t

    def expect(self, punct: str) -> None:
        kind, val = self.take()
        if kind != "punct" or val != punct:
            raise WktError(f"expected {punct!r}, found {val!r}")

    def at(self, punct: str) -> bool:
        t = self.peek()
        return t is not None and t[0] == "punct" and t[1] == punct

    def at_word(self, word: str) -> bool:
        t = self.peek()
        return t is not None and t[0] == "word" and t[1].upper() == word


class _Parser:
    def __init__(self, text: str):
        self.t = _Tokens(text)
        self.depth = 0
        self.nd: int | None = None  # ordinates per point, fixed once seen

    def point(self) -> tuple:
        vals = []
        while True:
            t = self.t.peek()
            if t is None or t[0] != "num":
                break
            self.t.take()
            vals.append(float(t[1]))
        if not 2 <= len(vals) <= 4:
            raise WktError("a point needs 2 to 4 numbers")
        if self.nd is None:
            self.nd = len(vals)
        elif self.nd != len(vals):
            raise WktError("points differ in their number of ordinates")
        if not all(math.isfinite(v) for v in vals):
            raise WktError("non-finite ordinate")
        return tuple(vals)

    def point_list(self) -> list:
        self.t.expect("(")
        pts = [self.point()]
        while self.t.at(","):
            self.t.take()
            pts.append(self.point())
        self.t.expect(")")
        return pts

    def ring(self) -> list:
        pts = self.point_list()
        if len(pts) < 4 or pts[0][:2] != pts[-1][:2]:
            raise WktError("polygon ring not closed or fewer than four points")
        return pts

    def line(self) -> list:
        pts = self.point_list()
        if len(pts) < 2:
            raise WktError("a LineString needs two points")
        return pts

    def polygon(self) -> list:
        self.t.expect("(")
        rings = [self.ring()]
        while self.t.at(","):
            self.t.take()
            rings.append(self.ring())
        self.t.expect(")")
        return rings

    def empty(self) -> bool:
        if self.t.at_word("EMPTY"):
            self.t.take()
            return True
        return False

    def members(self, parse_one) -> list:
        self.t.expect("(")
        out = [parse_one()]
        while self.t.at(","):
            self.t.take()
            out.append(parse_one())
        self.t.expect(")")
        return out

    def tagged(self) -> tuple[int, str, object]:
        kind, word = self.t.take()
        found = _KEYWORD.fullmatch(word.upper()) if kind == "word" else None
        if found is None:
            raise WktError(f"unknown keyword {word!r}")
        code = KEYWORDS[found[1]]
        marker = found[2]
        t = self.t.peek()
        if not marker and t is not None and t[0] == "word" and t[1].upper() in ("Z", "M", "ZM"):
            marker = self.t.take()[1].upper()
        if marker:
            want = {"Z": 3, "M": 3, "ZM": 4}[marker]
            if self.nd is None:
                self.nd = want
            elif self.nd != want:
                raise WktError("dimension marker disagrees with the coordinates")
        if self.empty():
            return code, marker, None
        if code == 1:
            self.t.expect("(")
            p = self.point()
            self.t.expect(")")
            return code, marker, p
        if code == 2:
            return code, marker, self.line()
        if code == 3:
            return code, marker, self.polygon()
        if code == 4:

            def one_point():
                if self.empty():
                    return None
                if self.t.at("("):
                    self.t.take()
                    p = self.point()
                    self.t.expect(")")
                    return p
                return self.point()

            return code, marker, self.members(one_point)
        if code == 5:
            return code, marker, self.members(lambda: None if self.empty() else self.line())
        if code == 6:
            return code, marker, self.members(lambda: None if self.empty() else self.polygon())
        if self.depth == MAX_DEPTH:
            raise WktError("collections nested too deeply")
        self.depth += 1
        members = self.members(self.tagged)
        self.depth -= 1
        return code, marker, members


def _build(node: tuple, has_z: bool, has_m: bool) -> Geom:
    code, _, body = node
    if body is None:
        return Geom(code, has_z, has_m, None if code == 1 else [])
    if code in (1, 2, 3):
        return Geom(code, has_z, has_m, body)
    if code == 4:
        return Geom(4, has_z, has_m, [Geom(1, has_z, has_m, p) for p in body])
    if code == 5:
        return Geom(5, has_z, has_m, [Geom(2, has_z, has_m, ln or []) for ln in body])
    if code == 6:
        return Geom(6, has_z, has_m, [Geom(3, has_z, has_m, pg or []) for pg in body])
    return Geom(7, has_z, has_m, [_build(m, has_z, has_m) for m in body])


def _markers(node: tuple) -> set[str]:
    code, marker, body = node
    out = {marker} if marker else set()
    if code == 7 and body:
        for m in body:
            out |= _markers(m)
    return out


def parse(text: str) -> tuple[Geom, int | None]:
    """Parse WKT; returns the geometry and the SRID of an ``SRID=n;`` prefix."""
    srid = None
    m = _SRID.match(text)
    if m:
        if len(m.group(1)) > 11 or not -(2**31) <= int(m.group(1)) < 2**31:
            raise WktError("SRID out of range")
        srid = int(m.group(1))
        text = text[m.end():]
    p = _Parser(text)
    node = p.tagged()
    if p.t.peek() is not None:
        raise WktError("text after the geometry")
    markers = _markers(node)
    if len(markers) > 1:
        raise WktError("members disagree in their dimension markers")
    marker = markers.pop() if markers else ""
    nd = p.nd or (2 + len(marker) if marker else 2)
    if marker == "M":
        has_z, has_m = False, True
    elif marker == "Z":
        has_z, has_m = True, False
    else:
        has_z, has_m = nd >= 3, nd == 4
    return _build(node, has_z, has_m), srid


# --------------------------------------------------------------------------
# Writing


def _pt(p: tuple) -> str:
    return " ".join(wkt_number(v) for v in p)


def _seq(pts: list) -> str:
    return "(" + ", ".join(_pt(p) for p in pts) + ")"


def _body(g: Geom) -> str:
    if g.code == 1:
        return "EMPTY" if g.items is None else "(" + _pt(g.items) + ")"
    if not g.items:
        return "EMPTY"
    if g.code == 2:
        return _seq(g.items)
    if g.code == 3:
        return "(" + ", ".join(_seq(r) for r in g.items) + ")"
    if g.code == 4:
        return "(" + ", ".join("EMPTY" if m.items is None else _pt(m.items) for m in g.items) + ")"
    if g.code in (5, 6):
        return "(" + ", ".join(_body(m) for m in g.items) + ")"
    return "(" + ", ".join(format_wkt(m) for m in g.items) + ")"


def format_wkt(g: Geom) -> str:
    """Canonical WKT of a decoded geometry, with Z and M kept."""
    word = TYPE_NAMES[g.code].upper()
    marker = ("Z" if g.has_z else "") + ("M" if g.has_m else "")
    body = _body(g)
    if body == "EMPTY":
        return f"{word} {marker} EMPTY" if marker else f"{word} EMPTY"
    return f"{word} {marker}{body}" if marker else f"{word}{body}"
