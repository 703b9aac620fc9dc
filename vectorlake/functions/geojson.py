"""GeoJSON reader and writer for one document.

The reader is strict: a document is exactly one JSON object (after
trimming JSON white space) with nothing after it, using Python's C JSON
scanner for every value.  The top levels are walked by hand so that the
members a feature table keeps (``id``, ``properties``, ``geometry``)
are cut from the text as written, not re-serialised: number spelling
and string escapes survive, only white space outside strings goes.
"""

from __future__ import annotations

import json
import math
import re
from typing import NamedTuple

from .numbers import json_number
from .wkb import MAX_DEPTH, TYPE_NAMES, Geom

JSON_WS = " \t\n\r"
GEOMETRY_CODES = {name: code for code, name in TYPE_NAMES.items()}

# Removes white space outside JSON strings; strings are matched whole.
_MINIFY = re.compile(r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]+')


class GeoJsonError(ValueError):
    """The document breaks a GeoJSON rule."""


def _reject_constant(name: str):
    raise GeoJsonError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def well_formed(text: str) -> str:
    """``text`` with lone surrogates, which an escape can smuggle in, as question marks."""
    return text.encode("utf-8", "replace").decode()


def minify(text: str) -> str:
    """Remove white space outside strings, keeping everything else as written."""
    return _MINIFY.sub(lambda m: m.group(1) or "", text)


class Feature(NamedTuple):
    feature_id: str | None
    properties: str | None
    geometry: Geom | None
    geometry_json: str | None


class Document(NamedTuple):
    root_type: str | None
    features: list


# --------------------------------------------------------------------------
# Span-keeping walk over the top levels of a document


def _ws(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in JSON_WS:
        i += 1
    return i


def _decode_at(s: str, i: int):
    try:
        return _DECODER.raw_decode(s, i)
    except json.JSONDecodeError as e:
        raise GeoJsonError(f"malformed JSON at {e.pos}") from None
    except RecursionError:
        raise GeoJsonError(f"values nested too deeply at {i}") from None
    except ValueError as e:  # such as a number of too many digits
        raise GeoJsonError(str(e)) from None


def _expect(s: str, i: int, ch: str) -> int:
    if i >= len(s) or s[i] != ch:
        raise GeoJsonError(f"expected {ch!r} at {i}" if i < len(s) else "truncated")
    return i + 1


def _members(s: str, i: int, span_keys: dict | None = None):
    """Walk an object at ``s[i] == '{'``.

    Returns ``(members, end)`` where members maps key to ``(value, start, stop)``.
    Keys named in ``span_keys`` are walked with the given function instead of
    being decoded in one piece.
    """
    i = _expect(s, i, "{")
    out: dict = {}
    i = _ws(s, i)
    if i < len(s) and s[i] == "}":
        return out, i + 1
    while True:
        if i >= len(s):
            raise GeoJsonError("truncated")
        if s[i] != '"':
            raise GeoJsonError(f"expected a key at {i}")
        key, i = _decode_at(s, i)
        i = _expect(s, _ws(s, i), ":")
        i = _ws(s, i)
        start = i
        walker = span_keys.get(key) if span_keys else None
        if walker is not None and i < len(s) and s[i] == "[":
            value, i = walker(s, i)
        else:
            value, i = _decode_at(s, i)
        out[key] = (value, start, i)
        i = _ws(s, i)
        if i >= len(s):
            raise GeoJsonError("truncated")
        if s[i] == ",":
            i = _ws(s, i + 1)
            continue
        if s[i] == "}":
            return out, i + 1
        raise GeoJsonError(f"expected ',' or '}}' at {i}")


def _feature_array(s: str, i: int):
    """Walk an array of objects, keeping each object's member spans."""
    i = _expect(s, i, "[")
    items = []
    i = _ws(s, i)
    if i < len(s) and s[i] == "]":
        return items, i + 1
    while True:
        if i >= len(s):
            raise GeoJsonError("truncated")
        if s[i] == "{":
            members, i = _members(s, i)
            items.append(("object", members))
        else:
            value, i = _decode_at(s, i)
            items.append(("value", value))
        i = _ws(s, i)
        if i >= len(s):
            raise GeoJsonError("truncated")
        if s[i] == ",":
            i = _ws(s, i + 1)
            continue
        if s[i] == "]":
            return items, i + 1
        raise GeoJsonError(f"expected ',' or ']' at {i}")


# --------------------------------------------------------------------------
# Geometry objects


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _position(p) -> tuple:
    if not isinstance(p, list) or len(p) not in (2, 3) or not all(_number(v) for v in p):
        raise GeoJsonError("a position needs two or three numbers")
    try:
        x, y = float(p[0]), float(p[1])
    except OverflowError:
        raise GeoJsonError("coordinate out of range") from None
    if not (math.isfinite(x) and math.isfinite(y)):
        raise GeoJsonError("non-finite coordinate")
    return (x, y)


def _positions(seq) -> list:
    if not isinstance(seq, list):
        raise GeoJsonError("expected an array of positions")
    return [_position(p) for p in seq]


def _ring(seq) -> list:
    pts = _positions(seq)
    if len(pts) < 4 or pts[0] != pts[-1]:
        raise GeoJsonError("polygon ring not closed or fewer than four positions")
    return pts


def _rings(seq) -> list:
    if not isinstance(seq, list):
        raise GeoJsonError("expected an array of rings")
    return [_ring(r) for r in seq]


def _list(seq, what: str) -> list:
    if not isinstance(seq, list):
        raise GeoJsonError(f"expected an array of {what}")
    return seq


def geometry_from_object(obj, depth: int = 0) -> Geom:
    """Validate a decoded geometry object and return it as 2-D ``Geom``."""
    if not isinstance(obj, dict):
        raise GeoJsonError("geometry is not an object")
    t = obj.get("type")
    if t not in GEOMETRY_CODES:
        raise GeoJsonError(f"unknown geometry type {t!r}")
    if t == "GeometryCollection":
        if "geometries" not in obj:
            raise GeoJsonError("GeometryCollection without geometries")
        if depth == MAX_DEPTH:
            raise GeoJsonError("collections nested too deeply")
        members = [geometry_from_object(g, depth + 1) for g in _list(obj["geometries"], "geometries")]
        return Geom(7, False, False, members)
    if "coordinates" not in obj:
        raise GeoJsonError(f"{t} without coordinates")
    c = obj["coordinates"]
    code = GEOMETRY_CODES[t]
    if code == 1:
        return Geom(1, False, False, _position(c))
    if code == 2:
        return Geom(2, False, False, _positions(c))
    if code == 3:
        return Geom(3, False, False, _rings(c))
    if code == 4:
        return Geom(4, False, False, [Geom(1, False, False, p) for p in _positions(c)])
    if code == 5:
        return Geom(5, False, False, [Geom(2, False, False, _positions(ln)) for ln in _list(c, "lines")])
    return Geom(6, False, False, [Geom(3, False, False, _rings(pg)) for pg in _list(c, "polygons")])


# --------------------------------------------------------------------------
# Documents


def _raw_text(s: str, span: tuple) -> str | None:
    value, start, stop = span
    if value is None:
        return None
    return minify(s[start:stop])


def _id_text(s: str, members: dict) -> str | None:
    if "id" not in members:
        return None
    value, start, stop = members["id"]
    if value is None:
        return None
    if isinstance(value, str):
        return well_formed(value)
    return minify(s[start:stop])


def _feature(s: str, members: dict) -> Feature:
    t = members.get("type", (None,))[0]
    if t != "Feature":
        raise GeoJsonError(f"expected a Feature, found type {t!r}")
    if "geometry" not in members or "properties" not in members:
        raise GeoJsonError("Feature without geometry or properties member")
    gval = members["geometry"][0]
    geom = None if gval is None else geometry_from_object(gval)
    pval = members["properties"][0]
    if pval is not None and not isinstance(pval, dict):
        raise GeoJsonError("properties is not an object")
    return Feature(
        _id_text(s, members),
        _raw_text(s, members["properties"]),
        geom,
        _raw_text(s, members["geometry"]),
    )


def root_type(text: str | None) -> str | None:
    """The root object's ``type`` string when the text is one JSON object."""
    if text is None:
        return None
    s = text.strip(JSON_WS)
    try:
        value, end = _decode_at(s, 0)
    except (GeoJsonError, IndexError):
        return None
    if end != len(s) or not isinstance(value, dict):
        return None
    t = value.get("type")
    return well_formed(t) if isinstance(t, str) else None


def parse_document(text: str | None) -> Document:
    """Validate a whole document and return its features.

    Raises ``GeoJsonError`` on any rule failure: the document is rejected
    whole.
    """
    if text is None:
        raise GeoJsonError("null document")
    s = text.strip(JSON_WS)
    if not s:
        raise GeoJsonError("empty document")
    if s[0] != "{":
        raise GeoJsonError("root is not an object")
    try:
        members, end = _members(s, 0, {"features": _feature_array})
    except IndexError:
        raise GeoJsonError("truncated") from None
    if end != len(s):
        raise GeoJsonError("text after the document")
    t = members.get("type", (None,))[0]
    if t == "FeatureCollection":
        if "features" not in members:
            raise GeoJsonError("FeatureCollection without features")
        items = members["features"][0]
        if not isinstance(items, list):
            raise GeoJsonError("features is not an array")
        feats = []
        for kind, payload in items:
            if kind != "object":
                raise GeoJsonError("a feature is not an object")
            feats.append(_feature(s, payload))
        return Document(t, feats)
    if t == "Feature":
        return Document(t, [_feature(s, members)])
    if t in GEOMETRY_CODES:
        plain = {k: v[0] for k, v in members.items()}
        if "features" in plain and isinstance(plain["features"], list):
            plain["features"] = [p if k == "value" else {kk: vv[0] for kk, vv in p.items()}
                                 for k, p in plain["features"]]
        geom = geometry_from_object(plain)
        return Document(t, [Feature(None, None, geom, minify(s))])
    raise GeoJsonError(f"unknown object type {t!r}")


# --------------------------------------------------------------------------
# Writing


def _coords(g: Geom) -> str:
    def pt(p):
        return "[" + ",".join(json_number(v) for v in p) + "]"

    def seq(pts):
        return "[" + ",".join(pt(p) for p in pts) + "]"

    if g.code == 1:
        return "[]" if g.items is None else pt(g.items)
    if g.code == 2:
        return seq(g.items)
    if g.code == 3:
        return "[" + ",".join(seq(r) for r in g.items) + "]"
    return "[" + ",".join(_coords(m) for m in g.items) + "]"


def format_geojson(g: Geom) -> str:
    """Compact GeoJSON geometry: ``type`` then ``coordinates``, no white space."""
    name = TYPE_NAMES[g.code]
    if g.code == 7:
        return '{"type":"GeometryCollection","geometries":[' + ",".join(
            format_geojson(m) for m in g.items) + "]}"
    return '{"type":"' + name + '","coordinates":' + _coords(g) + "}"
