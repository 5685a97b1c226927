"""Per-document JSON work: parse, clean, serialise and describe one entry.

This is the only per-row Python in the ingest path. Spark's own JSON and VARIANT
functions cannot keep what the entries table has to keep: the exact text of
numbers (``1.10`` stays ``1.10``), UTF-16 code units for the Unicode cleaning rule
(an emoji becomes two U+FFFD), lone surrogates before they are lost, and in-place
rewriting of the root ``headers`` member. Everything here works on one document
and is called from Arrow batches (see :mod:`lineyard.functions.documents`); all
grouping, joining and numbering stays in Spark.
"""

from __future__ import annotations

import base64
import json
import re
from json.decoder import scanstring
from json.encoder import encode_basestring


class RawNumber(str):
    """A JSON number kept as the text it was written with."""


class JObject(list):
    """A JSON object as an ordered list of (name, value) pairs, names unique."""


def _reject_constant(name):
    raise ValueError(f"non-standard number {name}")


def _object_pairs(pairs):
    # Duplicate names: the last value wins and keeps its own position, as if the
    # earlier members had been dropped.
    if len(dict(pairs)) != len(pairs):
        last = {k: i for i, (k, _) in enumerate(pairs)}
        pairs = [p for i, p in enumerate(pairs) if last[p[0]] == i]
    return JObject(pairs)


_DECODER = json.JSONDecoder(
    object_pairs_hook=_object_pairs,
    parse_float=RawNumber,
    parse_int=RawNumber,
    parse_constant=_reject_constant,
)


def parse(text):
    """Parse the first JSON value of ``text``; text after it is ignored.

    Returns ``(ok, error, value)``. NaN/Infinity, single quotes and raw control
    characters inside strings are errors, as in a strict JSON reader.
    """
    try:
        try:
            value, _ = _DECODER.raw_decode(text)
        except RecursionError:
            value = _parse_nested(text)
        return True, None, value
    except ValueError as exc:
        return False, f"invalid JSON: {exc}", None


_BLANKS = re.compile(r"[ \t\n\r]*")
_ATOM = re.compile(r'"|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?|true|false|null', re.ASCII)
_LITERALS = {"true": True, "false": False, "null": None}


def _parse_nested(text):
    """The first value of a text whose nesting is too deep for the decoder.

    Open containers are kept on a list, so that depth costs memory only.
    """
    at = 0
    open_ = []  # containers around the current place, with the member name each waits to fill

    def skip():
        nonlocal at
        at = _BLANKS.match(text, at).end()
        return text[at:at + 1]

    def name():
        nonlocal at
        if skip() != '"':
            raise ValueError(f"expected a member name at {at}")
        value, at = scanstring(text, at + 1, True)
        if skip() != ":":
            raise ValueError(f"expected ':' at {at}")
        at += 1
        return value

    while True:
        char = skip()
        if char in ("{", "[") and char:
            at += 1
            container = JObject() if char == "{" else []
            if skip() != ("}" if char == "{" else "]"):
                open_.append((container, name() if char == "{" else None))
                continue
            at += 1
            value = container
        else:
            atom = _ATOM.match(text, at)
            if not atom:
                raise ValueError(f"expected a value at {at}")
            at = atom.end()
            if atom[0] == '"':
                value, at = scanstring(text, at, True)
            else:
                value = _LITERALS[atom[0]] if atom[0] in _LITERALS else RawNumber(atom[0])
        while open_:  # the value is complete: put it where it belongs
            container, member = open_.pop()
            is_object = isinstance(container, JObject)
            container.append((member, value) if is_object else value)
            char = skip()
            at += 1
            if char == ",":
                open_.append((container, name() if is_object else None))
                break
            if char != ("}" if is_object else "]"):
                raise ValueError(f"expected ',' or an end at {at - 1}")
            value = _object_pairs(container) if is_object else container
        else:
            return value


# --- printable base64 ---------------------------------------------------------

_B64_BODY = re.compile(r"[A-Za-z0-9+/]+={0,2}")
_B64_SPACE = re.compile(r"[ \t\n\x0b\f\r]")
# Bytes that count as printable: 9, 10, 13 and everything from 32 up.
_NON_PRINTABLE = bytes(b for b in range(32) if b not in (9, 10, 13))


def printable_base64(value):
    """Decoded text of a header value if it is printable base64, else None.

    At least 4 characters; white space removed; standard alphabet with at most two
    '=' (missing padding accepted, wrong padding rejected); at least one byte; at
    least 80% printable bytes. The bytes are read as UTF-8 with replacement.
    """
    if value is None or len(value) < 4:
        return None
    text = value
    if not _B64_BODY.fullmatch(text):
        text = _B64_SPACE.sub("", value)
        if len(text) == len(value) or not _B64_BODY.fullmatch(text):
            return None
    body = text.rstrip("=")
    pad = len(text) - len(body)
    if len(body) % 4 == 1 or (pad and (len(body) + pad) % 4):
        return None
    raw = base64.b64decode(body + "=" * (-len(body) % 4))
    if not raw:
        return None
    printable = len(raw.translate(None, _NON_PRINTABLE))
    if printable * 5 < len(raw) * 4:
        return None
    return raw.decode("utf-8", "replace")


# --- Unicode cleaning ---------------------------------------------------------

_UNSTORABLE = re.compile("[\x00\ud800-\udfff\U00010000-\U0010ffff]")
_SURROGATE = re.compile("[\ud800-\udfff]")
# What a JSON text holds wherever one of its strings has such a character.
_MAYBE_UNSTORABLE = re.compile("[\x00\ud800-\udfff\U00010000-\U0010ffff]|\\\\u(?:0000|[dD][89a-fA-F])")


def is_storable(text):
    """Whether no string of the JSON text can need cleaning; false also where that's unsure."""
    return text.isascii() and "\\u" not in text or not _MAYBE_UNSTORABLE.search(text)


def _replacement(match):
    return "��" if ord(match.group()) > 0xFFFF else "�"


def sanitize_text(text):
    """Replace NUL and every UTF-16 surrogate code unit by U+FFFD.

    Returns ``(text, replacements)``; a character above U+FFFF is two code units
    and so becomes two U+FFFD.
    """
    if text.isascii() and "\x00" not in text or not _UNSTORABLE.search(text):
        return text, 0
    out = _UNSTORABLE.sub(_replacement, text)
    return out, len(out) - len(text) + sum(1 for _ in _UNSTORABLE.finditer(text))


def storable(text):
    """Text that can be written as UTF-8: lone surrogates become U+FFFD."""
    if text is None or text.isascii() or not _SURROGATE.search(text):
        return text
    return _SURROGATE.sub("�", text)


def _sanitize_tree(root, stats):
    waiting = [root]
    while waiting:
        node = waiting.pop()
        named = isinstance(node, JObject)
        for i, item in enumerate(node):
            value = item[1] if named else item
            if isinstance(value, list):
                waiting.append(value)
            elif _is_text(value):
                new, n = sanitize_text(value)
                if n:
                    node[i] = (item[0], new) if named else new
                    stats[0] += 1
                    stats[1] += n


def _is_text(value):
    return isinstance(value, str) and not isinstance(value, RawNumber)


def decode_root_headers(doc):
    """Rewrite the root ``headers`` member in place; return its slots.

    A string ``headers`` is one slot named ''; in an object each direct string
    child is one slot. Each slot is ``(name, original, decoded)``; the member takes
    the decoded text where there is one.
    """
    slots = []
    if not isinstance(doc, JObject):
        return slots
    for i, (name, value) in enumerate(doc):
        if name != "headers":
            continue
        if _is_text(value):
            decoded = printable_base64(value)
            slots.append(("", value, decoded))
            if decoded is not None:
                doc[i] = (name, decoded)
        elif isinstance(value, JObject):
            for j, (key, child) in enumerate(value):
                if _is_text(child):
                    decoded = printable_base64(child)
                    slots.append((key, child, decoded))
                    if decoded is not None:
                        value[j] = (key, decoded)
    return slots


def clean(doc, storable_text=False):
    """Decode root headers, then clean Unicode in every string value.

    Returns ``(doc, slots, values_changed, replacements)``. A bare string root is
    left alone. Slots carry the final value after cleaning. With ``storable_text``, set for
    documents whose text ``is_storable``, only decoded headers can need cleaning.
    """
    slots = decode_root_headers(doc)
    stats = [0, 0]
    if isinstance(doc, list) and not (storable_text and all(d is None or not sanitize_text(d)[1] for _, _, d in slots)):
        _sanitize_tree(doc, stats)
    final = [(k, o, d, sanitize_text(d if d is not None else o)[0]) for k, o, d in slots]
    return doc, final, stats[0], stats[1]


# --- serialising and describing -----------------------------------------------

_WORDS = {True: "true", False: "false", None: "null"}


def _scalar_text(value):
    if type(value) is str:
        return encode_basestring(value)
    return str.__str__(value) if type(value) is RawNumber else _WORDS[value]


def _described(node):
    """A container's compact text, its depth and its scalar count."""
    named, parts, deepest, leaves = type(node) is JObject, [], 0, 0
    for item in node:
        value = item[1] if named else item
        kind = type(value)
        if kind is str:
            text = encode_basestring(value)
            leaves += 1
        elif kind is RawNumber:
            text = value
            leaves += 1
        elif kind is JObject or kind is list:
            text, depth, held = _described(value)
            leaves += held
            if depth > deepest:
                deepest = depth
        else:
            text = _WORDS[value]
            leaves += 1
        parts.append(encode_basestring(item[0]) + ":" + text if named else text)
    text = ",".join(parts)
    return "{" + text + "}" if named else "[" + text + "]", deepest + 1, leaves


def _text_nested(root):
    """The text of ``_described``, for documents nested too deeply for it."""
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if type(node) is tuple:  # text that stands as it is
            out.append(node[0])
        elif isinstance(node, list):
            named = isinstance(node, JObject)
            waiting.append(("}" if named else "]",))
            for i in range(len(node) - 1, -1, -1):
                waiting.append(node[i][1] if named else node[i])
                waiting.append(("," * (i > 0) + (encode_basestring(node[i][0]) + ":" if named else ""),))
            out.append("{" if named else "[")
        else:
            out.append(_scalar_text(node))
    return "".join(out)


def _escape_surrogate(match):
    return "\\u%04x" % ord(match.group())


def described(node):
    """(compact JSON, nesting depth, scalar count) of a document, as ``dumps`` and ``depth_and_leaves`` give them."""
    if not isinstance(node, list):
        text, depth, leaves = _scalar_text(node), 0, 1
    else:
        try:
            text, depth, leaves = _described(node)
        except RecursionError:
            text, (depth, leaves) = _text_nested(node), depth_and_leaves(node)
    if not text.isascii() and _SURROGATE.search(text):
        text = _SURROGATE.sub(_escape_surrogate, text)
    return text, depth, leaves


def dumps(node):
    """Compact JSON: no white space, numbers as written, minimal escaping."""
    return described(node)[0]


def root_type(node):
    if isinstance(node, JObject):
        return "object"
    if isinstance(node, list):
        return "array"
    if isinstance(node, RawNumber):
        return "number"
    if isinstance(node, str):
        return "string"
    if isinstance(node, bool):
        return "boolean"
    return "null"


def depth_and_leaves(node):
    """Nesting depth (scalar 0, container 1 + deepest child) and scalar count."""
    deepest, leaves = 0, 0
    waiting = [(node, 0)]
    while waiting:
        node, depth = waiting.pop()
        if isinstance(node, list):
            depth += 1
            children = [v for _, v in node] if isinstance(node, JObject) else node
            waiting.extend((child, depth) for child in children)
        else:
            leaves += 1
        deepest = max(deepest, depth)
    return deepest, leaves


def _scalar(value):
    """(value_type, value_text, is_null, is_empty) of a scalar leaf."""
    if value is None:
        return "null", None, True, False
    if value is True or value is False:
        return "boolean", "true" if value else "false", False, False
    if isinstance(value, RawNumber):
        return "number", str.__str__(value), False, False
    return "string", value, False, value == ""


def header_leaves(doc):
    """Scalar leaves under the root ``header`` and ``headers`` objects.

    Rows are ``(field_path, field_key, value_type, value_text, is_null,
    is_empty)``; arrays and empty objects give none.
    """
    roots = [(name, value) for name, value in doc if name in ("header", "headers") and type(value) is JObject] \
        if isinstance(doc, JObject) else []
    try:
        rows = []
        for name, value in roots:
            _add_leaves(name, value, rows)
        return rows
    except RecursionError:
        return _nested_leaves(roots)


def _add_leaves(path, node, rows):
    for key, value in node:
        if type(value) is JObject:
            _add_leaves(f"{path}.{key}", value, rows)
        elif type(value) is not list:
            rows.append((f"{path}.{key}", key, *_scalar(value)))


def _nested_leaves(roots):
    """The rows of ``_add_leaves``, for objects nested too deeply for it."""
    rows, stack = [], [(name, name, value) for name, value in reversed(roots)]
    while stack:
        path, key, value = stack.pop()
        if isinstance(value, JObject):
            stack.extend((f"{path}.{k}", k, v) for k, v in reversed(value))
        elif not isinstance(value, list):
            rows.append((path, key, *_scalar(value)))
    return rows


_AUTH_KEYS = {"header", "headers", "authorization", "auth"}


def annotate_base64(doc):
    """Printable-base64 strings at any depth below header/auth-like members.

    Returns ``(path, original, decoded)`` rows; paths join member names with '.'
    and give array positions as ``[i]``.
    """
    rows = []
    waiting = [(doc, "", False)]
    while waiting:
        node, path, below = waiting.pop()
        if isinstance(node, JObject):
            waiting.extend((value, f"{path}.{name}" if path else name, below or name.lower() in _AUTH_KEYS)
                           for name, value in reversed(node))
        elif isinstance(node, list):
            waiting.extend((node[i], f"{path}[{i}]", below) for i in range(len(node) - 1, -1, -1))
        elif below and _is_text(node):
            decoded = printable_base64(node)
            if decoded is not None:
                rows.append((path, node, decoded))
    return rows


def event_members(doc):
    """What jobs ask of an event: (timestamp as JSON, its text, user, action, value, flag, headers as JSON).

    Each is None where the member is missing or of another type; numbers keep the text
    they were written with.
    """
    members = dict(doc) if isinstance(doc, JObject) else {}
    details = members.get("details")
    details = dict(details) if isinstance(details, JObject) else {}
    time = members.get("timestamp")
    value, flag = details.get("value"), details.get("flag")
    return (dumps(time) if "timestamp" in members else None, str(time) if isinstance(time, str) else None,
            *(members[name] if _is_text(members.get(name)) else None for name in ("user", "action")),
            float(value) if isinstance(value, RawNumber) else None, flag if isinstance(flag, bool) else None,
            dumps(members["headers"]) if "headers" in members else None)
