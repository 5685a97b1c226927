"""Find secrets in texts: plain key formats, and literals assigned to telling names.

Three formats are matched as they stand: ``assign`` (a telling word, ``:`` or ``=``
and a value), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal runs).
An assignment lexer adds ``literal`` spans: it reads source and configuration
syntax into pairs of name and literal, carries literals along assignments from one
name to the next, and scores each literal by the names it ends up under.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lineyard.llm.tables import Batches, read, with_text

FORMATS = ("assign", "access", "hex")
KINDS = (*FORMATS, "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", name: 'literal', "name" => "literal", name: type = "literal", name=value
_PAIR = re.compile(
    r"""(?<![\w$.-])(?P<name>[A-Za-z_$][\w$.-]*+)["']?[ \t]*+"""
    r"""(?::[ \t]*+[A-Za-z_][\w.]*+(?:\[[^\n=]{0,200}?\]|<[^\n=]{0,200}?>)?(?:[ \t]*\|[ \t]*\w++)*+\??(?:[ \t]+=(?![=>])|=(?=[ \t]*["']))"""
    r"""|:=|=>|=(?!=)|:(?!:))[ \t]*+"""
    r"""(?:[A-Za-z]{0,2}"(?P<double>(?:[^"\\\n]|\\.)*+)"|[A-Za-z]{0,2}'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>(?=[^\s"'])))""")
# An unquoted value ends at a blank, or where the next pair begins.
_WORD = re.compile(r"""(?:[^\s,;&]|[,;&](?!["']?[A-Za-z_][\w.-]*+["']?[:=]|\s|$))*+""")
# The name of a constant as a whole value, and values that are more than a name.
_OTHER = re.compile(r"\$?(?P<other>[A-Za-z_][\w$.]*+)(?=[\s,;)}]|$)")
_VALUE = re.compile(r"[A-Za-z_]*+\d[^\s]{7}|[A-Za-z_]++\d")
_LINE = re.compile(r"[^\r\n]*+")
_COMMENT = re.compile(r"(?<![ \t])[ \t]++(?:(?:[#;]|//).*|$)")
_MORE_WORDS = re.compile(r"[ \t]++(?![#;]|//)\S")
_LINE_HEAD = re.compile(r"""[ \t]*(?:-[ \t]+)?(?:(?:export|set)[ \t]+)?["']?""")
# Calls, elements and references: code that fetches a value.
_EXPRESSION = re.compile(
    r"(?:[A-Za-z_$][\w$.]*+(?:\([^\n]{0,200}?\)|\[[^\n]{0,200}?\]|\((?=\s*\n))|\$\w++|(?:self|this|os|process|config|settings)\.[\w.]++)"
    r"(?=[\s.,;)\]}]|$)")
# How much a part of a name says that its value is secret.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "privatekey": 3,
    "apikey": 3, "accesskey": 3, "token": 2, "auth": 2, "signingkey": 2, "encryptionkey": 2,
    "mnemonic": 3, "seedphrase": 3, "salt": 1, "key": 1,
}
# Names whose values may hold blanks.
_PHRASES = re.compile(r"(?i)pass_?-?(?:phrase|word|wd)|pwd|mnemonic|seed_?-?phrase")
# Values that stand where a secret will go: those that hold one of these, and some whole ones.
_PLACEHOLDER = re.compile(r"(?i)(?=changeme|example|placeholder|your[_-]|[${]\{)")
_WHOLE_PLACEHOLDER = re.compile(r"(?i)x+|\*+|<.*>")
MIN_LENGTH = 8
MIN_SCORE = 4.0


def name_weight(name: str) -> int:
    """The weight of the most telling part of a name."""
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for part, weight in SENSITIVE_NAMES.items() if part in plain), default=0)


class Literal(NamedTuple):
    """Where a value stands, and what its letters say about it."""

    start: int
    end: int
    bits: float  # per character
    letters: frozenset[str]
    placeholder: bool


class _Word:
    """A run of text that may hold many pairs, each of whose values reaches to its end.

    The letters are counted once; as values start further on, those before them are taken off.
    """

    def __init__(self, text: str, start: int, end: int):
        self._text, self._start, self.end = text, start, end
        self._letters = Counter(text[start:end])
        self._last_mark = max((m.start() for m in _PLACEHOLDER.finditer(text, start, end)), default=-1)

    def literal(self, start: int) -> Literal:
        """The value from ``start``, which never goes back."""
        self._letters.subtract(Counter(self._text[self._start:start]))
        self._letters, self._start = +self._letters, start
        n = self.end - start
        bits = -sum(k / n * math.log2(k / n) for k in self._letters.values()) if n else 0.0
        few = len(self._letters) < 3 or self._text[start] == "<"
        whole = few and _WHOLE_PLACEHOLDER.fullmatch(self._text, start, self.end)
        return Literal(start, self.end, bits, frozenset(self._letters), start <= self._last_mark or bool(whole))


def is_secret(name: str, literal: Literal) -> bool:
    """Whether the name's weight and the literal's bits per character make a secret."""
    weight = name_weight(name)
    if not weight or literal.end - literal.start < MIN_LENGTH or literal.placeholder:
        return False
    return weight + literal.bits >= MIN_SCORE and (" " not in literal.letters or bool(_PHRASES.search(name)))


def _unquoted(text: str, pair: re.Match, line_start: int, word: _Word) -> Literal | None:
    """The value that stands without quotes after a name; None if it is code or prose.

    A line of its own is read to its end where the name allows blanks. Elsewhere a
    value is the rest of ``word``, and one without digits before more words is prose.
    """
    start, name = pair.end(), pair["name"]
    inner = _PAIR.match(text, start)
    if inner and name_weight(inner["name"]) or _EXPRESSION.match(text, start):
        return None  # a pair of its own is read next
    if _PHRASES.search(name) and _LINE_HEAD.fullmatch(text, line_start, pair.start()):
        line = _COMMENT.sub("", _LINE.match(text, start)[0])
        return _Word(text, start, start + len(line)).literal(start)
    value = word.literal(start)
    if _MORE_WORDS.match(text, word.end) and not any(c.isdecimal() for c in value.letters):
        return None
    return value


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that some assignment puts under a telling name, in text order."""
    values: dict[str, Literal | None] = {}
    found = set()
    at = seen = line_start = 0
    word = None
    while pair := _PAIR.search(text, at):
        line_start, seen = text.rfind("\n", seen, pair.start()) + 1 or line_start, pair.start()
        at, name, kind = pair.end(), pair["name"], pair.lastgroup
        if kind != "bare":
            value = _Word(text, *pair.span(kind)).literal(pair.start(kind))
        else:
            other = _OTHER.match(text, at)
            if other and other["other"] in values:
                value = values[other["other"]]
            elif name_weight(name) or _VALUE.match(text, at):
                if word is None or word.end <= at:
                    word = _Word(text, at, _WORD.match(text, at).end())
                value = _unquoted(text, pair, line_start, word)
            else:
                value = None
        values[name] = value  # None: it no longer holds a literal
        if value and value[:2] not in found and is_secret(name, value):
            found.add(value[:2])
            at = max(at, value.end)
    return sorted(found)


def spans_of(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in code points, by start, then kind as in ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(start, 3, end) for start, end in assigned_literals(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


SPANS = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("kind", StringType()), StructField("end", IntegerType())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document its ``secrets``: an array of (start, kind, end), empty where there are none.

    Reads ``doc_id`` and ``text`` only. Null texts count as empty; repeated rows each
    get their own result.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [[{"start": s, "kind": k, "end": e} for s, k, e in spans_of(text or "")]
                     for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, kind)})

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(run, StructType([docs.schema["doc_id"], StructField("secrets", SPANS)]))


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mask."""
    out, end = [], 0
    for start, _, stop in spans_of(text):
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents, all columns and rows, with the secrets in their texts masked."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield with_text(batch, [t and redact(t) for t in batch.column("text").to_pylist()])

    return docs.mapInArrow(run, docs.schema)


def _of(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of those spans, and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(_of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(_listed(_of(*FORMATS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
