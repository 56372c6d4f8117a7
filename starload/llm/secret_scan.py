"""Secret scan: fixed patterns, and literals that an assignment gives to a sensitive name.

The patterns find keys and tokens by their form.  Beyond them, source and
configuration text is read as name-literal pairs (``name = "literal"``,
``"name": literal``, ``name: literal``, ``name: type = "literal"``,
``var name type = "literal"``, ``name="name" value="literal"``), where joined
literals (``"a" + "b"``) count as one.  A name assigned to another name
passes its literal on, and each literal is scored by the most sensitive name
it reaches, so ``k = "..."`` counts if ``client_secret = k`` follows.  A
pattern may stop within a literal; the whole literal is then a span as well.

Positions count code points, ends are exclusive.  Defined results: a NULL or
empty text has no span; repeated rows are scanned alike; other columns pass
through unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import unused_name

ASSIGN, ACCESS, HEX, NAMED = "assign", "access", "hex", "named"
KINDS = (ASSIGN, ACCESS, HEX, NAMED)
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,secret:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_QUOTED = r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'"""
_PAIR = re.compile(r"""(?<![\w$.\-])([A-Za-z_$][\w$.\-]*+)["']?(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.|\[\]]{0,60}+(?=[ \t]++=(?!=)))?"""
                   rf"""[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+{_QUOTED}|([^\s"',;(){{}}\[\]<>|]+))""")
#: What may stand before a type name in a declaration, and how a literal may go on after its closing quote.
_DECLARED = re.compile(r"\b(?:var|const|let|val)[ \t]+([A-Za-z_]\w*)[ \t]+\Z")
_JOINED = re.compile(rf"""\s{{0,80}}+\+\s{{0,80}}+{_QUOTED})""")
_ENTRY = re.compile(rf"""\b(?:name|key)=["']([\w.\-]+)["'][ \t]+value={_QUOTED})""")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How strongly a part of a name suggests a secret.
NAME_SCORES = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
               "token": 0.8, "apikey": 0.9, "auth": 0.6, "private": 0.6, "access": 0.4, "api": 0.4, "key": 0.4, "signing": 0.4}
_PLACEHOLDER = re.compile(r"(?i)^https?://|change.?me|example|placeholder|xxxx|your[_-]|^(?:true|false|null|none)$")
#: Whole literals that stand for a value: ``$NAME`` with its fields, ``${...}`` with little else, ``%NAME%``, ``%(name)s`` and ``<...>``.
#: Names have digits only at the end of a part, so that ``$3cure`` and ``$ecur3pass`` are none.
_REFERENCE = re.compile(r"\$_*[A-Za-z]+[0-9]*(?:(?:_|\.|->|:)[A-Za-z]*[0-9]*)*-?|(?:\$\{[^}]*\}+[\w.:/@-]{0,7})+"
                        r"|%[A-Za-z_][\w.:-]*%|%\(\w+\)[a-z]|<.*>")
#: A segment of a path that reads as words, such as ``.ssh``, ``x86_64`` or ``AccessToken``; random characters rarely do.
_WORDS = r"(?:[A-Z]+|[A-Z]{0,4}[a-z]+(?:[A-Z]{1,4}[a-z]{2,})*)[0-9]{0,4}|[0-9]{1,4}"
_SEGMENT = re.compile(rf"[.$:@]?(?:{_WORDS})(?:[._-]+(?:{_WORDS}))*")
LEAST_SCORE, LEAST_LENGTH = 0.6, 8


def name_score(name: str) -> float:
    """From 0 to 1, how likely a variable or field of this name holds a secret."""
    return min(1.0, sum(NAME_SCORES.get(part.lower(), 0.0) for part in set(_NAME_PARTS.findall(name))))


def is_path(literal: str) -> bool:
    """Whether a literal is a path from ``/`` or ``./``: one plain word, or several segments, mostly readable ones."""
    if not literal.startswith(("/", "./")):
        return False
    segments = [s for s in literal.removeprefix(".").split("/") if s]
    readable = [s for s in segments if _SEGMENT.fullmatch(s)]
    if len(segments) < 2:
        return all(s.replace(".", "").isalpha() and s.islower() for s in segments)
    return len(readable) > 1 and 2 * sum(map(len, readable)) >= sum(map(len, segments))


def literal_score(literal: str) -> float:
    """From 0 to 1, how much a literal looks like a secret: long enough, mixed, no placeholder or path."""
    if len(literal) < LEAST_LENGTH or " " in literal or _PLACEHOLDER.search(literal) or _REFERENCE.fullmatch(literal) or is_path(literal):
        return 0.0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 3) if kinds > 1 else 0.0


def _whole_literal(text: str, match: re.Match) -> tuple[int, int, str]:
    """Start, end and value of the literal that ``match`` found, with those joined to it."""
    (start, end), value = match.span(match.lastindex), match[match.lastindex]
    if match.lastindex < 4:
        while more := _JOINED.match(text, end + 1):
            end, value = more.end(more.lastindex), value + more[more.lastindex]
    return start, end, value


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """The literals of ``text`` as (start, end, value, score of the most sensitive name that receives them)."""
    holds: dict[str, set[tuple[int, int, str]]] = {}
    scores: dict[tuple[int, int, str], float] = {}
    for match in _PAIR.finditer(text):
        declared = _DECLARED.search(text, max(0, match.start() - 80), match.start())
        known = holds.get(match[4], set()) if match.lastindex == 4 else set()
        held = known or {_whole_literal(text, match)}
        for name in {match[1], declared[1] if declared else match[1]}:
            holds[name] = held
            for literal in held:
                scores[literal] = max(scores.get(literal, 0.0), name_score(name))
    for match in _ENTRY.finditer(text) if "value=" in text else ():
        literal = _whole_literal(text, match)
        scores[literal] = max(scores.get(literal, 0.0), name_score(match[1]))
    return [(*literal, score) for literal, score in scores.items()]


def _covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether the sorted ``spans`` together hold every position from ``start`` to ``end``."""
    for first, last in spans:
        if first > start or start >= end:
            break
        start = max(start, last)
    return start >= end


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """All spans of a text as (kind, start, end, start of the secret itself), by start and then by kind."""
    if not text:
        return []
    spans = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(ASSIGN, *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(ACCESS, *m.span(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(HEX, *m.span(), m.start()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        fixed = sorted((s, e) for _, s, e, _ in spans)
        begun = {secret for kind, _, _, secret in spans if kind == ASSIGN}
        for start, end, literal, score in assigned_literals(text):
            found = start in begun and " " not in literal or score >= LEAST_SCORE and score * literal_score(literal) >= LEAST_SCORE
            if found and not _covered(start, end, fixed):
                spans.append((NAMED, start, end, start))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """``find_secrets`` for a text column, as an array of structs."""
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end", "secret"), s, strict=True)) for s in find_secrets(text)])
    return F.pandas_udf(scan, SPAN_TYPE)(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret replaced by ``mark`` (names before it stay) and the length column, if any, brought up to date.

    Columns and rows are otherwise unchanged; overlapping spans are replaced together.
    """
    def cleaned(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, done = [], 0
            for _, _, end, secret in sorted(find_secrets(text), key=lambda s: s[3]):
                if secret >= done:
                    parts += [text[done:secret], mark]
                done = max(done, end)
            return "".join(parts) + text[done:] if parts else text
        return texts.map(clean)

    clean_text = unused_name(docs, "clean")
    kept = docs.withColumn(clean_text, F.pandas_udf(cleaned, "string")(F.col(text_col)))
    columns = []
    for name, kind in docs.dtypes:
        if name == text_col:
            columns.append(F.col(clean_text).alias(name))
        elif name == length_col:
            changed = ~F.col(clean_text).eqNullSafe(F.col(text_col))
            columns.append(F.when(changed, F.length(clean_text).cast(kind)).otherwise(F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    return kept.select(*columns)
