"""Secrets in whole texts: a keyword scan first, regular expressions only near hits.

An Aho-Corasick automaton finds all keywords in one pass over the text.  Each
secret's expression is then matched only at a hit, so long texts without
keywords cost one scan.  Tokens that carry a checksum count only if it is
right, which rules out placeholders and look-alikes.

Kinds, in the order that ties are listed in:

- ``assign``: a password, secret, token or API key set to a value of 12 or more
  characters; ``access``: a cloud access key id of 18 or more; ``hex``: 16 or
  more lower-case hexadecimal digits.  For each, matches are leftmost and don't
  overlap; those that are too short are dropped.
- ``code_host`` and ``registry``: personal tokens of a code host and a package
  registry: a prefix and 36 characters, of which the last six are the CRC-32 of
  the others in base 62.
- ``private_key``: the first line of a PEM private key.

Defined results: a null or empty text has no spans; spans of different kinds
may overlap; offsets count code points, and the end is exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "code_host", "registry", "private_key")
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CODE_HOST = re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
REGISTRY = re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_valid_checksum(body: str) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    n = zlib.crc32(body[:-6].encode())
    digits = ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits == body[-6:]


# Keyword (lower case), kind, its expression, and what a match must fulfil.
RULES = [
    *((w, "assign", ASSIGN, lambda m: len(m[2]) >= 12)
      for w in ("password", "passwd", "secret", "token", "apikey", "api_key")),
    ("akia", "access", ACCESS, lambda m: len(m[0]) >= 18),
    *((f"gh{c}_", "code_host", CODE_HOST, lambda m: has_valid_checksum(m[1])) for c in "pousr"),
    ("npm_", "registry", REGISTRY, lambda m: has_valid_checksum(m[1])),
    ("-----begin ", "private_key", PRIVATE_KEY, lambda m: True),
]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rule in RULES:
        automaton.add_word(rule[0], rule)
    automaton.make_automaton()
    return automaton


def _lowered(text: str) -> str:
    lower = text.lower()
    # A few letters have a longer lower-case form, which would shift offsets.
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    hits = [(end - len(rule[0]) + 1, rule) for end, rule in _automaton().iter(_lowered(text))]
    for start, (_, kind, expression, holds) in sorted(hits, key=lambda h: h[0]):
        if start >= free[kind] and (m := expression.match(text, start)):
            free[kind] = m.end()
            if holds(m):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """Secrets in a text as an array of ``kind``, ``start`` and ``end``."""

    def scan(texts: pa.Array) -> pa.Array:
        rows = (secret_spans(t.as_py()) for t in texts)
        return pa.array(
            [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return F.arrow_udf(scan, SPANS)(text)
