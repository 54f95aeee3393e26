"""Personal data in whole texts: fixed formats by rule, written-out ones by a trained tagger.

Rules find what has a fixed format: e-mail addresses, IP addresses, payment
cards that pass the Luhn check, and international phone numbers.  For each
kind, matches are leftmost and don't overlap; those that fail a check are
dropped.

The tagger (``tagger``) adds what people write more freely: national phone
numbers, personal id numbers, and e-mail addresses spelled out to avoid
robots.  It is trained when first needed, on labelled spans that
``labelled_windows`` makes up.  What it finds counts only if it has the shape of
its kind.  All shapes hold three digits in a row or "dot", so windows that touch
neither, nor a spelled-out address, can't add anything and aren't read; the
result is that of reading them all.  Windows overlap by half, so every number
lies whole in one.  A spelled-out address can be longer than a window: the
tagger says that there is one, and its wording in the whole text says where it
starts and ends.  Findings are pooled per text, those found twice count double,
and the best set of spans that don't overlap is kept.

Defined results: a null or empty text has no spans; offsets count code points,
and the end is exclusive; repeated rows have equal spans.
"""

from __future__ import annotations

import bisect
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from areatrends.llm.tagger import WINDOW, Tagger, encode, train

RULE_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("local_phone", "id_number", "written_email")
KINDS = RULE_KINDS + TAGGED_KINDS
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; saying so keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Every shape below holds one of these.
EVIDENCE = re.compile("[0-9]{3,}|dot", re.IGNORECASE)
# What a tagged span must look like to count.
SHAPES = {
    "local_phone": re.compile(r"\(?[0-9]{3}\)?[ .-]{0,2}[0-9]{3}[ .-][0-9]{4}"),
    "id_number": re.compile(r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
    "written_email": re.compile(r"[\w.]+ ?\W?at\W? ?[\w.-]+ ?\W?dot\W? ?\w+", re.IGNORECASE),
}
# A whole spelled-out address.  Names and hosts may have several parts, joined by signs or by "dot".
_PART = r"\w++(?:[.%+-](?!(?:at|dot)\b)\w++)*+"
_SIDE = r"(?: ?[^\w\s] ?| )"
WRITTEN_EMAIL = re.compile(
    # Starting only where a part starts keeps long runs of letters cheap.
    rf"(?<!\w)(?<!\w[.%+-]){_PART}(?:{_SIDE}dot{_SIDE}{_PART}){{0,9}}+"
    rf"{_SIDE}at{_SIDE}{_PART}(?:{_SIDE}dot{_SIDE}{_PART}){{1,9}}+",
    re.IGNORECASE,
)
WINDOWS_AT_ONCE = 2048


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their ``@`` outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything with a fixed format, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def labelled_windows(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows with tags: 0 outside, 2k + 1 at the start of a span of kind k, 2k + 2 inside.

    Words and numbers are random.  Dates, prices, versions, codes and other
    numbers stand in as what must not be tagged.
    """
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def word() -> str:
        letters = rng.choice(("aeiounrstlh", "abcdefghijklmnopqrstuvwxyz", "aeioué çñü"))
        w = "".join(rng.choice(letters) for _ in range(rng.randint(1, 9)))
        return w.capitalize() if rng.random() < 0.2 else w

    def harmless() -> str:
        y = rng.choice("-./ ")
        return rng.choice(
            (
                f"{digits(4)}{y}{digits(2)}{y}{digits(2)}", f"{digits(2)}{y}{digits(2)}{y}{digits(4)}",
                f"{digits(2)}:{digits(2)}", f"${digits(3)}.{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}",
                digits(rng.randint(2, 18)), f"{digits(3)}-{digits(3)}", f"{digits(2)}-{digits(2)}",
                f"{digits(1)}.{digits(2)}.{digits(1)}", f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",
                f"{digits(3)}.{digits(2)}.{digits(1)}.{digits(3)}", f"{word()}{digits(3)}", "dot", "the dot at",
                f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}",
            )
        )

    def private(kind: str) -> str:
        if kind == "local_phone":
            s = rng.choice(" .-")
            area = rng.choice((f"({digits(3)}) ", f"({digits(3)})", f"{digits(3)}{s}"))
            return f"{area}{digits(3)}{rng.choice('-. ') if '(' in area else s}{digits(4)}"
        if kind == "id_number":
            s = rng.choice("--- ")
            return f"{digits(3)}{s}{digits(2)}{s}{digits(4)}"
        at, dot = rng.choice(((" at ", " dot "), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]")))
        name, host = (re.sub(r"\W", "", word()) or "a" for _ in range(2))
        return f"{name}{at}{host}{dot}{rng.choice(('com', 'org', 'net', 'de', 'fr'))}"

    chars, tags = [], []
    for _ in range(n):
        text, marks = "", []
        middle = rng.random()
        while len(text) < 3 * WINDOW:
            piece, k = word(), None
            if rng.random() < 0.15:
                piece = harmless()
            elif rng.random() < 0.12 or (len(text) > WINDOW and not any(marks) and middle < 0.6):
                k = rng.randrange(len(TAGGED_KINDS))
                piece = private(TAGGED_KINDS[k])
            marks += [0] * len(piece) if k is None else [2 * k + 1] + [2 * k + 2] * (len(piece) - 1)
            gap = rng.choice((" ", " ", " ", ", ", ". ", "\n", ": "))
            text, marks = text + piece + gap, marks + [0] * len(gap)
        at = rng.randrange(len(text) - WINDOW)
        chars.append(encode(text[at : at + WINDOW]))
        tags.append(marks[at : at + WINDOW])
    return np.stack(chars), np.array(tags)


@lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    """The tagger for ``TAGGED_KINDS``; the same weights every time."""
    return train(*labelled_windows(6000), n_tags=1 + 2 * len(TAGGED_KINDS))


def _windows(text: str) -> Iterator[int]:
    """Starts of the half-overlapping windows that touch evidence or a spelled-out address."""
    places = [m.span() for m in EVIDENCE.finditer(text)]
    if any(text[start] in "dD" for start, _ in places):
        places = sorted(places + _addresses(text))
    covered = 0
    for start, end in places:
        first = max(covered, (start - WINDOW // 2) // (WINDOW // 2), 0)
        last = (end - 1) // (WINDOW // 2)
        yield from (i * (WINDOW // 2) for i in range(first, last + 1))
        covered = max(covered, last + 1)


def _addresses(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in WRITTEN_EMAIL.finditer(text)]


def _spans(tags: list[int], lead: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """``(kind, start, end, score)`` of the tagged spans of one window.

    The first may have started before the window.
    """
    i = 0
    while i < len(tags):
        start, tag = i, tags[i]
        i += 1
        if tag % 2 or (tag and not start):
            kind = (tag - 1) // 2
            while i < len(tags) and tags[i] == 2 * kind + 2:
                i += 1
            yield kind, start, i, float(lead[start:i].sum())


def best_disjoint(spans: dict[tuple[int, int, str], float]) -> list[tuple[str, int, int]]:
    """The spans of greatest total score that don't overlap."""
    ordered = sorted(spans, key=lambda s: (s[1], s[0], s[2]))
    ends = [s[1] for s in ordered]
    totals, taken = [0.0], []
    for i, (start, _, _) in enumerate(ordered):
        before = bisect.bisect_right(ends, start, hi=i)
        total = totals[before] + spans[ordered[i]]
        taken.append(before if total > totals[-1] else -1)
        totals.append(max(total, totals[-1]))
    i, kept = len(ordered), []
    while i:
        if taken[i - 1] < 0:
            i -= 1
        else:
            start, end, kind = ordered[i - 1]
            kept.append((kind, start, end))
            i = taken[i - 1]
    return kept[::-1]


def _whole_address(addresses: list[tuple[int, int]], start: int, end: int, window: int) -> tuple[int, int] | None:
    """The address of which ``start`` to ``end`` is most of what the window at ``window`` shows."""
    i = bisect.bisect_right(addresses, start, key=lambda a: a[1])
    for first, last in addresses[i:]:
        if first >= end:
            break
        shown = min(last, window + WINDOW) - max(first, window)
        if 2 * (min(last, end) - max(first, start)) > shown:
            return first, last
    return None


def tagged_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int]]]:
    """What the tagger finds in each text, by start."""
    found: list[dict] = [defaultdict(float) for _ in texts]
    places: list[tuple[int, int]] = []
    addresses: dict[int, list[tuple[int, int]]] = {}

    def read() -> None:
        chars = np.stack([encode(texts[i][at : at + WINDOW]) for i, at in places])
        for (i, at), tags, lead in zip(places, *model.decode(chars)):
            for kind, start, end, score in _spans(tags.tolist(), lead) if tags.any() else ():
                name, span = TAGGED_KINDS[kind], (at + start, at + end)
                if name == "written_email":
                    if i not in addresses:
                        addresses[i] = _addresses(texts[i])
                    if whole := _whole_address(addresses[i], *span, at):
                        found[i][*whole, name] += score
                        continue
                # A span cut off by the window's start lies whole in the window before.
                if tags[start] % 2 and SHAPES[name].fullmatch(texts[i], *span):
                    found[i][*span, name] += score
        places.clear()

    for i, text in enumerate(texts):
        for at in _windows(text):
            places.append((i, at))
            if len(places) == WINDOWS_AT_ONCE:
                read()
    if places:
        read()
    return [best_disjoint(f) for f in found]


def personal_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of all personal data in each text, in the order of ``KINDS``, then start."""
    rows = []
    for text, tagged in zip(texts, tagged_spans(texts, model)):
        spans = rule_spans(text)
        known = spans[:]
        spans += [s for s in tagged if all(s[2] <= k[1] or k[2] <= s[1] for k in known)]
        rows.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return rows


def find_personal_data(text: Column) -> Column:
    """Personal data in a text as an array of ``kind``, ``start`` and ``end``."""
    model = trained_tagger()

    def scan(texts: pa.Array) -> pa.Array:
        rows = personal_spans([t.as_py() or "" for t in texts], model)
        return pa.array(
            [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return F.arrow_udf(scan, SPANS)(text)
