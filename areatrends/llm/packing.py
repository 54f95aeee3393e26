"""Packing tokenized documents into training sequences of several lengths.

Documents are routed to tiers of context sizes, powers of two up to the
longest sequence.  What exceeds the longest tier is cut off in full sequences;
the rest goes to the smallest tier that holds it.  Tiers are packed from the
longest down: a window starts with the longest piece left, and its gap is
filled with the longest shorter pieces that fit, and in the end with a part of
a piece that doesn't.  So every window is full, except the last of a partition.
Sequences of one tier are grouped into training steps of equal token numbers.

Each partition packs its own documents, in blocks, so nothing is shuffled, and
memory depends on the block and not on the table.  A task that runs again
replaces all the sequences that it made before.

Defined results: a null text counts as empty; an empty text still has its end
token; repeated rows are packed as documents of their own; a partition without
rows makes no sequences.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as the expression above knows it, in runs too long for its backtracking.
LONG_SPACE = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{4096,}")

SMALLEST_TIER = 64
BLOCK_TOKENS = 1 << 21
STEP_TOKENS = 1 << 15

PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long,
            sequence_id long, offset long, tier long, step_id long"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that such vocabularies write for each byte, reversed."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(data: bytes) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE tokenizer file whose ids follow the order of merges."""
    content = json.loads(data)
    if content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {
        bytes(alphabet[c] for c in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, special strings included.

    The last character of a long run of white space belongs to what follows, if
    that is a word or the like.  The rest of the run is one piece, as it would be
    inside the text.
    """
    parts, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoder.special_tokens_set), end):
            end -= 1
        parts.append(encoder.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        parts.append(np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    parts.append(encoder.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(parts)


class Pieces:
    """Pieces of documents by length, with constant-time search for a fitting one."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.lengths = 0  # bit n is set if there is a piece of length n

    def add(self, length: int, doc: int, start: int) -> None:
        self.by_length[length].append((doc, start))
        self.lengths |= 1 << length

    def take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return doc, start, length

    def longest(self, limit: int) -> int:
        """Length of the longest piece of at most ``limit``, or 0."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self.lengths & -self.lengths).bit_length() - 1


def tier_of(length: int) -> int:
    return max(SMALLEST_TIER, 1 << (length - 1).bit_length())


def fill_windows(pieces: Pieces, longest: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of ``(doc, start, length)``, full up to a tier, except perhaps the last."""
    while first := pieces.longest(longest):
        window = [pieces.take(first)]
        gap = tier_of(first) - first
        while gap and pieces.lengths:
            if fit := pieces.longest(gap):
                window.append(pieces.take(fit))
            else:
                doc, start, length = pieces.take(pieces.shortest())
                window.append((doc, start, gap))
                pieces.add(length - gap, doc, start + gap)
                fit = gap
            gap -= fit
        yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """One row per piece of a document; a sequence is its pieces by ``offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers,
    ``start`` its place in the document, whose tokens end with ``end_id``.
    ``tier`` is the sequence's padded length.
    """
    if length < SMALLEST_TIER or length & (length - 1):
        raise ValueError(f"length must be a power of two from {SMALLEST_TIER} up")
    data = Path(tokenizer_path).read_bytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(data)
        next_sequence = next_step = TaskContext.get().partitionId() << 33
        steps: dict[int, list[int]] = {}  # tier: step id, tokens left
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        pieces, waiting = Pieces(), 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal next_sequence, next_step, pieces, ids, doc_ids, waiting
            rows = []
            rest: list[tuple[int, int, int]] = []
            for window in fill_windows(pieces, length):
                used = sum(p[2] for p in window)
                if used < tier_of(used) and not last:
                    rest = window  # it goes on with the next block
                    break
                tier = used if used == tier_of(used) else length
                if steps.get(tier, (0, 0))[1] < tier:
                    steps[tier] = [next_step, max(STEP_TOKENS, tier)]
                    next_step += 1
                steps[tier][1] -= tier
                offset = 0
                for doc, start, n in window:
                    part = ids[doc][start : start + n].tobytes()
                    at = (next_sequence, offset, tier, steps[tier][0])
                    rows.append((doc_ids[doc], start, n, part, len(ids[doc]), *at))
                    offset += n
                next_sequence += 1
            pieces, old_ids, old_docs = Pieces(), ids, doc_ids
            ids, doc_ids, waiting = [], [], 0
            for doc, start, n in rest:
                pieces.add(n, len(ids), start)
                ids.append(old_ids[doc])
                doc_ids.append(old_docs[doc])
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
            names = [c.split()[0] for c in PIECES.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, content in zip(batch.column(0), batch.column(1)):
                own = np.append(encode(encoder, content.as_py() or ""), end_id).astype("<u4")
                doc_ids.append(doc_id.as_py())
                ids.append(own)
                for start in range(0, len(own), length):
                    pieces.add(min(length, len(own) - start), len(ids) - 1, start)
                waiting += len(own)
                if waiting >= BLOCK_TOKENS:
                    yield packed(last=False)
        yield packed(last=True)

    return docs.select(docs["doc_id"].cast("long"), docs[text]).mapInArrow(pack, PIECES)
