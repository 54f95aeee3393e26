"""Token counts of whole texts, exactly as the tokenizer's library gives them.

Texts are encoded in batches of about equal bytes, and only their lengths
leave the encoder.  A long text is split first, at places where no token can
reach across, and its parts are counted on their own:

- ``.model`` files (sentencepiece): before a space that follows another
  character.  No piece of the vocabulary has a space after another character
  (checked when the file is loaded), and the space itself is left out because
  the library puts one in front of every text.
- ``.json`` files (tokenizers): before a single space between two other
  characters, where the pre-tokenizer starts a new word.

Defined results: a null text counts as empty, with no tokens; repeated rows
are counted alike; a text without a safe place is encoded in one go.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 16

# A space between two characters that are not white space in any alphabet;
# the sentencepiece mark for a space counts as white space too.
SAFE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters, cut before a safe space, joined again by ``""``."""
    start = 0
    while len(text) - start > size and (cut := SAFE_SPACE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _counter(kind: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function that gives the token count of each text part in a list."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=data)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece of this vocabulary reaches across a space")
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _counts(texts: pa.Array, kind: str, data: bytes) -> pa.Array:
    count = _counter(kind, data)
    totals = [0] * len(texts)
    batch: list[str] = []
    owners: list[int] = []

    def flush() -> None:
        for owner, n in zip(owners, count(batch)):
            totals[owner] += n
        batch.clear()
        owners.clear()

    waiting = 0
    for i, text in enumerate(texts):
        for k, part in enumerate(safe_parts(text.as_py() or "")):
            # The library puts a space in front of each part by itself.
            batch.append(part[1:] if k and kind == ".model" else part)
            owners.append(i)
            waiting += len(part)
            if waiting >= BATCH_CHARS:
                flush()
                waiting = 0
    flush()
    return pa.array(totals, pa.int64())


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` as a long, without begin, end or other added tokens.

    The file is read once, where the query is planned, and sent to the tasks.
    """
    path = Path(tokenizer_path)
    kind, data = path.suffix, path.read_bytes()
    if kind not in (".model", ".json"):
        raise ValueError(f"unknown kind of tokenizer file: {path.name}")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return _counts(texts, kind, data)

    return count(text)
