"""Cost-balanced packing of tokenised documents into training sequences.

The cost of a piece of text in a sequence has a linear part (the model's
weights) and a quadratic one (attention within the piece).  Documents are taken
by descending length, and each goes to the sequence that costs least so far and
has room left.  A document longer than a sequence first fills whole ones.  One
that fits nowhere is cut.

Each task packs the documents that it reads, some megabytes of text at a time,
so nothing is shuffled.  The sequences of one such group have room for exactly
its tokens: all are full, and what is left after the last full one goes into
short sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Text packed in one go, and half the number of words whose ids a worker remembers.
GROUP_BYTES = 4 << 20
MOST_WORDS = 150_000
#: Sequences tried for room before a document is cut.
TRIES = 16

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Spelling(dict):
    """How a vocabulary writes each letter within a word; a space stands for what is no letter."""

    def __init__(self, tokenizer):
        self.words = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))

    def __missing__(self, code: int) -> str:
        words = self.words("a" + chr(code)) if chr(code).isalpha() else []
        self[code] = words[0][0][1:] if len(words) == 1 else " "
        return self[code]


class Known(dict):
    """Ids of words; new words are learnt when they are looked up."""

    def __init__(self, learn: Callable[[bytes], bytes]):
        self.learn = learn

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self.learn(word)
        return ids


class TokenIds:
    """Token ids of texts as packed little-endian unsigned 32-bit integers.

    A vocabulary that drops white space gives each word the same ids wherever
    it stands.  Then words are looked up, and only new ones are tokenised.
    When many are known, those not met for long are forgotten.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spelling = self.tokenizer.model, None
        self.forget()
        a, b, both, spaced, small = self._encode(["Ab", "cd", "Ab  cd", " Ab\tcd\n", "ab"])
        self.by_word = both == spaced == a + b
        self.any_case = a == small
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Marks that stand apart from the word before them, and belong to no special token.
        self.stops = "".join(c for c in string.punctuation if c not in "".join(special)).encode()
        probe = ["ab", self.stops.decode(), "ab" + self.stops.decode(), "straßeжизнь日本"]
        stem, stop, stopped, word = self._encode(probe)
        if self.by_word and self.tokenizer.normalizer and not any(map(str.isalpha, special)):
            self.spelling = Spelling(self.tokenizer)
            if self._letters(probe[-1]) != word:
                self.spelling = None
        self.stops_apart = self.spelling is not None and stopped == stem + stop

    def _letters(self, text: str) -> bytes | None:
        """Ids of a single word of letters, which needs no search for words; null for other texts."""
        if self.spelling is None or not is_normalized("NFC", text) or " " in (word := text.translate(self.spelling)):
            return None
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._letters(t) or np.array(
            self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, "<u4").tobytes() for t in texts]

    def _learn(self, word: bytes) -> bytes:
        """Ids of a new word; marks after its last letter are looked up by themselves."""
        if word in self.older:
            return self.older[word]
        stem = word.rstrip(self.stops) if self.stops_apart else word
        if 0 < len(stem) < len(word) and self.spelling[ord(stem.decode()[-1])] != " ":
            return self.known[stem] + self.known[word[len(stem):]]
        return self._encode([word.decode()])[0]

    def forget(self) -> None:
        """Leave the memory of known words to others."""
        self.known, self.older = Known(self._learn), {}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode([t.decode() for t in texts])
        if self.any_case:
            texts = [t.lower() for t in texts]
        if len(self.known) > MOST_WORDS:
            self.older, self.known = self.known, Known(self._learn)
        return [b"".join(map(self.known.__getitem__, t.split())) for t in texts]


@lru_cache(maxsize=1)
def _worker_ids(path: str, changed: int) -> TokenIds:
    """The vocabulary, kept from one task to the next."""
    return TokenIds(path)


def assign(lengths: list[int], room: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold all tokens.

    Sequences have ``room`` tokens, but for the last ones, whose lengths are
    smaller powers of two.  All are full.  ``width`` is that of the model: a
    piece of n tokens costs n + n * n / (6 * width).
    """
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // room
        for i in range(whole):
            pieces.append((doc, i * room, room, sequence, 0))
            sequence += 1
        if length % room:
            rest.append((length % room, doc, whole * room))
    total = sum(r[0] for r in rest)
    sizes = [room] * (total // room) + [
        1 << b for b in range(room.bit_length(), -1, -1) if total % room >> b & 1]
    open_ = [(0.0, sequence + i, size) for i, size in enumerate(sizes)]
    used = [0] * len(sizes)
    heapq.heapify(open_)
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            passed = []
            while open_ and len(passed) < TRIES and (not passed or passed[-1][2] < length):
                passed.append(heapq.heappop(open_))
            chosen = passed.pop() if passed[-1][2] >= length else passed.pop(0)
            for other in passed:
                heapq.heappush(open_, other)
            cost, where, free = chosen
            taken = min(length, free)
            pieces.append((doc, start, taken, where, used[where - sequence]))
            used[where - sequence] += taken
            length, start = length - taken, start + taken
            if free > taken:
                heapq.heappush(open_, (cost + taken + taken * taken / (6 * width), where, free - taken))
    return pieces


def _pack(path: str, room: int, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _worker_ids(path, os.stat(path).st_mtime_ns), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32

        def packed(docs, ids):
            nonlocal next_id
            pieces = assign([len(x) // 4 for x in ids], room, width)
            for a in range(0, len(pieces), 4096):
                part = pieces[a: a + 4096]
                doc, start, length, sequence, offset = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array([docs[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([ids[d][4 * s: 4 * (s + n)] for d, s, n in zip(doc, start, length)],
                             pa.binary()),
                    pa.array([len(ids[d]) // 4 for d in doc], pa.int64()),
                    pa.array([next_id + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64())],
                    names=[f.split()[0] for f in PIECES.split(", ")])
            next_id += 1 + max(p[3] for p in pieces)

        docs, ids, size = [], [], 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for a in range(0, len(batch), 256):
                part = [t.as_py() or b"" for t in texts[a: a + 256]]
                docs += batch["doc_id"][a: a + 256].to_pylist()
                ids += [x + end for x in tokens(part)]
                size += sum(map(len, part))
                if size >= GROUP_BYTES:
                    yield from packed(docs, ids)
                    docs, ids, size = [], [], 0
        if docs:
            yield from packed(docs, ids)
        tokens.forget()
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 1,
                   width: int = 1024) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``room`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty.  ``tokenizer`` is a file of the ``tokenizers`` library that
    every machine has under this path; ``end_id`` follows each document.
    ``room`` must be a power of two.  Repeated rows are packed each for itself,
    and a null ``doc_id`` stays null.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (packed little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    if room < 1 or room & (room - 1):
        raise ValueError("room must be a power of two")
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(tokenizer, room, end_id, width), PIECES)
