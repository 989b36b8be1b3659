"""Packing of tokenized documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open sequences, puts a
document where it fits best, and emits the fullest when it fits nowhere. What the tasks
leave open is merged at the end.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.sources.workspace import saved

#: Sequences that one task holds open, tasks whose open sequences are merged together, and words
#: whose tokens a task remembers at a time.
OPEN, MERGED_TASKS, REMEMBERED = 64, 32, 1_000_000

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("task", pa.int64())])
_PIECE_SQL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
              "offset long, task long")


#: Where the vocabulary's own rule cuts a text: shortened verbs, runs of letters, single digits, and
#: runs of other marks.
_PIECES = regex.compile(r"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

#: Characters outside the blocks that no version of Unicode has changed for long, and the one letter
#: that turns into two in lower case. What they are may differ from one library to another.
_UNSETTLED = re.compile("[^\\0-\u012F\u0131-\u052F\u1E00-\u1EFF\u2010-\u205E\u3041-\u3094\u4E00-\u9FA5\uAC00-\uD7A3]")


class TokenIds:
    """Token ids of UTF-8 texts, as little-endian 32-bit numbers.

    Meant for vocabularies that compose and lower-case letters, drop white space and mark the last
    token of each piece. Each distinct word is cut into pieces once, and each distinct piece encoded
    once. Words that composing would change, and texts with one of the vocabulary's special strings,
    are left whole to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Lowercase
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.whole, self.single = Tokenizer.from_file(path), Tokenizer.from_file(path)
        special = [re.escape(token.content.encode()) for token in self.whole.get_added_tokens_decoder().values()]
        # Python takes the control characters 28 to 31 for white space, the vocabulary doesn't.
        self.is_odd = re.compile(b"|".join([b"[\x1c-\x1f]", *special])).search
        self.single.encode_special_tokens = True
        self.single.normalizer = Lowercase()
        self.single.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_last[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode_whole(self, text: str, special: bool) -> bytes:
        self.whole.encode_special_tokens = not special
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> None:
        for k in range(0, len(pieces), 20_000):
            part = pieces[k:k + 20_000]
            ids = np.array(self.single.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, words
        text = " ".join(new)
        changed: set[str] = set()
        if _UNSETTLED.search(text) or not unicodedata.is_normalized("NFC", text):
            changed = {w for w in new if _UNSETTLED.search(w) or not unicodedata.is_normalized("NFC", w)}
        cut = {w: _PIECES.findall(w) for w in new if not w.isalpha() and w not in changed}
        self.encode_pieces(list((new - cut.keys() - changed).union(*cut.values()).difference(self.known)))
        self.known.update((w, b"".join(map(self.known.__getitem__, pieces))) for w, pieces in cut.items())
        self.known.update((w, self.encode_whole(w, special=False)) for w in changed)

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        for k in range(0, len(texts), 256):
            part = texts[k:k + 256]
            split = [None if self.is_odd(t) else t.lower().decode("utf-8", "replace").split() for t in part]
            self.learn(set().union(*filter(None, split)))
            for text, words in zip(part, split):
                if words is None:
                    yield self.encode_whole(text.decode("utf-8", "replace"), special=True)
                else:
                    yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of a vocabulary file; a Python worker keeps it, and the words it knows, for its next task."""
    return TokenIds(path)


class Sequences:
    """Open sequences of at most `size` tokens, and the pieces of those that are closed."""

    def __init__(self, size: int, space: int | None, first_id: int):
        self.size, self.space, self.next_id = size, space, first_id
        self.open: list[tuple[int, list[dict]]] = []
        self.closed: list[dict] = []

    def close(self, pieces: list[dict], task: int | None = None) -> None:
        offset = 0
        for piece in pieces:
            self.closed.append(piece | {"sequence_id": self.next_id, "offset": offset, "task": task})
            offset += piece["length"]
        self.next_id += 1

    def add(self, piece: dict) -> None:
        length = piece["length"]
        fits = [k for k, (used, _) in enumerate(self.open) if used + length <= self.size]
        if fits:
            used, pieces = self.open.pop(max(fits, key=lambda k: self.open[k][0]))
        else:
            used, pieces = 0, []
            if len(self.open) == self.space:
                self.close(self.open.pop(max(range(self.space), key=lambda k: self.open[k][0]))[1])
        pieces.append(piece)
        if used + length == self.size:
            self.close(pieces)
        else:
            self.open.append((used + length, pieces))

    def end(self, task: int | None = None) -> None:
        for _, pieces in self.open:
            self.close(pieces, task)
        self.open = []

    def taken(self) -> pa.RecordBatch:
        closed, self.closed = self.closed, []
        return pa.RecordBatch.from_pylist(closed, schema=_PIECE)


def _pack(tokenizer: str, end_id: int, size: int):
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids = TaskContext.get().partitionId(), token_ids(tokenizer)
        sequences = Sequences(size, OPEN, task << 32)
        for whole in batches:
            for k in range(0, len(whole), 1000):
                batch = whole.slice(k, 1000)
                texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
                for doc_id, found in zip(batch.column(0).to_pylist(), ids.of(texts)):
                    found += end
                    total = len(found) // 4
                    for start in range(0, total, size):
                        piece = found[4 * start:4 * (start + size)]
                        sequences.add({"doc_id": doc_id, "start": start, "length": len(piece) // 4, "ids": piece,
                                       "doc_tokens": total})
                yield sequences.taken()
        sequences.end(task)
        yield sequences.taken()

    return pack


def _merge(size: int):
    def merge(table: pa.Table) -> pa.Table:
        """Best fit, longest piece first, into as many sequences as it takes."""
        group = table["task"][0].as_py() // MERGED_TASKS
        sequences = Sequences(size, None, (1 << 62) + (group << 32))
        for piece in sorted(table.to_pylist(), key=lambda p: (-p["length"], p["sequence_id"], p["offset"])):
            sequences.add(piece)
        sequences.end()
        return pa.Table.from_batches([sequences.taken()])

    return merge


def packed_sequences(documents: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of at most `size` tokens.

    Returns doc_id, start (the document's tokens before the piece), length, ids (little-endian
    32-bit token ids), doc_tokens, sequence_id and offset (the sequence's tokens before it).
    `tokenizer` is the path of a vocabulary file, on every executor, of the kind that TokenIds
    describes. Each document ends with `end_id`; a null or empty text is that id alone. A document is
    cut only where it is longer than a sequence. Repeated rows are packed as often as they come;
    a null doc_id stays null. Other columns are ignored.
    """
    pieces = saved(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .mapInArrow(_pack(tokenizer, end_id, size), _PIECE_SQL), "packed-pieces")
    merged = (pieces.where("task IS NOT NULL")
              .groupBy(F.floor(F.col("task") / MERGED_TASKS).alias("tasks")).applyInArrow(_merge(size), _PIECE_SQL))
    return pieces.where("task IS NULL").union(merged).drop("task")
