"""Secrets in texts: known forms by pattern, and random strings by token efficiency.

A vocabulary learned from prose has long tokens for words and short ones for random characters.
A string with few characters per token is therefore random, unless it is a known kind of digest
or identifier.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order that breaks ties.
KINDS = ("assign", "access", "hex", "random")

# A password, token or key that is set to a value; access key ids; long runs of hex digits.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_CHARS = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")


def _strings(marks: str) -> re.Pattern:
    """Strings of 16 characters or more that are put to the test of tokens: letters, digits and
    these marks, with a letter, and with a digit or a capital after a small letter."""
    return re.compile(rf"(?<![A-Za-z0-9{marks}])(?=[A-Za-z{marks}]*[0-9]|[A-Za-z{marks}]*?[a-z][A-Z])"
                      rf"(?=[0-9{marks}]*[A-Za-z])[A-Za-z0-9{marks}]{{16,}}")


#: Whole strings, and their parts between slashes and equals signs, as in paths and queries of URLs.
_WHOLE, _PART = _strings("+/_=-"), _strings("+_-")
# Digests of 128 to 512 bits in hex digits, and UUIDs: they name things and open nothing.
_KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})=*")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str):
    """The tiktoken encoding of a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def secret_spans(text: str, encoding, efficiency: float) -> list[tuple[int, int, str]]:
    """All findings in a text as (start, end, kind), by start and then kind."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= _ASSIGN_CHARS]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    spans.sort()
    starts, reached = [a for a, _, _ in spans], [0, *accumulate((b for _, b, _ in spans), max)]

    def is_random(m: re.Match) -> bool:
        return (not _KNOWN.fullmatch(m[0]) and reached[bisect_left(starts, m.end())] <= m.start()
                and len(m[0]) < efficiency * len(encoding.encode_ordinary(m[0])))

    for whole in _WHOLE.finditer(text):
        if is_random(whole):
            spans.append((*whole.span(), "random"))
        elif "/" in whole[0] or "=" in whole[0]:
            spans += [(*part.span(), "random") for part in _PART.finditer(text, *whole.span()) if is_random(part)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(documents: DataFrame, ranks: str, efficiency: float = 2.2) -> DataFrame:
    """`documents` with secrets, an array of (kind, start, end).

    Positions count characters, and end is exclusive. `ranks` is the path of a tiktoken vocabulary
    on every executor. A string is random if it has fewer than `efficiency` characters per token;
    such findings never overlap those of the patterns. A null or empty text has no secrets. A
    column named secrets is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t.as_py() or "", encoding, efficiency)]
                            for t in texts], type=kind)

    return documents.withColumn("secrets", find(F.col("text").cast("string")))
