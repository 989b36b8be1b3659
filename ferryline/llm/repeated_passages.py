"""Removal of passages that already stand in an earlier document.

Every run of 13 words is looked up across the corpus. Recurring passages are confirmed by
counting, compiled into Aho-Corasick automata, one for each small run of documents, and the
documents are streamed through their automaton to locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.words import window_hashes, words_of

WINDOW_WORDS = 13
_FIRST, _LAST = -(2**63), 2**63 - 1


def _windows(table: pa.Table, length: int):
    """For each slice of a block's texts: its words, the hash of each run of `length` words
    within one row, the run's first word and its row."""
    for words in words_of(table["text"].combine_chunks()):
        runs = window_hashes(words.hashes, length)
        row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:len(runs)]
        at = np.flatnonzero(np.arange(length, length + len(runs)) <= words.bounds[1:][row])
        yield words, runs[at], at, row[at]


def _shard_starts(shards: int) -> np.ndarray:
    return np.array([k * (2**64 // shards) for k in range(shards)], dtype=np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as gaps, each in as few bytes as the widest gap needs."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(gaps.max()).bit_length() + 7) // 8)
    return gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    gaps = np.zeros((count, 8), dtype=np.uint8)
    gaps[:, :len(data) // count] = np.frombuffer(data, dtype=np.uint8).reshape(count, -1)
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)


def _distinct_windows(length: int, shards: int):
    def distinct(table: pa.Table) -> pa.Table:
        found = [runs for _, runs, _, _ in _windows(table, length)]
        values = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)
        starts = _shard_starts(shards)
        cuts = [*np.searchsorted(values, starts), len(values)]
        full = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
        return pa.table({
            "shard": pa.array(full, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(full), pa.int32()),
            "n": pa.array([cuts[k + 1] - cuts[k] for k in full], pa.int32()),
            "gaps": pa.array([_packed(values[cuts[k]:cuts[k + 1]] - starts[k]) for k in full], pa.binary())})

    return distinct


def _seen_before(table: pa.Table) -> pa.Table:
    """Which of each block's windows also start in a block before it."""
    table = table.sort_by("block")
    counts = table["n"].to_numpy()
    values = np.concatenate([_unpacked(g.as_py(), n) for g, n in zip(table["gaps"], counts)])
    order = np.argsort(values, kind="stable")
    seen = np.empty(len(values), dtype=bool)
    seen[order] = np.diff(values[order], prepend=~values[order[:1]]) == 0
    flags = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum(counts)[:-1])]
    return pa.table({"block": table["block"], "shard": table["shard"], "n": table["n"],
                     "seen": pa.array(flags, pa.binary())})


def _phrases(at: np.ndarray, row: np.ndarray, length: int) -> np.ndarray:
    """Of runs of consecutive removable windows, every `length`-th and the last: enough to cover
    all their words. Returns positions in `at`."""
    first = np.ones(len(at), dtype=bool)
    first[1:] = (np.diff(at) != 1) | (np.diff(row) != 0)
    offset = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return np.flatnonzero((offset % length == 0) | np.append(first[1:], True))


def _without_passages(length: int):
    def kept(table: pa.Table, flags: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place = table["place"].to_numpy()
        slices = list(_windows(table, length))
        every = np.concatenate([runs for _, runs, _, _ in slices] or [np.empty(0, dtype=np.uint64)])
        owner = np.concatenate([place[w.first + row] for w, _, _, row in slices] or [place])
        _, first, which = np.unique(every, return_index=True, return_inverse=True)
        holder = owner[first]
        bits = [np.unpackbits(np.frombuffer(f.as_py(), dtype=np.uint8), count=n.as_py()).astype(bool)
                for f, n in zip(flags.sort_by("shard")["seen"], flags.sort_by("shard")["n"])]
        holder[np.concatenate(bits) if bits else []] = _FIRST
        n_words, n_removed, texts, done = [], [], [], 0
        for words, runs, at, row in slices:
            holders = holder[which[done:done + len(runs)]]
            done += len(runs)
            repeated = np.flatnonzero(holders < place[words.first + row])
            phrases = repeated[_phrases(at[repeated], row[repeated], length)]
            lines, spans = [], []
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                text = words.data[words.starts[a]:words.ends[b - 1]].tobytes() if b > a else b""
                lines.append(b" %s " % b" ".join(text.split()))
                spans.append(np.cumsum(words.ends[a:b] - words.starts[a:b] + 1))
            automaton = ahocorasick.Automaton()
            for k in phrases:
                r, w = row[k], at[k] - words.bounds[row[k]]
                start = spans[r][w - 1] if w else 0
                automaton.add_word(lines[r][start:spans[r][w + length - 1] + 1].decode("latin-1"), int(holders[k]))
            if len(phrases):
                automaton.make_automaton()
            for r, (line, ends) in enumerate(zip(lines, spans)):
                own = place[words.first + r]
                hits = [e for e, held in automaton.iter(line.decode("latin-1")) if held < own] if len(phrases) else []
                marks = np.zeros(len(ends) + 1, dtype=np.int64)
                last = np.searchsorted(ends, hits)
                np.add.at(marks, last - length + 1, 1)
                np.add.at(marks, last + 1, -1)
                gone = np.cumsum(marks[:-1]) > 0
                n_words.append(len(ends))
                n_removed.append(int(gone.sum()))
                texts.append(b" ".join(w for w, g in zip(line.split(), gone) if not g) if n_removed[-1] else line[1:-1])
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(texts, pa.binary())})

    return kept


def without_repeated_passages(documents: DataFrame, length: int = WINDOW_WORDS, block_bytes: int = 8 << 20) -> DataFrame:
    """Each document without the words of passages that an earlier document has too.

    Returns doc_id, n_words, n_removed and kept_text (the words that stay, joined by one
    space). A word goes if a run of `length` words covers it that also starts in a document
    with a smaller doc_id; runs are judged on the input. Null and empty texts have no words.
    Rows with equal doc_ids don't count as earlier than one another; a null doc_id counts as
    later than all others. Other columns are ignored.

    The corpus is cut into blocks of about `block_bytes` along doc_id. A block sends its
    distinct runs, as sorted numbers, to shards, which tell it what earlier blocks have. Raise
    `block_bytes` with the corpus: blocks times blocks is the number of messages.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("place"),
                            F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    parts = [k / blocks for k in range(1, blocks)]
    bounds = np.array(docs.agg(F.percentile_approx("place", parts, 20 * blocks + 10_000)).first()[0] if parts else [],
                      dtype=np.int64)

    @F.pandas_udf("int")
    def block_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), side="left").astype(np.int32))

    docs = docs.withColumn("block", block_of("place"))
    seen = (docs.groupBy("block")
            .applyInArrow(_distinct_windows(length, blocks), "shard int, block int, n int, gaps binary")
            .groupBy("shard").applyInArrow(_seen_before, "block int, shard int, n int, seen binary"))
    return (docs.groupBy("block").cogroup(seen.groupBy("block"))
            .applyInArrow(_without_passages(length), "doc_id long, n_words long, n_removed long, kept binary")
            .select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text")))
