"""Documents that hold benchmark items, exact or edited.

Pairs of neighbouring words of each item are seeds. Where a document has several in the right
places, the passage around them is aligned with the item by the Smith-Waterman method, which
scores edited copies too.

Each edit costs at least as many points as it breaks pairs. The points that a copy may lose
therefore say how many pairs are intact at least, and an item can do without its most common
pairs as seeds without a copy being missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.words import LETTERS_AND_DIGITS, window_hashes, words_of

#: Words in a seed, and in the shortest item whose edited copies count. Shorter ones must be exact.
SEED_WORDS, EDITED_WORDS = 2, 4
#: Seeds that a passage must share with an item, if the item is long enough to promise as many.
SHARED_SEEDS = 3
#: Points for an equal word, a changed word, and a word that one side lacks.
MATCH, CHANGE, GAP = 2, -1, -1
_FILTER_BITS = 22


def _runs(words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs within one row, and the row of each; runs over two rows go."""
    runs = window_hashes(words.hashes, SEED_WORDS)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:len(runs)]
    at = np.flatnonzero(np.arange(SEED_WORDS, SEED_WORDS + len(runs)) <= words.bounds[1:][row])
    return at, row[at], runs[at]


def _finder(wanted: np.ndarray):
    """Test of many runs against few: a small bit table first, then a search."""
    wanted = np.unique(wanted)
    maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
    maybe[wanted >> np.uint64(64 - _FILTER_BITS)] = True

    def found(runs: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(maybe[runs >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(wanted, runs[at]), len(wanted) - 1)
        return at[wanted[place] == runs[at]]

    return found


def _counter(wanted: np.ndarray):
    """How often each wanted run occurs in one task's documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = _finder(wanted), defaultdict(int)
        for batch in batches:
            for words in words_of(batch.column(1), lower=True, word_bytes=LETTERS_AND_DIGITS):
                _, _, runs = _runs(words)
                for run, n in zip(*np.unique(runs[found(runs)], return_counts=True)):
                    total[run] += int(n)
        yield pa.record_batch([pa.array(np.array(list(total), dtype=np.uint64).view(np.int64)),
                               pa.array(list(total.values()), pa.int64())], names=["run", "times"])

    return count


def _wanted(words: int, threshold: float) -> float:
    """Least score of a match with an item of so many words."""
    return threshold if words >= EDITED_WORDS else 1.0


def _losses(words: int, threshold: float) -> int:
    """Points that an alignment with an item of so many words may lack to a perfect one. It has
    no more broken seeds than that, and no more words that only one side has."""
    return int(MATCH * (1 - _wanted(words, threshold)) * words + 1e-6)


def _shared(words: int, threshold: float) -> int:
    """Seeds that a passage must share with an item of so many words."""
    return min(SHARED_SEEDS, max(1, words - SEED_WORDS + 1 - _losses(words, threshold)))


def alignment(item: np.ndarray, passage: np.ndarray) -> int:
    """The best Smith-Waterman score of any part of one word sequence with any part of another."""
    best, above, steps = 0, np.zeros(len(passage) + 1, dtype=np.int64), np.arange(len(passage) + 1) * -GAP
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, CHANGE), above[1:] + GAP)
        above = np.maximum.accumulate(np.maximum(row, 0) + steps) - steps
        best = max(best, int(above.max()))
    return best


def _aligner(items: list[tuple[int, np.ndarray]], seeds: np.ndarray, owners: np.ndarray, places: np.ndarray, threshold: float):
    """Matches of the items, given their seeds in ascending order, and the item and place of each."""
    losses = np.array([_losses(len(own), threshold) for _, own in items], dtype=np.int64)
    others = np.array([_shared(len(own), threshold) - 1 for _, own in items], dtype=np.int64)
    single = sorted((int(own[0]), item) for item, own in items if len(own) == 1)
    single_words = np.array([word for word, _ in single], dtype=np.uint64)

    def passages(words, found) -> Iterator[tuple[int, int, int]]:
        """Row, item and about the first word of each passage that shares enough seeds."""
        at, row, runs = _runs(words)
        hits = found(runs)
        first = np.searchsorted(seeds, runs[hits])
        times = np.searchsorted(seeds, runs[hits], side="right") - first
        seed = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        begin, pair = np.repeat(at[hits], times) - places[seed], np.repeat(row[hits], times) * len(items) + owners[seed]
        order = np.lexsort((begin, pair))
        begin, pair = begin[order], pair[order]
        item = pair % max(1, len(items))
        last = np.arange(len(pair)) + others[item]
        inside = last < len(pair)
        last[~inside] = 0
        near = inside & (pair[last] == pair) & (begin[last] - begin <= losses[item])
        yield from zip((pair[near] // max(1, len(items))).tolist(), item[near].tolist(), begin[near].tolist())

    def single_matches(words, found) -> Iterator[tuple[int, int, int]]:
        """Row, item and place of each item of one word, where a row has it first."""
        hits = found(words.hashes)
        row = np.searchsorted(words.bounds, hits, side="right") - 1
        word = np.searchsorted(single_words, words.hashes[hits])
        _, first = np.unique(row * max(1, len(single)) + word, return_index=True)
        for r, place, k in zip(row[first].tolist(), hits[first].tolist(), word[first].tolist()):
            while k < len(single) and single[k][0] == int(words.hashes[place]):
                yield r, single[k][1], place
                k += 1

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, found_single = _finder(seeds), _finder(single_words)
        for batch in batches:
            out = {}
            for words in words_of(batch.column(1), lower=True, word_bytes=LETTERS_AND_DIGITS):
                for r, item, place in single_matches(words, found_single):
                    out[int(words.first + r), item] = 1.0, int(words.bounds[r]) - place, 1
                before, reach = None, 0
                for r, k, begin in passages(words, found):
                    if (r, k) == before and begin <= reach:
                        continue
                    (item, own), low, high = items[k], words.bounds[r], words.bounds[r + 1]
                    before, reach = (r, k), begin + len(own) // 2
                    passage = words.hashes[max(low, begin - losses[k]):min(high, reach + len(own) + losses[k])]
                    # No alignment scores better than the share of the item's words that occur at all.
                    wanted = _wanted(len(own), threshold)
                    if np.isin(own, passage).mean() >= wanted:
                        score = alignment(own, passage) / (MATCH * len(own))
                        if score >= wanted:
                            found_at = int(words.first + r), item
                            out[found_at] = max(out.get(found_at, (0, 0, 0)), (score, min(0, int(low - begin)), len(own)))
            columns = list(zip(*((batch.column(0)[r].as_py(), item, score, -start, size)
                                 for (r, item), (score, start, size) in out.items()))) or [[]] * 5
            types = pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "item_id", "score", "first_word", "item_words"])

    return align


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
                      block_bytes: int = 4 << 20) -> DataFrame:
    """Each document and benchmark item it holds: doc_id, item_id, score, first_word, item_words.

    score is the alignment's share of a perfect one; rows reach `threshold`. first_word is about
    where the passage starts, in words of letters and digits, whose case doesn't count. A null
    or empty document or item matches nothing. An item of fewer than four words matches only where all
    its words follow one another; item_words tells such phrases, which ordinary texts hold too, from
    whole questions. Of several texts with one item_id, the best match counts.
    Repeated documents return as often as they came. Other columns are ignored.

    The benchmark is taken in blocks of about `block_bytes`, each of which every task holds, so
    documents are never shuffled and any size of benchmark works.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tests = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    blocks = max(1, -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    found = []
    for k in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        items, runs = [], []
        for words in words_of(rows["text"].combine_chunks(), lower=True, word_bytes=LETTERS_AND_DIGITS):
            at, row, hashes = _runs(words)
            for r in np.flatnonzero(np.diff(words.bounds) > 0):
                runs.append((at[row == r] - words.bounds[r], hashes[row == r]))
                items.append((rows["item_id"][int(words.first + r)].as_py(),
                              words.hashes[words.bounds[r]:words.bounds[r + 1]]))
        wanted = np.concatenate([h for _, h in runs] or [np.zeros(0, dtype=np.uint64)])
        counts = {r.run % 2**64: r.times for r in docs.mapInArrow(_counter(wanted), "run long, times long")
                  .groupBy("run").agg(F.sum("times").alias("times")).collect()}
        seeds = []
        for k, (places, hashes) in enumerate(runs):
            words = len(items[k][1])
            rarest = sorted(range(len(hashes)), key=lambda i: (counts.get(int(hashes[i]), 0), i))
            seeds += [(int(hashes[i]), k, int(places[i])) for i in rarest[:_losses(words, threshold) + _shared(words, threshold)]]
        seeds.sort()
        columns = [np.array([s[c] for s in seeds], dtype=t) for c, t in enumerate((np.uint64, np.int64, np.int64))]
        found.append(docs.mapInArrow(_aligner(items, *columns, threshold),
                                     "doc_id long, item_id long, score double, first_word long, item_words long"))
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result
