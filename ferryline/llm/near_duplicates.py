"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its distinct runs of five words. Its sketch keeps, per register,
the smallest of the set's exponential hash values on an exponentially spaced, truncated
scale. Equal register values in a band make documents candidates, a joint likelihood over
all registers estimates their similarity, and the full sets confirm each link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.llm.graph import components
from ferryline.llm.keyfilter import likely_among, with_likely_partner
from ferryline.llm.words import mixed, window_hashes, words_of
from ferryline.sources.workspace import saved

SHINGLE_WORDS = 5
#: Registers, and how likely two sets of just the wanted similarity may share no band of them.
REGISTERS, MISSED = 252, 1e-5
#: Scale of the registers: base, rate, and largest value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Documents, and bytes of their texts, that are compared in one group; larger groups are dealt out.
GROUP_ROWS, GROUP_BYTES = 256, 64 << 20
#: Standard errors by which an estimate may miss the wanted similarity and still be confirmed.
MARGIN = 4.5

_FACTORS = np.random.default_rng(5).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as numbers; letters A to Z are folded. Fewer
    words than a shingle count as one shingle, no words as none."""
    for words in words_of(texts, lower=True):
        runs = window_hashes(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield window_hashes(words.hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield runs[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers: floor(1 - log_b(x)) of the smallest exponential value x of rate a."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(shingles[k:k + 512], _FACTORS).min(axis=0), out=least)
    x = -np.log1p(-np.minimum((least + 1.0) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(x) / math.log(BASE)), 0, TOP).astype(np.uint16)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def band_size(percent: int) -> int:
    """Registers in a band: as many as MISSED allows, since longer bands have fewer chance pairs."""
    sizes = [b for b in range(REGISTERS, 0, -1) if REGISTERS % b == 0]
    return next((b for b in sizes if (1 - (percent / 100) ** b) ** (REGISTERS // b) <= MISSED), 1)


def _sketcher(band: int):
    places = np.arange(1, REGISTERS // band + 1, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, sketches, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                values = registers(shingles)
                counts.append(len(shingles))
                digests.append(_digest(shingles))
                sketches.append(values.tobytes())
                keys = np.zeros(len(places), dtype=np.uint64)
                for column in values.reshape(len(places), band).T:
                    keys = mixed(keys + column + places)
                bands.append(keys.view(np.int64))
            flat = np.concatenate(bands) if bands else np.empty(0, dtype=np.int64)
            ends = np.arange(len(bands) + 1, dtype=np.int32) * len(places)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), batch.column("bytes"),
                                   pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                  names=["doc_id", "text_hash", "bytes", "n_shingles", "digest", "registers", "bands"])

    return sketch


def estimated(n_u: np.ndarray, n_v: np.ndarray, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, given their sizes and in how many registers the
    first one's value is larger and smaller. The likelihood has one peak, found by bisection."""
    u = n_u / (n_u + n_v)
    v = 1 - u
    equal = REGISTERS - larger - smaller
    low, high = np.zeros_like(u), np.minimum(u / v, v / u)
    rate = (BASE - 1) / BASE

    def log_likelihood(j):
        p = -np.log1p(-np.maximum(u - v * j, 1e-12) * rate) / math.log(BASE)
        q = -np.log1p(-np.maximum(v - u * j, 1e-12) * rate) / math.log(BASE)
        return larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    for _ in range(14):
        middle, step = (low + high) / 2, (high - low) * 1e-3
        rising = log_likelihood(middle + step) > log_likelihood(middle - step)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def _links(percent: int):
    """Confirmed links among the members of one group that aren't connected yet. Pairs are tried from
    the most similar estimate down. Where a group has visitors, only pairs of a visitor and a
    resident count."""
    wanted = percent / 100
    least = wanted - MARGIN * math.sqrt(wanted * (1 - wanted) / REGISTERS)

    def links(table: pa.Table) -> pa.Table:
        nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy().astype(float)
        sketches = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        component, visits = table["component"].to_numpy(), table["visits"].to_numpy(zero_copy_only=False)
        pairs = []
        for i in np.flatnonzero(visits) if visits.any() else range(len(nodes)):
            j = np.flatnonzero(~visits) if visits.any() else np.arange(i + 1, len(nodes))
            j = j[(component[j] != component[i]) & (np.minimum(sizes[i], sizes[j]) >= wanted * np.maximum(sizes[i], sizes[j]))]
            if len(j):
                larger, smaller = (sketches[i] > sketches[j]).sum(axis=1), (sketches[i] < sketches[j]).sum(axis=1)
                likely = estimated(np.full(len(j), sizes[i]), sizes[j], larger, smaller)
                pairs += [(-e, i, k) for e, k in zip(likely, j) if e >= least]
        root, sets, found, texts = {}, {}, [], table["text"]

        def top(c):
            while c in root:
                c = root[c]
            return c

        def full(k):
            if k not in sets:
                sets[k] = next(shingle_sets(pa.array([texts[int(k)].as_py()], pa.string())))
            return sets[k]

        for _, i, k in sorted(pairs):
            one, other = top(component[i]), top(component[k])
            if one != other:
                a, b = full(i), full(k)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    root[one] = other
                    found.append((nodes[i], nodes[k]))
        return pa.table([pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64())],
                        names=["a", "b"])

    return links


def _shared_bands(sketches: DataFrame) -> DataFrame:
    """The bands of each set that other documents may have too. Most occur only once, and go here."""
    bands = sketches.select(F.explode("bands").alias("band")).groupBy("band").count()
    likely = likely_among(bands.where("count > 1").select("band"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands").flatten()
            found = np.flatnonzero(likely(bands.to_numpy()))
            rows = pa.array(np.repeat(np.arange(len(batch)), batch.column("bands").value_lengths())[found])
            yield pa.record_batch([*(batch.column(c).take(rows) for c in ("node", "text_hash", "bytes")), bands.take(pa.array(found))],
                                  names=["node", "text_hash", "bytes", "band"])

    return (sketches.select("node", "text_hash", "bytes", "bands")
            .mapInArrow(shared, "node long, text_hash long, bytes long, band long"))


def _linked_sets(sketches: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Component of every set that is linked with another: node and root.

    In each bucket of sets that share a band, one is the hub: the one with the smallest number. A hub
    and all sets it has met in any bucket form a group, in which all pairs are compared. A large
    group is dealt out to parts, each with the hub, so that a group costs as many rows as it has
    members. Only sets that are still apart from the group's largest component then visit all its
    parts, which leaves no pair of different components untried.
    """
    bands = saved(_shared_bands(sketches).join(classes.select("node"), "node", "left_semi"), "shared-bands")
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    met = saved(bands.join(hubs, "band").select("hub", "node", "text_hash", "bytes").distinct(), "sketch-groups")
    parts = F.greatest(F.ceil(F.count("*") / GROUP_ROWS), F.ceil(F.sum("bytes") / GROUP_BYTES)).cast("int")
    sizes = met.groupBy("hub").agg(parts.alias("parts"))
    groups = saved(met.drop("bytes").join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int")),
                   "sized-groups")
    every, own = F.sequence(F.lit(0), F.col("parts") - 1), F.array("own")

    def linked(dealt: DataFrame) -> DataFrame:
        likely = likely_among(dealt.select("text_hash"))
        details = with_likely_partner(sketches.drop("bands", "bytes", "digest"), "text_hash", likely)
        known = with_likely_partner(texts, "text_hash", likely).dropDuplicates(["doc_id", "text_hash"])
        return saved(dealt.drop("text_hash").join(details, "node").join(known, ["doc_id", "text_hash"]).groupBy("hub", "part")
                     .applyInArrow(_links(percent), "a long, b long"), "near-links")

    links = linked(groups.select("hub", "node", "text_hash", F.col("node").alias("component"), F.lit(False).alias("visits"),
                                 F.explode(F.when(F.col("node") == F.col("hub"), every).otherwise(own)).alias("part")))
    roots = components(links)
    placed = (groups.where("parts > 1").join(roots, "node", "left")
              .withColumn("component", F.coalesce("root", "node")))
    found = placed.groupBy("hub", "component").count()
    largest = found.groupBy("hub").agg(F.max(F.struct("count", "component"))["component"].alias("largest"),
                                       F.count("*").alias("found")).where("found > 1")
    apart = saved(placed.join(largest, "hub"), "sets-apart")
    if apart.isEmpty():
        return roots

    def dealt(rows: DataFrame, where: Column, visits: bool) -> DataFrame:
        return rows.select("hub", "node", "text_hash", "component", F.lit(visits).alias("visits"), F.explode(where).alias("part"))

    return components(links.union(linked(dealt(apart, own, False).union(dealt(apart.where("component <> largest"), every, True)))))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Class of every document: doc_id, text_hash, n_shingles, component_id and kept.

    Documents are linked when the similarity (intersection by union) of their shingle sets is
    at least `percent` hundredths. component_id is the smallest doc_id reachable over links,
    and the document that carries it is kept. text_hash is xxhash64 of the text; it tells rows
    with one doc_id and different texts apart, which are linked by their texts alone. Null and
    empty texts have no shingles and are linked with nothing, and neither is a null doc_id; these
    are kept. Repeated rows come back as often as they came. Other columns are ignored.

    Documents with equal sets fall into one class before anything is compared, so that any
    number of copies costs one comparison.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    sketches = saved(
        texts.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).mapInArrow(
            _sketcher(band_size(percent)), "doc_id long, text_hash long, bytes long, n_shingles long, digest binary, "
                                           "registers binary, bands array<long>")
        .withColumn("node", F.monotonically_increasing_id()), "sketches")
    comparable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(comparable.groupBy("digest")
                    .agg(F.min("node").alias("node"), F.min("doc_id").alias("least")), "equal-sets")
    roots = _linked_sets(comparable, classes, texts, percent)
    linked = roots.union(roots.select("root", "root").distinct()).join(classes.select("node", "least"), "node")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    classes = (classes.join(linked.select("node", "root").join(smallest, "root"), "node", "left")
               .select("digest", F.coalesce("component", "least").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "text_hash", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
