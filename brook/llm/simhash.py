"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.llm.frames import read_table, store, whole_texts

BITS = 64
#: Seed of the XXH64 hash of a shingle.
SEED = 42
#: Numbers of bit partitions to choose from.
LAYOUTS = (2, 3, 4)
#: Fingerprints that may share a probed key before their links are found another way.
CROWD = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as an unsigned number.

    ASCII letters are lower-cased. A bit is set if it is set in over half of
    the shingles' hashes. A text without words gives 0.
    """
    import xxhash

    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    last = ends[-1:] if len(words) < shingle else ends[shingle - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)), "<u8", n)
    set_in = np.zeros(BITS, "int64")
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        set_in += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, carry: bool = False) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every document, with ``carry`` the other columns inside ``record``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), "u8", batch.num_rows)
            columns = [batch.column(0), pa.array(prints.view("i8")), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", *["record"] * carry])

    texts = whole_texts(documents, carry)
    return texts.mapInArrow(hashed, "doc_id long, fp long" + f", record {texts.dtypes[-1][1]}" * carry)


def _agreement(prints: DataFrame) -> np.ndarray:
    """For each two bits, the sum over all fingerprints of +1 where they agree and -1 where they do not."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).view("u1").reshape(-1, 8), axis=1, bitorder="little")
            signs = np.hstack([2.0 * bits - 1, np.ones((len(bits), 1))])  # the last column sums the bits themselves
            total += signs.T @ signs
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    result = np.zeros((BITS + 1) ** 2)
    for row in prints.select("fp").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        result[row["at"]] = row["total"]
    return result.reshape(BITS + 1, BITS + 1)


def correlated_order(agreement: np.ndarray) -> list[int]:
    """Bits in an order that keeps correlated ones together: each is followed by the free one closest to it."""
    n = max(agreement[BITS, BITS], 1)
    mean = agreement[BITS, :BITS] / n
    spread = np.sqrt(np.maximum(1 - mean**2, 1e-9))
    related = np.abs(agreement[:BITS, :BITS] / n - np.outer(mean, mean)) / np.outer(spread, spread)
    order, free = [0], set(range(1, BITS))
    while free:
        order.append(max(sorted(free), key=lambda b: related[order[-1], b]))
        free.remove(order[-1])
    return order


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Threshold of each partition, -1 for none, at the least total cost.

    ``costs[i][t]`` is the cost of finding all pairs within ``t`` bits in
    partition ``i``. Two fingerprints within ``distance`` bits are within the
    threshold of some partition if the thresholds, one added to each, sum to
    ``distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                option = (total + (cost[t] if t >= 0 else 0), [*chosen, t])
                if used + t + 1 not in grown or option < grown[used + t + 1]:
                    grown[used + t + 1] = option
        best = grown
    return best[distance + 1]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    """Mask of the given bits as a signed 64-bit number."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def plan_probes(prints: DataFrame, distance: int) -> list[int]:
    """Masks of bits such that any two fingerprints within ``distance`` agree on all bits of one.

    Correlated bits share a partition. Every partition of every layout is
    counted over all fingerprints, which gives its candidate pairs at
    threshold 0; higher thresholds are estimated from how often single bits
    differ. The cheapest layout with the cheapest thresholds wins.
    """
    agreement = _agreement(prints)
    order, n = correlated_order(agreement), max(agreement[BITS, BITS], 1)
    agree = (1 + (agreement[BITS, :BITS] / n) ** 2) / 2
    odds = (1 - agree) / agree
    layouts = [[p.tolist() for p in np.array_split(order, m)] for m in LAYOUTS]
    parts = [part for layout in layouts for part in layout]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(p))).alias("key")) for i, p in enumerate(parts)]))
    sizes = prints.select(keys.alias("k")).groupBy("k.part", "k.key").agg(F.count("*").cast("double").alias("n"))
    pairs = {r["part"]: r["pairs"] for r in sizes.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect()}

    def cost(i: int, threshold: int) -> float:
        dropped = list(combinations(parts[i], threshold)) if threshold <= min(2, len(parts[i])) else None
        if dropped is None:
            return float("inf")
        return sum(n + pairs.get(i, 0) * float(np.prod([1 + odds[b] for b in drop])) for drop in dropped)

    options, first = [], 0
    for layout in layouts:
        costs = [[cost(first + i, t) for t in range(distance + 1)] for i in range(len(layout))]
        total, thresholds = allocate(costs, distance)
        options.append((total, [(layout[i], t) for i, t in enumerate(thresholds) if t >= 0]))
        first += len(layout)
    chosen = min(options, key=lambda o: o[0])[1]
    return [_signed([b for b in part if b not in drop]) for part, t in chosen for drop in combinations(part, t)]


def _links_in_groups(groups: DataFrame, distance: int) -> DataFrame:
    """Compare the fingerprints of each small group; one link to the smallest connected one keeps every component."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for group in batch.column(0):
                members = np.sort(np.array(group.as_py(), "i8"))
                near = np.bitwise_count((members[:, None] ^ members).view("u8")) <= distance
                if near.sum() == len(members):
                    continue
                label = np.arange(len(members))
                while (lower := np.where(near, label, len(members)).min(axis=1)).tolist() != label.tolist():
                    label = lower
                found += [(int(members[i]), int(members[j])) for i, j in enumerate(label) if i != j]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.select("members").mapInArrow(links, "a long, b long")


def _links_by_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Links without comparing any pair: near fingerprints share a point halfway between them.

    Each fingerprint goes to all points within half the distance, rounded up.
    Few different fingerprints are that near to one point, however many copies
    a text has. For an odd distance, one of two linked ones is a bit nearer.
    """
    half = (distance + 1) // 2
    flips = [_signed(c) for r in range(half + 1) for c in combinations(range(BITS), r)]
    point = F.explode(F.transform(F.array(*[F.lit(f) for f in flips]), lambda f: F.col("fp").bitwiseXOR(f))).alias("point")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("point"))) <= distance - half
    grouped = prints.select("fp", point).groupBy("point").agg(F.collect_list("fp").alias("members"), F.min(F.when(near, F.col("fp"))).alias("b"))
    return grouped.where((F.size("members") > 1) & F.col("b").isNotNull()).select(F.explode("members").alias("a"), "b").where("a <> b").distinct()


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that connect all different fingerprints (``fp``) within ``distance`` bits: ``a, b``."""
    masks = plan_probes(prints, distance)
    probes = F.explode(F.array(*[F.struct(F.lit(i).alias("probe"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]))
    keyed = prints.select("fp", probes.alias("k")).select("fp", "k.probe", "k.key")
    sizes = keyed.groupBy("probe", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = store(keyed.join(sizes, ["probe", "key"]), "probed-fingerprints")
    small = shared.where(F.col("n") <= CROWD).groupBy("probe", "key").agg(F.collect_list("fp").alias("members"))
    crowded = shared.where(F.col("n") > CROWD).select("fp").distinct()
    return _links_in_groups(small, distance).union(_links_by_midpoints(crowded, distance))


def _grouped(hashed: DataFrame, first: Column, distance: int) -> DataFrame:
    """Every different fingerprint with the aggregate ``first`` of its rows and its component: ``fp, first, component``."""
    distinct = store(hashed.groupBy("fp").agg(first.alias("first")), "distinct-fingerprints")
    reached = store(connected_components(link_fingerprints(distinct, distance)), "components")
    return distinct.join(reached, distinct["fp"] == reached["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Equal fingerprints count once, however many copies a text has. The bits are
    cut into partitions of correlated bits with unequal thresholds (generalised
    pigeonhole), chosen by their estimated cost over all fingerprints. Those
    that share a probed key are compared; crowded keys are linked over
    midpoints, without pairs.

    A null or empty text has fingerprint 0, which links like any other.
    Repeated rows are kept. A null ``doc_id`` gets a component, but never names
    one unless nothing else does. Other columns are ignored, and an empty table
    gives no rows.
    """
    hashed = store(fingerprints(documents, shingle), "fingerprints")
    named = _grouped(hashed, F.min("doc_id"), distance)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("fp", "component_id")
    return hashed.join(labels, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Exactly one row of each group of near-duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays, one without an id only if no
    other has one; among equal ids a hash of the text decides. Rows are told
    apart by id and text, so different texts that share an id are judged each
    on its own, and of rows equal in both one stays.
    """
    key = [F.xxhash64("doc_id", "text").alias("high"), F.xxhash64(F.lit(1), "text", "doc_id").alias("low")]
    hashed = store(fingerprints(documents.select("doc_id", "text", *key), shingle, carry=True), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "record.high", "record.low")
    kept = _grouped(hashed, F.min(order), distance).groupBy("component").agg(F.min("first").alias("first")).select("first.high", "first.low")
    # Equal rows are merged before the shuffle, so many copies of one row do not meet in one task.
    rows = documents.select(F.struct("*").alias("document"), *key).dropDuplicates(["high", "low"])
    return rows.join(kept, ["high", "low"], "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
