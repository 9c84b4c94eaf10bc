"""Audit how far the sources of a language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brook.llm.frames import read_table, store
from brook.llm.words import in_blocks

#: Bytes that belong to a term: ASCII letters and all of every character outside ASCII.
IN_TERM = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
#: Bytes of text whose pointers are sorted together.
SLICE_BYTES = 8_000_000
#: Documents of a language that must hold a term, and what a probability of 1 counts as.
LEAST_DOCUMENTS = 3
WHOLE = 1_000_000_000
COUNTS = "lang string, source string, term string, docs long, n long"


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of terms by their bytes, and for each place in it the number of its run of equal terms.

    A multikey quicksort that takes eight bytes as one key: pointers are sorted
    by their first key, and only runs of equal keys that go on are sorted by
    their next.
    """
    padded = np.concatenate([data, np.zeros(8, "u1")])
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def keys(pointers: np.ndarray, depth: int) -> np.ndarray:
        over = 8 * np.clip(depth + 8 - lengths[pointers], 0, 8).astype("u8")  # bits beyond the term's end
        own = words[np.minimum(starts[pointers] + depth, len(data))].astype("u8")
        return np.where(over < 64, own >> (over & 63) << (over & 63), 0)

    key = keys(np.arange(len(starts)), 0)
    order = np.argsort(key)
    key = key[order]
    opens = np.ones(len(order), bool)
    opens[1:] = key[1:] != key[:-1]
    depth = 8
    goes_on = lengths[order] >= depth
    while True:
        run = np.cumsum(opens) - 1
        at = np.flatnonzero(goes_on & (np.bincount(run, minlength=1)[run] > 1)) if len(run) else run
        if not len(at):
            return order, run
        key = keys(order[at], depth)
        by = np.lexsort((key, run[at]))
        order[at], key = order[at][by], key[by]
        opens[at[1:]] |= key[1:] != key[:-1]
        depth += 8
        goes_on = np.zeros(len(order), bool)
        goes_on[at] = lengths[order[at]] >= depth


def count_slice(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Documents and occurrences of every term by language and source, and a row without a term for each such group."""
    groups = pa.table({"lang": langs, "source": sources, "row": pa.array(range(len(texts)))}).sort_by([("lang", "ascending"), ("source", "ascending")])
    lang, source = (groups[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source"))
    opens = np.append(True, (lang[1:] != lang[:-1]) | (source[1:] != source[:-1]))
    group_of = np.cumsum(opens) - 1  # by place among the rows sorted by group
    place = np.empty(len(texts), "i8")
    place[groups["row"].to_numpy()] = np.arange(len(texts))

    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "<i8")[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", "u1")[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]
    raw[(raw >= 65) & (raw <= 90)] += 32
    inside = np.concatenate([[False], IN_TERM[raw], [False]])
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))

    order, run = sort_pointers(raw, starts, ends - starts)
    document = place[np.searchsorted(offsets, starts, "right") - 1]
    # Within its run of equal terms, every pointer goes to its document, and documents lie by group.
    pair = np.sort(run * len(texts) + document[order])
    run, document = np.divmod(pair, max(len(texts), 1))
    group = group_of[document]
    new_document = np.append(True, pair[1:] != pair[:-1])[: len(pair)]
    new_row = np.append(True, (run[1:] != run[:-1]) | (group[1:] != group[:-1]))[: len(pair)]
    at = np.flatnonzero(new_row)
    first = order[np.searchsorted(run, run[at])]  # runs keep their places, so this is a pointer to the term
    # All terms and the gaps between them are one Arrow array over the text; terms are taken from it.
    edges = np.stack([starts, ends], 1).ravel()
    spelled = pa.Array.from_buffers(pa.large_string(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(raw)])
    terms = spelled.take(pa.array(2 * first)).cast(pa.string())
    docs = np.add.reduceat(new_document.astype("i8"), at) if len(at) else at
    times = np.diff(np.append(at, len(pair)))

    every = np.flatnonzero(opens)
    rows = pa.array(np.concatenate([every[group[at]], every]))
    alone = len(every)
    return pa.RecordBatch.from_arrays(
        [
            groups["lang"].combine_chunks().take(rows),
            groups["source"].combine_chunks().take(rows),
            pa.concat_arrays([terms, pa.nulls(alone, pa.string())]),
            pa.array(np.concatenate([docs, np.diff(np.append(every, len(texts)))])),
            pa.array(np.concatenate([times, np.zeros(alone, "i8")])),
        ],
        [c.split()[0] for c in COUNTS.split(", ")],
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, docs, n``: documents with each term and its occurrences, by language and source.

    The row of a group whose ``term`` is null counts the group's documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, size=SLICE_BYTES):
            yield count_slice(*batch.columns)

    known = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return known.mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; exact at any size."""
    wide = [c.cast("decimal(20,0)") for c in (n + 1, total + terms)]
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * wide[0], wide[1]) + 1


def excess(p: Column, q: Column) -> Column:
    """Squared distance of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, top: int = 200) -> DataFrame:
    """How the sources of each language differ: ``lang, source, part, item, value, rank``.

    Terms are runs of letters, with A-Z lower-cased. A language keeps those that
    at least three of its documents hold. ``part`` ``pair`` compares a source with
    every other one of the language, named in ``item``: ``value`` sums the squared
    distance of their smoothed shares over all kept terms. ``part`` ``term`` lists
    the ``top`` terms that the source uses more than its language does.

    Every task sorts pointers to the starts of words in slices of text; runs of
    equal terms give the counts. Two sources mostly lack the same terms, and
    those add the same number each, so only terms that a source has are visited:
    each pair starts from the sum as if both had no term, terms of one source
    are added by how often they occur, and only terms of both one by one.

    A null ``lang``, ``source`` or ``text`` counts as empty. Repeated rows are
    documents of their own. A source without any kept term is compared as well,
    and in a language without kept terms every pair has value 0. Equal values
    rank by ``item``. Other columns are ignored, and an empty table gives no
    rows. A text longer than a slice is sorted alone, in about 20 times its size.
    """
    counts = store(term_counts(documents), "term-counts")
    terms = counts.where("term is not null")
    by_source = F.collect_list(F.struct("source", "n")).alias("sources")
    # A term has one entry for each source at most, so these lists stay short.
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), by_source).where(F.col("docs") >= LEAST_DOCUMENTS)
    kept = store(kept.drop("docs"), "kept-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    each = kept.select("lang", "term", "lang_n", F.inline("sources"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    # One row for each source. The result has one for every two, so it is small beside that.
    groups = store(groups.fillna(0, ["total", "terms", "lang_total"]).withColumn("none", share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))), "sources")

    shares = each.join(F.broadcast(groups), ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    used_more = shares.withColumn("q", usual).where("p > q").select("lang", "source", F.col("term").alias("item"), excess(F.col("p"), F.col("q")).alias("value"))

    one, other = groups.alias("a"), groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = one.join(other, "lang").where("source <> item")
    neither = excess(F.col("none"), F.col("item_none"))
    from_none = pairs.select("lang", "source", "item", (F.col("terms") * neither).alias("value"))
    levels = shares.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("times"))
    against = levels.join(F.broadcast(other), "lang").where("source <> item")
    of_source = against.select("lang", "source", "item", (F.col("times") * (excess(F.col("p"), F.col("item_none")) - neither)).alias("value"))
    of_item = against.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                             (F.col("times") * (excess(F.col("item_none"), F.col("p")) - excess(F.col("item_none"), F.col("none")))).alias("value"))
    in_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("one"))
    both = in_term.select("lang", F.col("one").alias("two"), F.inline("one")).select(
        "lang", "source", "p", "none", F.inline(F.transform("two", lambda t: F.struct(t["source"].alias("item"), t["p"].alias("q"), t["none"].alias("item_none")))))
    p, q = F.col("p"), F.col("q")
    together = both.where("source <> item").select("lang", "source", "item", (
        excess(p, q) - excess(p, F.col("item_none")) - excess(F.col("none"), q) + neither).alias("value"))
    distances = from_none.unionByName(of_source).unionByName(of_item).unionByName(together).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(distances, "pair").unionByName(_ranked(used_more, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
