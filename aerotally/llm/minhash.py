"""Near-duplicate groups by min-max hashing, confirmed on full shingle sets.

Under each permutation of the hashes a document keeps both the smallest and the
largest value, so half the permutations give a signature of the same length.
Documents that agree in a band of it are candidates; every link between them is
confirmed on the sets themselves.  Small sets have too few values to choose from
for that, so two of them are candidates when they share one of their rarest shingles,
which all linked sets do.

No group is ever compared in full.  Equal sets are one node.  Each node is first
compared with the smallest node of a band it shares; only nodes that are then
still in different groups though they share a band are compared with each other,
in blocks, and passed on if the smallest hashes of their sets allow a link.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import id_text, map_slices
from aerotally.llm.components import merge, roots
from aerotally.llm.words import flat, mix, span_hashes, window_hashes, word_spans
from aerotally.operators.joins import skew_safe_join
from aerotally.session import durable

SHINGLE_WORDS = 5
PERCENT = 75  # links need at least this share of the union in common

# 50 bands of 3 permutations with two values each: a link of exactly 0.75 goes
# unseen with a probability below 0.0001 if a set has more than SMALL_SET shingles.
# Links between smaller sets are all found.
BANDS = 50
BAND_PERMUTATIONS = 3
SMALL_SET = 32

# Nodes whose signatures agree in less than this share cannot reach 0.75
# (six standard deviations for 300 values).
LEAST_AGREEMENT = 0.6

# Smallest hashes of a set that go along when all pairs of a block are compared.
# They decide pairs of sets smaller than this; for others they tell the share in
# common with a standard deviation of 0.01, so from LEAST_SHARE (in percent) on
# pairs are passed on.
SKETCH = 2048
LEAST_SHARE = 69

# Nodes of a band compared in one group, at most twice as many.
BLOCK = 2000

# Ids that may be broadcast to pick texts; beyond it they are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A-Z folded.

    A text with fewer words has one, for all of them; one without words none.
    """
    data, offsets = flat(column)
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, fold_case=True)
    begins = np.searchsorted(starts, offsets)
    windows = window_hashes(words, size)
    out = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(windows[a:b - size + 1]))
        elif b > a:
            out.append(window_hashes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


@lru_cache(maxsize=1)
def _permutations(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For non-empty sets: band hashes, and one byte of every value."""
    joined = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * BANDS * BAND_PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_permutations(BANDS * BAND_PERMUTATIONS)):
        permuted = joined * factor
        values[:, 2 * k] = np.minimum.reduceat(permuted, begins)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, begins)
    values = mix(values)
    width = 2 * BAND_PERMUTATIONS
    bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(width):
        bands = mix(bands * np.uint64(31) + values[:, k::width])
    return bands.astype("<u8"), values.astype(np.uint8)


def _version() -> Column:
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")


def _describe(docs: DataFrame) -> DataFrame:
    """Per document its set's size, a 128-bit key of the set, bands and signature.

    ``few`` has the whole set if it is small, but not of one or two shingles:
    these are linked with equal sets only.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingles(batch.column("text"))
        full = [s for s in sets if len(s)]
        found = zip(*signatures(full)) if full else iter(())
        rows = []
        for own in sets:
            bands, signature = next(found) if len(own) else (np.zeros(0), np.zeros(0))
            rows.append((len(own), int(own.sum().view(np.int64)),
                         int(mix(own ^ np.uint64(7)).sum().view(np.int64)),
                         bands.tobytes(), signature.tobytes(),
                         own.view(np.int64) if 2 < len(own) <= SMALL_SET else None))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(),
                 pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"),
             *[pa.array(c, t) for c, t in zip(zip(*rows), kinds)]],
            ["doc_id", "version", "n_shingles", "key1", "key2", "bands", "signature",
             "few"])

    return map_slices(id_text(docs, _version()), run, "doc_id long, version long, n_shingles long, "
                      "key1 long, key2 long, bands binary, signature binary, few array<long>")


def _rare_shingles(nodes: DataFrame) -> DataFrame:
    """``node`` and as ``band`` the rarest shingles of its set, for small sets.

    Linked sets have at least PERCENT of each in common.  So with shingles in one
    order, here by the number of sets that hold them, the first common one is among
    the rest and one more of either set.  Shingles of a single set lead nowhere.
    """
    held = nodes.select("node", "n_shingles", F.explode("few").alias("shingle"))
    times = held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1") \
        .withColumnRenamed("shingle", "repeated")
    found = skew_safe_join(held, times, "shingle", "repeated", BROADCAST_IDS, ["node"]) \
        .groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(
            F.struct("times", "shingle"))).alias("shared"))
    leading = F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100) + 1
    alone = F.col("n_shingles") - F.size("shared")
    return found.select("node", F.explode(F.slice(
        "shared", F.lit(1), F.greatest(leading - alone, F.lit(0)).cast("int"))).alias("rare")) \
        .select("node", F.col("rare.shingle").alias("band"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have enough in common."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        links = []
        for one, two in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist()):
            first, second = np.frombuffer(one, "<u8"), np.frombuffer(two, "<u8")
            common = len(np.intersect1d(first, second, assume_unique=True))
            links.append(100 * common >= PERCENT * (len(first) + len(second) - common))
        mask = pa.array(links, pa.bool_())
        return pa.RecordBatch.from_arrays(
            [batch.column("a").filter(mask), batch.column("b").filter(mask)], ["a", "b"])

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b"))
    return map_slices(both.select("a", "b", "one", "two"), run, "a long, b long", "one")


def _padded(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of ascending ranks for each sketch, and the last rank it tells about.

    Equal hashes have equal ranks in all rows.  Every row is filled up with a rank
    above all others, which is also the last of whole sets.
    """
    lengths = np.array([len(s) // 8 for s in sketches])
    values, ranks = np.unique(np.frombuffer(b"".join(sketches), "<u8"), return_inverse=True)
    rows = np.full((len(sketches), lengths.max() + 1), len(values), np.int32)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = ranks
    return rows, np.where(lengths < SKETCH, len(values), rows[:, -2])


def _linkable(rows: np.ndarray, last: np.ndarray, one: int, rest: np.ndarray) -> np.ndarray:
    """Which sets of ``rest`` have, by their sketches, enough in common with set ``one``."""
    whole = rows[one, -1]
    own, theirs = rows[one][rows[one] < whole], rows[rest]
    present = np.zeros(whole + 1, bool)
    present[own] = True
    common = present[theirs].sum(axis=1)
    # Both sketches are complete up to the smaller of their last ranks.
    union = (np.searchsorted(own, last[rest], side="right")
             + (theirs <= min(last[one], whole - 1)).sum(axis=1) - common)
    least = np.where((last[rest] == whole) & (last[one] == whole), PERCENT, LEAST_SHARE)
    return 100 * common >= least * union


def _dealt(rows: DataFrame) -> DataFrame:
    """``band``, ``node`` and ``root`` of bands with several groups, dealt into blocks.

    A node of block ``own`` meets the blocks from 0 to ``last``.  In a band of more
    than ``BLOCK`` nodes those of its largest group need not meet each other: they
    have blocks of their own, after those of the other nodes, and meet only these.
    """
    bands = (rows.groupBy("band", "root").agg(F.count("*").alias("size"))
             .groupBy("band").agg(F.count("*").alias("groups"), F.sum("size").alias("members"),
                                  F.max("size").alias("largest"),
                                  F.max_by("root", "size").alias("main"))
             .where("groups > 1"))
    apart = F.when(F.col("members") > BLOCK, F.col("largest")).otherwise(0)
    bands = bands.select("band", F.when(apart > 0, F.col("main")).alias("main"),
                         F.ceil((F.col("members") - apart) / BLOCK).cast("int").alias("blocks"),
                         F.ceil(apart / BLOCK).cast("int").alias("main_blocks"))
    in_main = F.col("root").eqNullSafe(F.col("main"))
    place = F.xxhash64("node")
    own = F.when(in_main, F.col("blocks") + F.pmod(place, F.greatest("main_blocks", F.lit(1)))) \
        .otherwise(F.pmod(place, F.col("blocks")))
    last = F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks"))
    return rows.join(bands, "band").select("band", "node", "root", own.cast("int").alias("own"),
                                           last.alias("last"))


def _across(dealt: DataFrame, nodes: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Pairs of :func:`_dealt` nodes in different groups that may be linked: ``a``, ``b``.

    Without ``sets`` only the pair that agrees most for each node, else all.
    """
    best_only = sets is None
    marked = nodes.select("node", "n_shingles", "signature", F.lit(b"").alias("sketch"))
    if not best_only:
        marked = marked.drop("sketch").join(
            sets.select("node", F.substring("shingles", 1, 8 * SKETCH).alias("sketch")), "node")
    dealt = (dealt.join(marked, "node")
             .select("band", "node", "root", "n_shingles", "signature", "sketch", "own",
                     F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def run(table: pa.Table) -> pa.Table:
        node, root, size, own_block = (table.column(c).to_numpy()
                                       for c in ("node", "root", "n_shingles", "own"))
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
        marks = marks.reshape(len(node), -1)
        alone = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        found = [np.zeros((3, 0), np.int64)]
        _, which, sizes = np.unique(root, return_inverse=True, return_counts=True)
        order = np.argsort(which == sizes.argmax(), kind="stable")  # the largest group last:
        node, root, size, own_block, marks = (  # its nodes need no turn of their own
            values[order] for values in (node, root, size, own_block, marks))
        if not best_only:
            rows, last = (v[order] for v in _padded(table.column("sketch").to_pylist()))
        for k in range(len(node) - sizes.max()):
            rest = np.arange(k + 1, len(node))
            rest = rest[(root[rest] != root[k]) & (alone | (own_block[rest] != own_block[k]))
                        & (100 * np.minimum(size[rest], size[k])
                           >= PERCENT * np.maximum(size[rest], size[k]))]
            agreement = (marks[rest] == marks[k]).mean(axis=1)
            if best_only and len(rest):
                rest, agreement = rest[[agreement.argmax()]], agreement[[agreement.argmax()]]
            near = agreement >= LEAST_AGREEMENT
            if not best_only:
                near |= size[rest] <= SMALL_SET  # their sketches are whole sets
            rest, agreement = rest[near], agreement[near]
            if not best_only and len(rest):
                fits = _linkable(rows, last, k, rest)
                rest, agreement = rest[fits], agreement[fits]
            found.append(np.stack([np.full(len(rest), node[k]), node[rest],
                                   (1000 * agreement).astype(np.int64)]))
        return pa.table(dict(zip(("one", "two", "agreement"), np.concatenate(found, axis=1))))

    pairs = dealt.groupBy("band", "low", "high").applyInArrow(
        run, "one long, two long, agreement long")
    if best_only:
        pairs = pairs.groupBy("one").agg(F.max(F.struct("agreement", "two")).alias("best")) \
            .select("one", F.col("best.two").alias("two"))
    return pairs.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps."""
    gone = _grouped(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version")).distinct()
    return docs.join(gone, (docs["doc_id"].cast("long") == F.col("gone_id"))
                     & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("gone_version")),
                     "left_anti")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id reachable over links, and ``kept`` tells
    whether it is the document's own.  Texts without words are linked with
    nothing.  Rows that repeat a text are linked; of rows that repeat an id each
    is judged by its own text.  A row without an id links nothing and is kept,
    its component null.
    """
    return _grouped(docs).drop("version")


def _grouped(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` with the ``version`` of each row's text.

    A node is a set, named by the number of a row that has it: ids may repeat.
    """
    described = durable(_describe(docs).withColumn("number", F.monotonically_increasing_id()))
    nodes = durable(described.where("n_shingles > 0 and doc_id is not null")
             .groupBy("n_shingles", "key1", "key2")
             .agg(F.min(F.struct("doc_id", "version", "number")).alias("least"),
                  *[F.first(c).alias(c) for c in ("bands", "signature", "few")])
             .select("n_shingles", "key1", "key2", F.col("least.number").alias("node"),
                     "least.doc_id", "least.version", "bands", "signature", "few"))
    place = F.posexplode(F.sequence(F.lit(1), F.lit(8 * BANDS), F.lit(8)))
    bands = (nodes.select("node", "bands", place.alias("number", "at"))
             .select("node", F.expr("conv(hex(substring(bands, at, 8)), 16, -10)").cast("long")
                     .alias("band"))
             .union(_rare_shingles(nodes)))
    crowded = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")) \
        .where("first < last").select("band", "first")
    members = durable(bands.join(crowded, "band"))
    stars = members.where("node > first").groupBy("node").agg(F.min("first").alias("first"))

    sets = _sets(docs, nodes.select("node", "doc_id", "version").join(
        members.select("node").distinct(), "node", "left_semi"))
    links = _confirmed(stars.select(F.col("node").alias("a"), F.col("first").alias("b")), sets)
    labels = roots(links)
    for compared in (None, None, sets):  # most groups have met before all pairs are asked for
        rooted = members.select("band", "node").join(labels, "node", "left") \
            .withColumn("root", F.coalesce("root", "node"))
        members = durable(_dealt(rooted))  # a band whose nodes have met is done with
        links = durable(_confirmed(_across(members, nodes, compared), sets))
        if not links.isEmpty():
            labels = merge(labels, links)
    rooted = durable(nodes.select("n_shingles", "key1", "key2", "node", "doc_id")
                     .join(labels, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("least_id")) \
        .withColumnRenamed("root", "least_root")
    groups = skew_safe_join(rooted, least, "root", "least_root", BROADCAST_IDS, ["node"]) \
        .select("n_shingles", "key1", "key2", "least_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id"))
    return (described.select("doc_id", "version", "n_shingles", "key1", "key2")
            .join(groups, ["n_shingles", "key1", "key2"], "left")
            .select("doc_id", "version", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``shingles`` for ``nodes``, given with a ``doc_id`` and ``version``."""
    nodes = durable(nodes)
    few = nodes.count() <= BROADCAST_IDS
    texts = id_text(docs, _version()).join(F.broadcast(nodes) if few else nodes,
                                           ["doc_id", "version"]).select("node", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [s.astype("<u8").tobytes() for s in shingles(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())],
                                          ["node", "shingles"])

    return durable(map_slices(texts, run, "node long, shingles binary"))
