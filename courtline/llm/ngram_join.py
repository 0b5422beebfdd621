"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, which allows the join to work on regions:

1. Regions. If two sets are similar, few elements tell them apart. Shingles
   are dealt by hash into more classes than there can be differing ones, d, so
   similar documents agree on all but d classes. If all possible contents of
   classes are put in one order, two similar documents therefore agree on one of
   the first d + 1 of each, and those that do are a region. The order starts
   with contents that have a rare shingle, then those with many, so neither
   chance nor a passage that unrelated documents quote makes regions. Any order
   is exact; a good one only saves work. The number of classes follows from the
   size of the set; a document near a border between two numbers uses both.
2. Pivots. One document of each region is its pivot, and regions with the same
   pivot become one. All others are compared with the pivot. Documents found to
   be linked merge into components, and a region with one component is done;
   that settles most groups of copies, of any size.
3. Rings. By the triangle inequality two documents within distance e differ by e
   at most in their distance to the pivot. So the other regions split into rings
   of that width, and documents enter the next ring too. The documents of a ring
   are dealt into blocks, and one task joins two blocks, so no task grows with
   its region. It needs only what tells each document from the pivot.

Every pair that could link is compared or already connected, so the components
are exact. Tasks return a spanning forest of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.tables import BROADCAST_ROWS, keep_matching, read_documents, texts, written, written_for_now
from courtline.llm.textarrays import WordHasher, mix, pieces, shingle_sets, text_bytes

SLICE_BYTES = 1 << 20
#: A task counts shingles over so many at a time and reports those of at least so many documents.
COUNTED_SHINGLES, COMMON = 4_000_000, 4
#: The most common shingles that the order knows, 16 bytes each; all others count as rare.
KNOWN_COMMON = 1 << 18
#: Region keys that a task packs, or searches for repeated ones, at a time, about.
KEYS_TOGETHER = 1_000_000
#: A block has about so many documents, and about so many shingles, at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000


def _sets(column: pa.Array, words: int, hasher: WordHasher) -> Iterator[list[np.ndarray]]:
    """The sorted shingle hashes of the texts of a column, about ``SLICE_BYTES`` of text at a time."""
    data, offsets = text_bytes(column)
    for a, b in pieces(offsets, SLICE_BYTES):
        yield shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words, hasher)


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most common shingles, ``KNOWN_COMMON`` at most, and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), {}, 0

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([*held.values(), np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= COMMON
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        for batch in batches:
            for sets in _sets(batch.column(0), words, hasher):
                for found in sets:
                    held[len(found), int(found.sum())] = found  # Equal texts count once.
                size += sum(map(len, sets))
                if size > COUNTED_SHINGLES:
                    yield report()
                    held, size = {}, 0
        yield report()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(KNOWN_COMMON).toArrow()
    found, counts = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(found)
    return found[order], counts[order]


@lru_cache(maxsize=4)
def class_bits(similarity: int, largest: int) -> np.ndarray:
    """For each set size, the number of hash bits that tell its classes; 0 where only equal sets are similar.

    A set of n shingles differs from a similar one, of its size or larger, in
    n (100 - s) / s shingles at most. There are at least half as many classes again.
    """
    differing = np.arange(largest + 1) * (100 - similarity) // similarity
    return np.where(differing > 0, np.ceil(np.log2(1.5 * (differing + 1))), 0).astype(np.int64)


def region_keys(shingles: np.ndarray, similarity: int, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the regions of one set of sorted shingle hashes, by the known counts of common shingles."""
    n, keys = len(shingles), [np.zeros(0, np.uint64)]
    differing = n * (100 - similarity) // similarity
    if not differing:
        return keys[0]
    known = np.zeros(n, np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        known = np.where(common[at] == shingles, counts[at], 0)
    mixed = mix(shingles)
    all_bits = class_bits(similarity, 1 << max(12, n.bit_length()))
    for bits in np.unique(all_bits[-(-n * similarity // 100):n + 1]):
        if not bits:
            continue
        part = shingles >> np.uint64(64 - bits)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        own = np.uint64(int(bits) * 0x9E3779B97F4A7C15 % 2**64)
        found = mix(np.add.reduceat(mixed, starts) + part[starts] * np.uint64(0xD6E8FEB86659FD93) + own)
        if len(starts) > differing:
            sizes = np.diff(starts, append=n)
            keys.append(found[np.lexsort((found, -sizes, np.minimum.reduceat(known, starts)))[:differing + 1]])
        else:  # Two such sets might agree on empty classes only.
            empty = np.setdiff1d(np.arange(1 << int(bits), dtype=np.uint64), part[starts])
            keys += [found, mix(mix(empty) + own)]
    return np.concatenate(keys)


def shingle_summary(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, regions``: size and 128-bit hash of the shingle set, and region keys.

    Of equal sets that one task meets, only the first with an id gets its region keys.
    """
    known = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, met = WordHasher(), set()
        for batch in batches:
            ids = iter(batch.column(0).is_valid().to_pylist())
            sizes, sums, keys = [], [], []
            for sets in _sets(batch.column(1), words, hasher):
                for found in sets:
                    mixed = mix(found)
                    both = (int(mixed.sum()), int(mix(mixed).sum()))
                    new = next(ids) and both not in met
                    sizes.append(len(found))
                    sums.append(both)
                    keys.append(region_keys(found, similarity, *known.value) if new else found[:0])
                    if new and len(met) < 1_000_000:
                        met.add(both)
            halves = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), _lists(keys)],
                                             names=["doc_id", "n_shingles", "set_a", "set_b", "regions"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long, regions array<long>")


def repeated_keys(lists: DataFrame) -> tuple[DataFrame, int]:
    """What the keys that occur more than once in ``regions`` begin with (``start``), and how many bits that is.

    Tasks send the keys in packed form, 4 bytes each, by their first bits, and
    of equal keys that they hold together two at most. Few other keys begin alike.
    """
    total = lists.agg(F.sum(F.size("regions"))).first()[0] or 0
    bits = max(1, (total // KEYS_TOGETHER).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            keys = np.sort(np.concatenate([*held, np.zeros(0, np.uint64)]) >> np.uint64(32 - bits))
            keys = keys[np.append(np.ones(min(len(keys), 2), bool), keys[2:] != keys[:-2])]
            part = (keys >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(keys) else np.zeros(0, np.int64)
            low = keys.astype(np.uint32)
            return pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array([x.tobytes() for x in np.split(low, starts[1:])][:len(starts)], pa.binary())],
                                              names=["part", "keys"])

        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy().view(np.uint64))
            size += len(held[-1])
            if size > KEYS_TOGETHER:
                yield packed()
                held, size = [], 0
        yield packed()

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32))
        again = np.unique(keys[1:][keys[1:] == keys[:-1]])
        return pa.table({"start": again.astype(np.int64) + (table["part"][0].as_py() << 32)})

    return lists.select("regions").mapInArrow(pack, "part int, keys binary").groupBy("part").applyInArrow(repeated, "start long"), bits + 32


def pivot_regions(members: DataFrame) -> DataFrame:
    """``pivot, node``: regions (``region, node``) under the smallest of their documents, those with the same one merged."""
    pivots = members.groupBy("region").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    return members.join(pivots.select("region", "pivot"), "region").where("node != pivot").select("pivot", "node").distinct()


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``pivot, node``, a written table, with the ``text`` of the node.

    Up to ``BROADCAST_ROWS`` pairs go to the texts, which are then shuffled
    only once, to their pivots; beyond that Spark shuffles them here too.
    """
    nodes = docs.select(F.col("doc_id").alias("node"), "text")
    if pairs.count() <= BROADCAST_ROWS:
        return nodes.join(F.broadcast(pairs), "node")
    return keep_matching(nodes, written(pairs.select("node").distinct()), ["node"]).join(pairs, "node")


def compared(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Pairs ``pivot, node`` with ``n``, the size of the document's set, ``shared`` and ``joint``, the sizes of the
    intersection and the union, and ``differing``, the shingles that only one of the two has.

    Texts go to the pivots, since they take less room than their shingles.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            pivots = batch.column(3).dictionary_encode()
            of_pivots = [found for sets in _sets(pivots.dictionary, words, hasher) for found in sets]
            which, at = pivots.indices.to_numpy(), 0
            for sets in _sets(batch.column(2), words, hasher):
                others = [of_pivots[i] for i in which[at:at + len(sets)]]
                differing = [np.setxor1d(x, y, assume_unique=True) for x, y in zip(sets, others)]
                n, total, apart = (np.array([len(x) for x in part], np.int64) for part in (sets, others, differing))
                total += n
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, len(sets)) for i in (0, 1)), pa.array(n),
                     pa.array((total - apart) // 2), pa.array((total + apart) // 2), _lists(differing)],
                    names=["pivot", "node", "n", "shared", "joint", "differing"])
                at += len(sets)

    pivots = keep_matching(docs, written(pairs.select(F.col("pivot").alias("doc_id")).distinct()), ["doc_id"])
    both = (with_texts(pairs, docs)
            .join(pivots.select(F.col("doc_id").alias("pivot"), F.col("text").alias("of_pivot")), "pivot"))
    return both.select("pivot", "node", "text", "of_pivot").mapInArrow(
        compare, "pivot long, node long, n long, shared long, joint long, differing array<long>")


def spanning_links(n: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links between similar documents, as positions: enough of them to connect all documents that links connect.

    ``n`` are the sizes of the documents' shingle sets, ``sets`` what tells
    each from one common pivot. Two documents differ in just the shingles that
    are in one of their two entries and not in the other.
    """
    size = np.array([len(s) for s in sets], np.int64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, often = np.repeat(np.arange(len(sets)), size), counts > 1
    number = np.cumsum(often) - 1
    owner, column = owner[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    differing = size[:, None] + size[None, :] - 2 * shared.astype(np.int64)
    total = n[:, None] + n[None, :]
    linked = (total - differing) * 100 >= (total + differing) * similarity
    links, new = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not new[root]:
            continue
        new[root], waiting = False, [root]
        while waiting:
            x = waiting.pop()
            found = np.flatnonzero(linked[x] & new)
            new[found] = False
            waiting.extend(found.tolist())
            links.extend((x, y) for y in found.tolist())
    return links


def in_rings(near: DataFrame, similarity: int) -> DataFrame:
    """Compared documents in each of their two rings: ``region``, and whether the ring is their ``own``."""
    ring = F.floor((1 - F.col("shared") / F.col("joint")) / ((100 - similarity) / 100 + 1e-9))
    return near.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "region", F.xxhash64("pivot", F.when(F.col("own"), ring).otherwise(ring + 1)))


def block_links(near: DataFrame, regions: DataFrame, similarity: int) -> DataFrame:
    """Links ``a, b`` within each of the ``regions`` (``region, blocks``, a written table), found by joining its documents block by block.

    The regions go to the documents, as there are far fewer of them, so what tells documents apart is shuffled only once.
    """
    if regions.count() <= BROADCAST_ROWS:
        regions = F.broadcast(regions)
    dealt = in_rings(near, similarity).join(regions, "region").withColumn("mine", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("region", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "node", "n", "differing")

    def join(block: pa.Table) -> pa.Table:
        nodes, lists = block["node"].to_numpy(), block["differing"].combine_chunks()
        found = spanning_links(block["n"].to_numpy().astype(np.int64), [row.values.to_numpy() for row in lists], similarity)
        pairs = nodes[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("region", "i", "j").applyInArrow(join, "a long, b long")


def linked_documents(members: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Components of linked documents (``node, component``) from the members of all regions (``region, node``)."""
    regions = written(pivot_regions(members))
    near = written(compared(regions, docs, words))
    links = near.where(F.col("shared") * 100 >= F.col("joint") * similarity).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    components = connected_components(links)

    component = F.coalesce("component", "node")
    light = near.select("pivot", "node", "shared", "joint", F.size("differing").alias("size")).join(components, "node", "left")
    found = in_rings(light, similarity).groupBy("region").agg(
        F.min(component).alias("low"), F.max(component).alias("high"), F.max("own").alias("needed"),
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    unsettled = written(found.where("needed AND low < high").select("region", "blocks"))
    more = written(block_links(near, unsettled, similarity))
    return components if more.isEmpty() else connected_components(links.union(more))


def similar_documents(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Groups of documents (``doc_id, text``) linked by a Jaccard similarity of ``similarity`` percent or more.

    Words are parted by white space and A-Z count as a-z. A text with fewer
    than ``words`` words has one shingle, one without words has none and is
    linked with nothing. Returns a row per row: ``doc_id, n_shingles,
    component_id``, the smallest id that links lead to. A row without an id
    joins the group of an equal set, if there is one.
    """
    described, delete = written_for_now(shingle_summary(docs, words, similarity))
    documents = written(described.drop("regions"))
    same = (documents.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")).where("size > 1"))
    copies = written(same.drop("size"))

    # Most keys occur once and lead nowhere.
    starts, bits = repeated_keys(described)
    keyed = described.select(F.explode("regions").alias("region"), "doc_id", "set_a", "set_b").withColumn("start", F.shiftrightunsigned("region", 64 - bits))
    members = keep_matching(keyed, written(starts), ["start"]).join(copies, ["set_a", "set_b"], "left")
    members = written(members.select("region", F.coalesce("first_id", "doc_id").alias("node")))
    delete()
    components = linked_documents(members, docs, words, similarity)

    # All three are written tables, so Spark can split the rows of a large group over several tasks.
    grouped = documents.select("doc_id", "n_shingles", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left")
    grouped = grouped.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")).otherwise(F.col("doc_id")).alias("node"))
    return grouped.join(components, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_documents(texts(read_documents(spark, folder)), words=3, similarity=90)
