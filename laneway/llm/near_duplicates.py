"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the weighted set of its five-word shingles.  Every shingle sends a Poisson stream of
arrivals, as fast as its weight, to random registers; the first arrival in a register wins, and a
document stops when no later arrival can win.  Two signatures agree in a register with the
probability Jaccard similarity of the documents.  Documents that agree in a whole band of registers
are candidates; a pair is linked when the exact Jaccard similarity of its shingles is high enough.

Groups of copies may be very large, so pairs within a bucket are never listed.  Equal texts are one
node.  In each bucket all others are compared with one leader, which settles groups of copies.
Buckets that still hold several classes go on with a bounded number of leaders, which joins most of
a large family.  In what then remains mixed, texts outside a bucket's largest class are compared
with all others a block at a time inside a task, and only classes found to be linked come out.
Texts are skipped only where too few of their shingles occur in any other remaining text, so no
possible link between two classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches, split_join, spread_join
from laneway.llm.graphs import components
from laneway.llm.text import BYTE_CODES, Chunk, chunks, mix, prefix_sums, span_hashes, tokens, unit
from laneway.session import new_run_dir, remove_own_path

WORDS = 5
SIMILARITY = 0.8

BANDS = 24
BAND_SIZE = 5
REGISTERS = BANDS * BAND_SIZE

#: Texts of a mixed bucket that all its others are compared with in the second step, about.
LEADERS = 16

#: Hash values in the broadcast filter of needed nodes, eight bytes each.
FILTER_VALUES = 1 << 20

#: Shingles and texts of a block in the last step, about.
BLOCK_SHINGLES, BLOCK_TEXTS = 1 << 14, 128

_OWNER = np.uint64(44)  # bits of a shingle's hash kept beside the document's number


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document: hash and document; and a hash of each document's words.

    A document of fewer than five words is one shingle.
    """
    found = tokens(chunk)
    sums = prefix_sums(span_hashes(prefix_sums(BYTE_CODES[chunk.data]), found.starts, found.ends))
    whole = span_hashes(sums, found.bounds[:-1], found.bounds[1:])
    sizes = np.diff(found.bounds)
    owners = found.owners()
    first = np.arange(len(owners))
    first = first[found.bounds[owners + 1] - first >= np.minimum(WORDS, sizes)[owners]]
    last = np.minimum(first + WORDS, found.bounds[owners[first] + 1])
    hashes = span_hashes(sums, first, last) & ((np.uint64(1) << _OWNER) - np.uint64(1))
    keys = np.unique(hashes | owners[first].astype(np.uint64) << _OWNER)
    return keys & ((np.uint64(1) << _OWNER) - np.uint64(1)), (keys >> _OWNER).astype(np.int64), whole


def signatures(hashes: np.ndarray, owners: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash registers of each document: the shingle whose arrival came first."""
    times = np.full(rows * REGISTERS, np.inf)
    winners = np.zeros(rows * REGISTERS, np.uint64)
    size = np.bincount(owners, minlength=rows)
    clock, drawn = np.zeros(len(hashes)), np.zeros(len(hashes), np.int64)
    while len(hashes):
        # Small documents draw several arrivals of each shingle at a time.
        times_each = np.maximum(1, 3 * REGISTERS // np.maximum(1, size))[owners]
        at = np.repeat(np.arange(len(hashes)), times_each)
        ends = np.cumsum(times_each)
        number = np.arange(len(at)) - (ends - times_each)[at] + drawn[at]
        draw = mix(hashes[at] + mix(number.astype(np.uint64)))
        passed = np.cumsum(-np.log(unit(draw)) / weights[at])
        arrival = passed - np.append(0, passed)[ends - times_each][at] + clock[at]
        register = owners[at] * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, register, arrival)
        won = arrival == times[register]
        winners[register[won]] = hashes[at[won]]
        clock, drawn = arrival[ends - 1], drawn + times_each
        live = clock < times.reshape(rows, REGISTERS).max(axis=1)[owners]
        hashes, owners, weights, clock, drawn = (x[live] for x in (hashes, owners, weights, clock, drawn))
    return winners.reshape(rows, REGISTERS)


def sketches(docs: DataFrame) -> DataFrame:
    """Node (a hash of the words), bucket of each band and sorted shingles of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(REGISTERS, dtype=np.uint64))
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                hashes, owners, whole = shingles(chunk)
                # All shingles weigh the same, as in the similarity that links texts in the end.
                registers = signatures(hashes, owners, np.ones(len(hashes)), chunk.rows)
                buckets = mix(registers + salt).reshape(chunk.rows, BANDS, BAND_SIZE).sum(axis=2, dtype=np.uint64)
                filled = np.bincount(owners, minlength=chunk.rows) > 0
                buckets = mix(buckets[filled])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(filled)) * BANDS, pa.int32()), pa.array(buckets.view(np.int64).ravel())
                )
                cuts = np.searchsorted(owners, np.arange(chunk.rows + 1))
                short = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                sets = pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                rows = batch.column(0).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(whole.view(np.int64)), bands, sets], ["doc_id", "node", "buckets", "shingles"]
                )

    return map_batches(
        docs.select("doc_id", "text"), sketch, "doc_id long, node long, buckets array<long>, shingles binary"
    )


def shingle_sets(nodes: DataFrame, sketched: DataFrame) -> DataFrame:
    """The shingles of the given nodes, and of few others, one row per node: node, set.

    A semi-join on hash values keeps most unneeded sets out of the shuffle while fewer nodes are
    needed than there are values; their number bounds what is broadcast.
    """
    part = F.pmod(F.xxhash64("node"), F.lit(FILTER_VALUES))
    needed = F.broadcast(nodes.select(part.alias("part")).distinct())
    wanted = sketched.select("node", "shingles", part.alias("part")).join(needed, "part", "left_semi")
    return wanted.groupBy("node").agg(F.first("shingles").alias("set"))


def shared_shingles(nodes: DataFrame, sketched: DataFrame) -> DataFrame:
    """For each of the distinct nodes, its number of shingles, size, and how many another of them has, shared."""
    sets = shingle_sets(nodes, sketched).join(nodes, "node", "left_semi")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.divide(pc.binary_length(batch.column(1)), 4).to_numpy()
            shingle = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(np.int64)
            owner = np.repeat(batch.column(0).to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(shingle)], ["node", "shingle"])

    listed = map_batches(sets, spell, "node long, shingle long")
    alone = listed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    alone = alone.groupBy("node").agg(F.count("*").alias("alone"))
    sizes = sets.select("node", (F.octet_length("set") / 4).cast("long").alias("size"))
    return sizes.join(alone, "node", "left").select("node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


def similar(pairs: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have the wanted Jaccard similarity."""
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), sketched)
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("right"))
    both = split_join(pairs, right, "b", by="a").join(left, "a")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint32) for side in (left, right))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    kept.append(False)
                    continue
                merged = np.concatenate([x, y])
                merged.sort(kind="stable")
                shared = np.count_nonzero(merged[1:] == merged[:-1])
                kept.append(shared >= similarity * (len(merged) - shared))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return map_batches(both.select("a", "b", "left", "right"), verify, "a long, b long")


def mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (node, bucket) of buckets with several classes.

    Adds each one's label, and the bucket's number of members and the label of its largest class, main.
    """
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = classes.groupBy("bucket").agg(
        F.sum("n").alias("members"), F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("classes")
    )
    return spread_join(labelled, mixed.where("classes > 1").drop("classes"), "bucket", by="node")


def blocks(texts: DataFrame, name: str) -> DataFrame:
    """Packs the texts (bucket, node, label, set) of each bucket into blocks of bounded size: bucket, ``name``_block, ``name``."""
    size = F.octet_length("set") / 4
    needed = texts.groupBy("bucket").agg(
        F.ceil(F.greatest(F.sum(size) / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks")
    )
    dealt = spread_join(texts, needed.withColumn("blocks", F.greatest("blocks", F.lit(1))), "bucket", by="node")
    block = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).alias(f"{name}_block")
    return dealt.groupBy("bucket", block).agg(F.collect_list(F.struct("label", "set")).alias(name))


def linked_classes(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of labels with similar texts in one bucket, for texts (bucket, node, label, main, set)."""
    columns = ["bucket", "node", "label", "set"]
    strays = blocks(texts.where("label <> main").select(columns), "strays")
    met = spread_join(blocks(texts.select(columns), "others"), strays, "bucket", by="others_block")

    def unpack(texts: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        labels, sets = texts.values.flatten()
        sizes = pc.divide(pc.binary_length(sets), 4).to_numpy()
        words = np.frombuffer(b"".join(sets.to_pylist()), np.uint32)
        return labels.to_numpy(), sizes, words, np.repeat(np.arange(len(sizes)), sizes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for left, right in zip(batch.column(0), batch.column(1)):
                (a, a_size, a_words, a_owner), (b, b_size, b_words, b_owner) = unpack(left), unpack(right)
                common = np.intersect1d(a_words, b_words)
                if not len(common):
                    continue
                tables = []
                for labels, words, owner in ((a, a_words, a_owner), (b, b_words, b_owner)):
                    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
                    hit = common[at] == words
                    table = np.zeros((len(labels), len(common)), np.float32)
                    table[owner[hit], at[hit]] = 1
                    tables.append(table)
                shared = tables[0] @ tables[1].T
                alike = shared >= similarity * (a_size[:, None] + b_size - shared.astype(np.float64))
                x, y = np.nonzero(alike & (a[:, None] != b))
                found.append(np.unique(np.stack([np.minimum(a[x], b[y]), np.maximum(a[x], b[y])], axis=1), axis=0))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return map_batches(met.select("strays", "others"), compare, "a long, b long").distinct()


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: columns doc_id and class_id, the smallest doc_id of the class.

    Documents are in one class when a chain of links of at least ``similarity`` joins them.  Texts
    with the same words are equal whatever their white space; so are all null and empty ones.  One
    row per input row; rows without an id belong to the class of their text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def kept(rows: DataFrame, name: str, *done: str) -> DataFrame:
        """Writes a step, and removes earlier ones that nothing needs any more."""
        rows.write.parquet(f"{folder}/{name}")
        for step in done:
            remove_own_path(spark, f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = kept(sketches(docs), "sketches")
    listed = sketched.select("node", F.explode("buckets").alias("bucket"))
    leaders = listed.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("last"), F.count("*").alias("n"))
    leaders = kept(leaders.where(F.col("lead") < F.col("last")).drop("last"), "leaders")
    members = split_join(listed, leaders.drop("n"), "bucket", by="node", counts=leaders)
    members = kept(members.distinct(), "members-0", "leaders")
    pairs = members.where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct()
    links = kept(similar(kept(pairs, "pairs-0"), sketched, similarity), "links-0", "pairs-0")
    labels = kept(components(links, f"{folder}/components-0"), "labels-0", "components-0")

    # The same texts lead in all their buckets as far as possible, and a pair is made in the first bucket it shares.
    buckets = F.collect_list("bucket").over(Window.partitionBy("node"))
    place = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20))
    members = mixed_buckets(members.where("node <> lead").drop("lead"), labels)
    members = kept(members.withColumn("leads", place * F.col("members") < LEADERS << 20), "members-1", "members-0", "labels-0")
    ahead = members.where("leads").select(
        "bucket", F.col("node").alias("lead"), F.col("label").alias("lead_label"), buckets.alias("lead_buckets")
    )
    met = spread_join(members.withColumn("buckets", buckets), ahead, "bucket", by="node").where(
        "label <> lead_label and bucket = array_min(array_intersect(buckets, lead_buckets))"
    )
    pairs = met.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()
    links = links.unionByName(kept(similar(kept(pairs, "pairs-1"), sketched, similarity), "links-1", "pairs-1"))
    labels = kept(components(links, f"{folder}/components-1"), "labels-1", "components-1")

    members = kept(mixed_buckets(members.where("not leads").select("node", "bucket"), labels), "members-2", "members-1", "labels-1")
    bounds = shared_shingles(members.select("node").distinct(), sketched)
    possible = kept(bounds.where(F.col("shared") >= similarity * F.col("size")).select("node"), "possible")
    sets = shingle_sets(possible, sketched).join(possible, "node", "left_semi")
    texts = kept(members.join(sets, "node"), "texts")
    links = links.unionByName(kept(linked_classes(texts, similarity), "links-2", "texts", "possible", "members-2"))
    labels = kept(components(links, f"{folder}/components-2"), "labels-2", "components-2")

    # A text that stands alone is its own class; only the others take part in the joins by class and by text.
    texts = sketched.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).join(labels, "node", "left")
    texts = kept(texts.where("n > 1 or label is not null").withColumn("label", F.coalesce("label", "node")), "repeated")
    firsts = texts.groupBy("label").agg(F.min("first").alias("class_id"))
    classes = kept(split_join(texts, firsts, "label", by="node").select("node", "n", "class_id"), "classes")
    rows = sketched.select("doc_id", "node")
    found = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    out = split_join(rows, classes, "node", by="doc_id", counts=classes, how="left").withColumn("class_id", found)
    out = kept(out.select("doc_id", "class_id"), "result")
    for name in ("sketches", "repeated", "classes", "links-0", "links-1", "links-2", "labels-2"):
        remove_own_path(spark, f"{folder}/{name}")
    return out
