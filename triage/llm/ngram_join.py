"""Near-duplicate documents by a Jaccard join of their word n-grams.

All n-grams are put in one global order, rare ones first. Two sets can only reach
the threshold if they share one of the first n-grams of both, which a shuffle by
n-gram finds; documents linked by such shared n-grams form candidate groups. Passages
that many documents share can tie unlike documents into large groups, so groups are
then split by all n-grams of their documents. Within a group the whole sets are stored in a prefix tree, frequent n-grams first, so that
near copies share most of their path. A set is compared with all others by one walk
down the tree, which counts the overlap of a shared path once and leaves subtrees
whose remaining n-grams can't reach the threshold any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from triage.llm.columns import per_value
from triage.llm.components import connected_components
from triage.session import run_folder

NGRAM_WORDS = 5
# Sets link when LINK_NUMERATOR of LINK_DENOMINATOR parts of their union are shared.
LINK_NUMERATOR, LINK_DENOMINATOR = 75, 100
BUCKET_BITS = 20
# The sets and n-grams that a block of a large candidate group holds; both bound a task's memory.
BLOCK_SETS, BLOCK_NGRAMS = 4000, 2_000_000
# About so many sets of a large group are in all of its blocks, to tie them together.
HUBS = 64
EXTRA_SHARE = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None, words: int = NGRAM_WORDS) -> np.ndarray:
    """Distinct 48-bit hashes of the n-grams of a text, its A-Z lower-cased.

    A text with fewer words is one n-gram of all of them; one without words has none.
    """
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, (text or "").encode().lower().split())), ">u8").astype(np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    code = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        code = (code ^ hashes[i:i + len(code)]) * MIX
        code ^= code >> np.uint64(29)
    code = np.sort(code >> np.uint64(16))
    return code[np.append(True, code[1:] != code[:-1])]


def needed(size, other):
    """The fewest shared n-grams with which sets of these sizes link."""
    total = LINK_NUMERATOR * (size + other)
    return -(-total // (LINK_NUMERATOR + LINK_DENOMINATOR))


def bucket_ranks(docs: DataFrame) -> np.ndarray:
    """A frequency rank under 2^15 for every hash bucket, from the n-grams of all documents.

    The table has a fixed size. Buckets join n-grams, so the rank is an upper bound
    for most, but any order that is the same for all documents gives the same links.
    """
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [ngrams(t) for t in batch.column(0).slice(at, 256).to_pylist()]
                counts += np.bincount((np.concatenate(found) % np.uint64(size)).astype(np.int64), minlength=size)
        for part in np.array_split(np.flatnonzero(counts), 32):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["bucket", "n"])

    table = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    ranks = np.zeros(size, np.uint64)
    ranks[table["bucket"].to_numpy()] = np.minimum(np.log2(1 + table["n"].to_numpy()) * 700, 32767).astype(np.uint64)
    return ranks


def ordered(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The n-grams as numbers whose order is the global one, rarest first."""
    return np.sort(ranks[(grams % np.uint64(len(ranks))).astype(np.int64)] << np.uint64(48) | grams).astype(np.int64)


class PrefixTree:
    """Ordered sets in a tree whose edges hold runs of n-grams; nodes are numbered level by level."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """``sizes`` count the n-grams that aren't in ``sets`` because no other set has them."""
        vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes, lengths = sizes, np.array([len(s) for s in sets])
        # Reversed: the most frequent n-grams, which near copies share, stand at the root.
        self.sets = [s[::-1] for s in np.split(ids, np.cumsum(lengths)[:-1])]
        self.flags = np.zeros(len(vocabulary), bool)
        self.levels: list[tuple] = []
        runs, start = [], 0
        # Each entry is a node to split: its sets, the n-grams that they share so far, and its parent.
        open_nodes = [(sorted(range(len(sets)), key=lambda i: self.sets[i].astype(">u4").tobytes()), 0, 0)]
        while open_nodes:
            level, below = [], []
            for members, depth, parent in open_nodes:
                first, last = self.sets[members[0]], self.sets[members[-1]]
                size = min(len(first), len(last))
                differ = np.flatnonzero(first[depth:size] != last[depth:size])
                end = depth + int(differ[0]) if len(differ) else size
                runs.append(first[depth:end])
                leaf = [m for m in members if lengths[m] == end]
                level.append((parent, start, start + end - depth, sizes[members].min(), lengths[members].max() - end, leaf))
                start += end - depth
                rest, at = members[len(leaf):], 0
                while at < len(rest):
                    token, to = self.sets[rest[at]][end], at
                    while to < len(rest) and self.sets[rest[to]][end] == token:
                        to += 1
                    below.append((rest[at:to], end, len(level) - 1))
                    at = to
            numbers = [np.array([node[i] for node in level]) for i in range(5)]
            leaves = [(i, m) for i, node in enumerate(level) for m in node[5]]
            self.levels.append((*numbers, np.array(leaves, np.int64).reshape(-1, 2)))
            open_nodes = below
        self.tokens = np.concatenate(runs)

    def linked(self, probe: int) -> np.ndarray:
        """The sets that reach the threshold with set ``probe``, itself included."""
        self.flags[self.sets[probe]] = True
        shared = np.concatenate([[0], np.cumsum(self.flags[self.tokens])])
        self.flags[self.sets[probe]] = False
        size, found, above = self.sizes[probe], [], np.zeros(1, np.int64)
        for parent, start, end, shortest, rest, leaves in self.levels:
            overlap = above[parent] + shared[end] - shared[start]
            overlap[overlap + rest < needed(size, shortest)] = -len(self.tokens)  # stays out of reach below
            if len(leaves):
                enough = overlap[leaves[:, 0]] >= needed(size, self.sizes[leaves[:, 1]])
                found.append(leaves[enough, 1])
            if overlap.max() < 0:
                break
            above = overlap
        return np.concatenate(found) if found else np.array([], np.int64)


def linkable(sets: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sets that may link at all, by number, and their n-grams that others of them share.

    A set that shares too few of its n-grams with all others together links with
    none. Without it others may share too few, so this repeats until nothing changes.
    """
    sizes = np.array([len(s) for s in sets])
    vocabulary, grams = np.unique(np.concatenate(sets), return_inverse=True)
    owner, least = np.repeat(np.arange(len(sets)), sizes), -(-LINK_NUMERATOR * sizes // LINK_DENOMINATOR)
    while True:
        common = np.bincount(grams, minlength=len(vocabulary))[grams] > 1
        enough = np.bincount(owner[common], minlength=len(sets)) >= least
        inside = enough[owner]
        if inside.all():
            numbers = np.unique(owner)
            return numbers, np.split(grams[common], np.searchsorted(owner[common], numbers[1:]))
        grams, owner = grams[inside], owner[inside]


def spanning_links(sets: list[np.ndarray], known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar ones connect.

    The smallest part not yet known to be complete looks for links of its members,
    so the largest part is never searched from. Sets with equal numbers in ``known``
    are connected already and get no links among themselves.
    """
    numbers, shared = linkable(sets)
    if not len(numbers):
        return []
    tree, links = PrefixTree(shared, np.array([len(sets[i]) for i in numbers])), []
    sets = shared
    part = list(range(len(sets))) if known is None else [known[i] for i in numbers]
    members: dict[int, list[int]] = {}
    for i, p in enumerate(part):
        members.setdefault(p, []).append(i)
    todo = {p: list(inside) for p, inside in members.items()}
    while len(todo) > 1:
        here = min(todo, key=lambda p: len(members[p]))
        if not todo[here]:
            del todo[here]
            continue
        probe = todo[here].pop()
        for match in {part[m]: m for m in tree.linked(probe).tolist()}.values():
            here, there = part[probe], part[match]
            if here == there:
                continue
            links.append((probe, match))
            small, large = sorted((here, there), key=lambda p: len(members[p]))
            for m in members[small]:
                part[m] = large
            members[large] += members.pop(small)
            todo[large] = todo.get(large, []) + todo.pop(small, [])
    return [(int(numbers[a]), int(numbers[b])) for a, b in links]


def first_count(size: int) -> int:
    """How many of a set's rarest n-grams to compare: see ``candidate_groups``."""
    return size - -(-LINK_NUMERATOR * size // LINK_DENOMINATOR) + 1 + size // EXTRA_SHARE


def candidate_groups(firsts: DataFrame, folder: str) -> DataFrame:
    """(id, component, n) of the sets that share enough of their first n-grams: firsts(id, n, grams).

    Each set has a twentieth more first n-grams than one shared one would take, so
    linked sets share at least a twentieth of the smaller one. That leaves out most
    sets which only have a passage in common.
    """
    gram = W.partitionBy("gram")
    shared = firsts.select("id", "n", F.explode("grams").alias("gram")).select(
        "id", "n", F.min("id").over(gram).alias("least"), F.max("id").over(gram).alias("most")).filter("least < most")
    counts = shared.groupBy("id", "n", "least").agg(F.count("*").alias("times"))
    counts.write.parquet(f"{folder}/shared")
    counts = firsts.sparkSession.read.parquet(f"{folder}/shared")
    smallest_partner = F.ceil(F.col("n") * LINK_NUMERATOR / LINK_DENOMINATOR)
    enough = counts.groupBy("id", "n").agg(F.sum("times").alias("times")).filter(
        F.col("times") >= 1 + F.floor(smallest_partner / EXTRA_SHARE)).select("id", "n")
    edges = counts.filter("id != least").join(enough.select("id"), "id").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return connected_components(edges).join(enough, "id")


def with_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of blocks that each component is cut into."""
    blocks = groups.groupBy("component").agg(
        F.count("*").alias("sets"), F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_NGRAMS)).alias("blocks"))
    return groups.join(blocks, "component")


def split_groups(texts: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """(id, component, n) of the members(id, n) of candidate groups, in smaller groups that keep all links together.

    Each n-gram ties the sets that have it to the smallest of their ids. A set of n
    n-grams shares at least 3/4 n with any partner. Of its ties the weakest, which
    together stand for less than half of that, can go: a pair that links loses less than
    all of its shared n-grams on both sides together, so a common tie remains.
    """
    spark, gram, own = texts.sparkSession, W.partitionBy("gram"), W.partitionBy("id")
    members.write.parquet(f"{folder}/candidates")
    members = spark.read.parquet(f"{folder}/candidates")
    numbers = per_value(lambda: lambda text: ngrams(text).astype(np.int64), "array<long>")
    ties = texts.join(members, "id").select("id", F.explode(numbers("text")).alias("gram")).select(
        "id", F.min("id").over(gram).alias("least"), F.max("id").over(gram).alias("most")).filter("least < most")
    ties.groupBy("id", "least").agg(F.count("*").alias("times")).join(members, "id").write.parquet(f"{folder}/ties")
    needed_by_all = F.ceil(F.col("n") * LINK_NUMERATOR / LINK_DENOMINATOR)
    weakest_first = own.orderBy("times", "least").rowsBetween(W.unboundedPreceding, W.currentRow)
    strong = spark.read.parquet(f"{folder}/ties").withColumns({
        "total": F.sum("times").over(own), "so_far": F.sum("times").over(weakest_first)}).filter(
        (F.col("total") >= needed_by_all) & (2 * F.col("so_far") >= needed_by_all))
    strong.select("id", "n", "least").write.parquet(f"{folder}/strong")
    strong = spark.read.parquet(f"{folder}/strong")
    edges = strong.filter("id != least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return connected_components(edges).join(strong.select("id", "n").distinct(), "id")


def tree_links(texts: DataFrame, tasks: DataFrame, ranks) -> DataFrame:
    """Links (a, b) between similar texts(id, text) that meet in a task: tasks(id, part, component, low, high).

    Texts of equal ``part`` are known to be connected.
    """

    def link(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_pylist()
        found = spanning_links([ordered(ngrams(t.as_py()), ranks.value) for t in rows.column("text")], rows.column("part").to_pylist())
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()),
                         "b": pa.array([ids[b] for _, b in found], pa.int64())})

    rows = texts.join(tasks, "id").select("id", "text", "part", "component", "low", "high")
    return rows.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")


def group_links(texts: DataFrame, groups: DataFrame, ranks, folder: str) -> DataFrame:
    """Links (a, b) that connect the similar texts(id, text) of each candidate group.

    A group beyond the size of a block is cut into blocks by a hash. A few of its sets
    are in every block, so copies of one text are connected at once. Only sets outside the
    largest connected part are then compared with all blocks, in chunks of a block's size.
    """
    spark, groups = texts.sparkSession, with_blocks(groups)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("sets") / HUBS))) == 0)
    first = groups.select("id", F.col("id").alias("part"), "component", F.lit(0).alias("low"),
                          F.explode(F.when(hub, every).otherwise(F.array(own))).alias("high"))
    tree_links(texts, first, ranks).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    large = groups.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links).withColumnRenamed("component", "part")
    large.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")).write.parquet(f"{folder}/parts")
    large = spark.read.parquet(f"{folder}/parts")
    largest = large.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    large = large.join(largest, "component")
    chunks = large.filter("part != largest").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_NGRAMS)).alias("chunks"))
    chunk_of = F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks"))
    in_block = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda chunk: F.struct(
        chunk.alias("low"), own.alias("high")))
    in_chunk = F.transform(every, lambda block: F.struct(chunk_of.alias("low"), block.alias("high")))
    rest = large.join(chunks, "component").select("id", "part", "component", F.explode(
        F.when(F.col("part") == F.col("largest"), in_block).otherwise(F.array_union(in_block, in_chunk))).alias("task"))
    return links.unionByName(tree_links(texts, rest.select("id", "part", "component", "task.*"), ranks))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each one belongs to: doc_id, n_shingles, component_id.

    Documents link when their sets of 5-word n-grams have a Jaccard similarity of
    0.75 or more; component_id is the smallest doc_id reachable by links. A document
    without words, or with a null text, has no n-grams and links with nothing. Sets
    are compared by 48-bit hashes within pairs.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ngrams")
    docs = docs.select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(bucket_ranks(docs))

    def first_grams(text: str | None) -> dict:
        grams = ordered(ngrams(text), ranks.value)
        return {"n": len(grams), "content": xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1 if len(grams) else None,
                "grams": grams[:first_count(len(grams))]}

    kind = "struct<n:long,content:long,grams:array<long>>"
    docs.select("doc_id", per_value(lambda: first_grams, kind)("text").alias("set")).select("doc_id", "set.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Of documents with equal sets only the first takes part in the join.
    equal = sets.filter("n > 0").groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copies = sets.select("doc_id", "content").join(equal, "content").filter("doc_id != first").select("doc_id", "first")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    firsts = sets.filter("n > 0").join(copies, "doc_id", "left_anti").select(F.col("doc_id").alias("id"), "n", "grams")
    texts = docs.withColumnRenamed("doc_id", "id")
    candidates = candidate_groups(firsts, folder).select("id", "n")
    links = group_links(texts, split_groups(texts, candidates, folder), ranks, folder)
    found = connected_components(links).withColumnRenamed("id", "first")
    rows = sets.select("doc_id", F.col("n").alias("n_shingles")).join(copies, "doc_id", "left")
    rows = rows.withColumn("first", F.coalesce("first", "doc_id")).join(found, "first", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def keep_one_per_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates by ``text``, columns unchanged."""
    others = near_duplicate_groups(docs.select("doc_id", F.col(text).alias("text"))).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
