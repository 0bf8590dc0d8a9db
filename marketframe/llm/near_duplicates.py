"""Near-duplicate texts by Jaccard similarity of word shingles, with MinHash trees.

1. Texts with the same words are copies; one of them stands for all.
2. Every text gets a label in each of several trees: a row of MinHash values.
   Two texts meet in a tree if their labels share a prefix.  Its length is
   worked out beforehand: the longest with which texts of just the wanted
   similarity still meet somewhere with the wanted recall.
3. Trees in which the same texts meet are compared once.  The shingle sets of
   texts that met are compared exactly; a pair counts in its first common tree
   only.  Large meetings are cut into blocks, and each pair of blocks is a task
   of its own.  Links are counted where they are found, never listed.
4. Linked texts form classes, named by their smallest id.

Shingles are runs of five words; a shorter text is one shingle.  Texts without
words link to nothing.  Rows without an id take no part and have no class.
Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.words import NOT_BLANK, find_words, hash_windows, hash_words, mix, text_blocks, window_owners
from marketframe.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
LABEL_LENGTH = 8
TARGET_RECALL = 0.995
BLOCK_TEXTS = 512
_ROWS_PER_TASK_GROUP = 1000


def prefix_length(similarity: float, trees: int = TREES, longest: int = LABEL_LENGTH, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which texts of this similarity meet in some tree with the wanted recall."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def _shingles(block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """Owner and hash of every shingle, the hash of each whole text, and the words of a block."""
    words = find_words(block, NOT_BLANK)
    hashes = hash_words(block.data, words)
    owner, at = window_owners(words.bounds, size)
    windows = hash_windows(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(words.bounds)
    # Hash of a whole text: its words' hashes, each turned by its position, summed.
    position = (np.arange(len(hashes)) - np.repeat(words.bounds[:-1], counts)).astype(np.uint64)
    whole = np.zeros((2, len(counts)), np.uint64)
    filled = counts > 0
    for i, base in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
        turned = mix(hashes + (position + np.uint64(1)) * np.uint64(base))
        if len(turned):
            whole[i, filled] = np.add.reduceat(turned, words.bounds[:-1][filled])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        owner, windows = np.r_[owner, short], np.r_[windows, whole[0, short]]
        order = np.argsort(owner, kind="stable")
        owner, windows = owner[order], windows[order]
    return owner, windows, whole, counts


def _sign(texts: DataFrame, trees: int, length: int, size: int) -> DataFrame:
    """Add ``words_key``, equal for copies only, and ``labels``, the hashed prefix of each tree; both null without words."""
    random = np.random.default_rng(7)
    turns = random.integers(0, 1 << 63, (trees * length, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, labels = [], []
        for block in text_blocks(batch.column(batch.schema.get_field_index("text"))):
            owner, windows, whole, counts = _shingles(block, size)
            filled = np.flatnonzero(counts)
            first = np.searchsorted(owner, filled)
            prefix = np.zeros((trees, len(filled)), np.uint64)
            if len(filled):
                for i, (turn, factor) in enumerate(turns):
                    least = np.minimum.reduceat((windows ^ turn) * factor, first)
                    prefix[i // length] = mix(prefix[i // length] + least)
            of = iter(prefix.T.view(np.int64).tolist())
            for i, n in enumerate(counts):
                keys.append(whole[:, i].tobytes() if n else None)
                labels.append(next(of) if n else None)
        return [pa.array(keys, pa.binary()), pa.array(labels, pa.list_(pa.int64()))]

    return append_columns(texts, {"words_key": "binary", "labels": "array<long>"}, compute)


def _meetings(classes: DataFrame) -> DataFrame:
    """For each text the distinct meetings it takes part in: ``meeting``, its blocks ``low`` and ``high``, and ``tree``."""
    placed = classes.select("node", F.posexplode("labels").alias("tree", "label"))
    shared = placed.groupBy("tree", "label").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    met = (placed.join(shared, ["tree", "label"]).withColumn("meeting", F.xxhash64("members", "n"))
           .groupBy("node", "meeting").agg(F.min("tree").alias("tree"), F.first("n").alias("n")))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return met.select("node", "meeting", "tree", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "node", "meeting", "tree", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")


def _count_links(nodes: np.ndarray, copies: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], own: np.ndarray,
                 tree: int, across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Per text of one meeting: the documents it links to, and the smallest text of those it is tied to here."""
    sizes = np.array([len(s) for s in sets])
    _, index = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    held = np.zeros(index.max() + 1, dtype=bool)
    links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(nodes) - 1):
        same = labels[i + 1:] == labels[i]
        wanted = same[:, tree] & (same.argmax(axis=1) == tree) & (nodes[i + 1:] != nodes[i])
        if across:
            wanted &= own[i + 1:] != own[i]
        if not wanted.any():
            continue
        mine = index[starts[i]: starts[i] + sizes[i]]
        held[mine] = True
        common = np.add.reduceat(held[index[starts[i + 1]:]].astype(np.int64), starts[i + 1:] - starts[i + 1])
        held[mine] = False
        near = np.flatnonzero(wanted & (common >= similarity * (sizes[i] + sizes[i + 1:] - common) - 1e-9)) + i + 1
        links[i] += copies[near].sum()
        links[near] += copies[i]
        for j in near:
            a, b = top(i), top(j)
            if a != b:
                low, high = (a, b) if nodes[a] < nodes[b] else (b, a)
                root[high] = low
    return links, nodes[[top(i) for i in range(len(nodes))]]


def _links(texts: DataFrame, classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """Exactly checked links of the texts that meet: ``node``, ``links`` and ``root`` per meeting."""
    spark = texts.sparkSession
    path = new_work_dir(spark, "meetings")
    _meetings(classes).write.parquet(path)
    meetings = spark.read.parquet(path)
    groups = max(1, -(-meetings.count() // _ROWS_PER_TASK_GROUP))
    places = meetings.groupBy("node").agg(F.collect_list(F.struct("meeting", "tree", "low", "high", "own")).alias("places"))
    wanted = classes.join(places, "node")
    joined = texts.join(wanted, texts["id"] == wanted["node"]).select("node", "text", "copies", "labels", "words_key", "places")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                owner, windows, whole, _ = _shingles(block, size)
                cuts = np.searchsorted(owner, np.arange(len(block.offsets)))
                rows = []
                for i, (node, copies, labels, key, places) in enumerate(
                        zip(*[batch.column(c).slice(block.first, len(cuts) - 1).to_pylist() for c in (0, 2, 3, 4, 5)])):
                    if whole[:, i].tobytes() == key:  # else another row with this id
                        shingles = np.unique(windows[cuts[i]: cuts[i + 1]]).tobytes()
                        labels = np.array(labels, np.int64).tobytes()
                        rows += [(p["meeting"], p["tree"], p["low"], p["high"], p["own"], node, copies, labels, shingles) for p in places]
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = pa.string() if dict(classes.dtypes)["node"] == "string" else pa.int64()
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), id_type, pa.int64(), pa.binary(), pa.binary()]
    names = ["meeting", "tree", "low", "high", "own", "node", "copies", "labels", "shingles"]
    node = dict(classes.dtypes)["node"]
    sets = joined.mapInArrow(spread, f"meeting long, tree int, low int, high int, own int, node {node}, copies long, labels binary, shingles binary")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("meeting", "low", "high", "node")])
        keys = np.stack([rows[c].to_numpy() for c in ("meeting", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        found = [[], [], []]
        nodes = np.array(rows["node"].to_pylist())
        for s, e in zip(cuts, np.r_[cuts[1:], rows.num_rows]):
            if e - s < 2:
                continue
            part = rows.slice(s, e - s)
            labels = np.frombuffer(b"".join(part["labels"].to_pylist()), np.int64).reshape(e - s, -1)
            sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
            links, roots = _count_links(nodes[s:e], part["copies"].to_numpy(), labels, sets, part["own"].to_numpy(),
                                        int(part["tree"][0].as_py()), bool(keys[1, s] != keys[2, s]), similarity)
            linked = links > 0
            for column, values in zip(found, (nodes[s:e][linked], links[linked], roots[linked])):
                column += values.tolist()
        return pa.table({"node": pa.array(found[0], id_type), "links": pa.array(found[1], pa.int64()), "root": pa.array(found[2], id_type)})

    share = F.pmod(F.xxhash64("meeting", "low", "high"), F.lit(groups))
    return sets.withColumn("share", share).groupBy("share").applyInArrow(
        lambda rows: compare(rows.drop_columns("share")), f"node {node}, links long, root {node}")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for edges ``a``, ``b``; nodes without edges are left out.

    Each round ties every larger neighbour to the smallest one, then every node to its smallest; each is written to the
    session's shared folder.  The number of rounds follows the logarithm of the longest path.
    """
    spark = edges.sparkSession

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        around = pairs.union(pairs.select("b", "a")) if large else pairs
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.join(least, "a").where("b > a" if large else "b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return (moved if large else moved.union(own)).where("a != b").distinct()

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "components")
        pairs.write.parquet(path)
        out = spark.read.schema(pairs.schema).parquet(path)
        return out, tuple(out.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = written(ordered)
    while True:
        # Larger neighbours first, then each node's own smaller ones.
        large = star(pairs, True)
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        pairs, new = written(star(large, False))
        if new == state:
            break
        state = new
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def near_duplicate_classes(texts: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                           shingle_words: int = SHINGLE_WORDS, trees: int = TREES, recall: float = TARGET_RECALL) -> DataFrame:
    """Per row: its id, ``class_id`` (the smallest id of its class), ``n_links`` (similar documents) and ``n_copies``."""
    spark = texts.sparkSession
    texts = texts.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed_path, classes_path, links_path = (new_work_dir(spark, name) for name in ("signatures", "copies", "links"))
    _sign(texts, trees, prefix_length(similarity, trees, recall=recall), shingle_words).drop("text").write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)

    with_words = signed.where("words_key is not null and id is not null")
    with_words.groupBy("words_key").agg(F.min("id").alias("node"), F.count_distinct("id").alias("copies"), F.first("labels").alias("labels")
                                        ).write.parquet(classes_path)
    classes = spark.read.parquet(classes_path)
    _links(texts, classes, similarity, shingle_words).write.parquet(links_path)
    links = spark.read.parquet(links_path)

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (classes.select("words_key", "node", "copies")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("words_key", "copies", F.coalesce("component", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return signed.select("id", "words_key").join(named, "words_key", "left").select(
        F.col("id").alias(doc_id),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull() & F.col("copies").isNotNull(), F.col("links") + F.col("copies") - 1).otherwise(0).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("copies", F.lit(1))).otherwise(1).cast("long").alias("n_copies"))


def keep_one_of_each_class(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id; columns unchanged."""
    classes = near_duplicate_classes(documents, doc_id, text)
    extra = classes.where(F.col("class_id") != F.col(doc_id)).select(doc_id).distinct()
    return documents.join(extra, doc_id, "left_anti").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
