"""Near-duplicate documents by bottom-k sketches.

A text is the set of its five-word shingles, each hashed once by a single function; its
sketch keeps the smallest hashes.  Inverted lists of the kept values lead to texts that may
be alike, the sketch of the union estimates how alike they are, and the full shingle sets
decide.

Two texts that are alike share many kept values, so they share one even among each text's
rarest values; only those lists are read, which leaves out values of common passages.  A
list is never turned into all its pairs.  First every text is compared with one leader of its
lists, which settles groups of copies.  After that only blocks of texts that are not all
connected yet are compared with each other, each block pair in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import map_batches, read_texts, sent_if_small, stored
from leadflow.llm.components import connected_components
from leadflow.llm.text_arrays import LOWER, MIX, TextSlice, find_words, mixed, text_slices
from leadflow.session import materialize, new_work_dir

WORDS = 5
#: Texts are linked if their common shingles are at least this percentage of all their shingles.
PERCENT = 75
KEPT = 40
#: Sets up to this size are only linked with sets that fit into a sketch as a whole.
WHOLE = KEPT * PERCENT // 100
#: Kept values that two linked larger texts share at least; fewer than one pair in 100,000 does not.
SHARED = 16
#: Pairs below this estimate are not compared; it lies over four deviations below the limit.
LEAST_ESTIMATE = 0.45
#: Texts of a group that are compared at once with as many others.
BLOCK = 400
#: Shingles that are counted at once.
COLUMNS = 4096


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets: list[np.ndarray] = []
    for part in text_slices(column):
        words = find_words(TextSlice(part.first, LOWER[part.data], part.offsets))
        h = words.hashes
        runs = h.copy()
        for k in range(1, WORDS):
            runs[: len(h) - k] = mixed(runs[: len(h) - k] * MIX + h[k:])
        bounds = np.searchsorted(words.rows, np.arange(len(part.offsets))).tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WORDS:
                sets.append(np.unique(runs[a : b - WORDS + 1]))
            else:
                sets.append(np.array([xxhash.xxh64_intdigest(h[a:b])] if b > a else [], "u8"))
    return sets


def sketch_texts(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, sketch) of each row of (doc_id, text_key, text)."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(2))
        # Sign bits are flipped, so that signed numbers sort as the hashes do.
        kept = [(s[:KEPT] ^ np.uint64(1 << 63)).view("i8") for s in sets]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "text_key": batch.column(1),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "sketch": pa.array(kept, pa.list_(pa.int64())),
        })

    return map_batches(texts, sketch, "doc_id long, text_key long, n_shingles long, sketch array<long>")


def needed_overlap(size: Column) -> Column:
    """Kept values that a text of so many shingles shares with any text it is linked with."""
    return F.when(size <= WHOLE, F.ceil(size * PERCENT / 100)).otherwise(SHARED).cast("int")


def rare_values(sketches: DataFrame) -> DataFrame:
    """(text_key, central, read): the lists to read for each text, without lists of one text.

    A text that shares at least ``needed_overlap`` values with another shares one of its
    ``size - needed_overlap + 1`` rarest values with it, ranked alike for all texts.  ``central``
    sums how often its values occur: in a group of copies the original has the highest sum.
    """
    postings = sketches.select("text_key", "n_shingles", F.explode("sketch").alias("value"))
    counts = postings.groupBy("value").count().where("count > 1")
    common = postings.join(counts, "value").groupBy("text_key", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("common")
    )
    size = F.least("n_shingles", F.lit(KEPT)).cast("int")
    unique = size - F.size("common")
    read = F.greatest(size - needed_overlap(F.col("n_shingles")) + 1 - unique, F.lit(0))
    values = F.transform(F.slice("common", F.lit(1), read), lambda c: c["value"])
    central = F.aggregate("common", F.lit(0).cast("long"), lambda n, c: n + c["count"])
    return common.select("text_key", central.alias("central"), values.alias("read")).where(F.size("read") > 0)


def estimated_likeness(a: Column, b: Column) -> Column:
    """Share of the union's smallest hashes that both sketches keep."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def may_be_linked(a: str, b: str) -> Column:
    """Whether sizes and sketches leave it possible that two texts are linked."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    likeness = estimated_likeness(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"))
    return (small * 100 >= large * PERCENT) & (likeness >= LEAST_ESTIMATE)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        return batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    text_a = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(text_a, "a").join(text_b, "b").select("a", "b", "text_a", "text_b")
    return materialize(map_batches(both, compare, "a long, b long"))


def led_groups(lists: DataFrame) -> DataFrame:
    """(leader, text_key): all texts of the lists that a text leads, itself included.

    A list is led by its most central text.  Texts that share a list share its leader, so
    all pairs that may be linked are within these groups.
    """
    rows = lists.select("text_key", "central", F.explode("read").alias("value"))
    leaders = rows.groupBy("value").agg(F.max(F.struct("central", "text_key"))["text_key"].alias("leader"))
    return rows.join(leaders, "value").select("leader", "text_key").distinct()


def leader_pairs(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each text (a) with the leader (b) that it is most like."""
    a, b = sketches.alias("a"), sketches.alias("b")
    pairs = groups.where("text_key <> leader")
    near = pairs.join(a, "text_key").join(b, F.col("leader") == F.col("b.text_key")).where(may_be_linked("a", "b"))
    best = F.max_by("leader", F.struct(estimated_likeness(F.col("a.sketch"), F.col("b.sketch")), F.col("leader")))
    return near.groupBy(pairs["text_key"].alias("a")).agg(best.alias("b"))


def blocks_to_compare(groups: DataFrame, components: DataFrame) -> DataFrame:
    """(leader, low, high, text_key): pairs of blocks of a group that are not all connected yet.

    Connected texts adjoin, so most blocks of a group of copies are connected throughout.
    Blocks are cut from ranges of the sorted rows, so a large group is spread over many tasks.
    """
    placed = groups.join(components.withColumnRenamed("node", "text_key"), "text_key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "text_key"))
    split = placed.groupBy("leader").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    order = ["leader", "component", "text_key"]
    unconnected = placed.join(split.select("leader"), "leader", "left_semi")
    ranges = unconnected.repartitionByRange(*order).sortWithinPartitions(*order)
    # A block is named by the place where it starts; places of one range follow each other.
    place = F.monotonically_increasing_id()
    members = materialize(ranges.withColumn("place", place).withColumn("block", F.col("place") - F.col("place") % BLOCK).drop("place"))
    blocks = members.groupBy("leader", "block").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    low = blocks.select("leader", F.col("block").alias("low"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    high = blocks.select("leader", F.col("block").alias("high"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    connected = (F.col("x1") == F.col("y1")) & (F.col("x2") == F.col("y2")) & (F.col("x1") == F.col("x2"))
    pairs = low.join(high, "leader").where((F.col("low") <= F.col("high")) & ~connected).select("leader", "low", "high")
    either = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return either.join(members.select("leader", "block", "text_key"), ["leader", "block"]).drop("block")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    sizes = [len(s) for s in sets]
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.diag(np.array(sizes, "f4"))
    np.fill_diagonal(common, 0)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [first, first + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), "f4")
        holds[rows[a:b], columns[a:b] - first] = 1
        common += holds @ holds.T
    return common


def linked_in_block(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect all texts of two blocks that are alike, directly or over others."""
    keys = table["text_key"].to_numpy()
    sets = shingle_sets(table["text"].combine_chunks())
    kept = np.array([min(len(s), KEPT) for s in sets])
    # Sketches first: of texts that are linked, at least this many kept values agree.
    estimate = common_counts([s[:KEPT] for s in sets])
    np.fill_diagonal(estimate, 0)
    hopeful = np.flatnonzero((estimate >= LEAST_ESTIMATE * np.minimum.outer(kept, kept)).any(axis=1))
    if not len(hopeful):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    sizes = np.array([len(sets[i]) for i in hopeful])
    common = common_counts([sets[i] for i in hopeful])
    linked = 100 * common >= PERCENT * (np.add.outer(sizes, sizes) - common)
    np.fill_diagonal(linked, True)
    names = np.arange(len(hopeful))
    while True:
        smaller = np.where(linked, names, len(names)).min(axis=1)
        if (smaller == names).all():
            break
        names = smaller
    joined = names != np.arange(len(names))
    return pa.table({"a": pa.array(keys[hopeful[joined]]), "b": pa.array(keys[hopeful[names[joined]]])})


def remaining_links(groups: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of a group that the comparison with leaders has not connected."""
    rows = blocks_to_compare(groups, components).join(texts, "text_key")
    return materialize(rows.groupBy("leader", "low", "high").applyInArrow(linked_in_block, "a long, b long"))


def link_texts(docs: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """(node, component) of all distinct texts that are linked with another."""
    lists = materialize(rare_values(sketches))
    # The texts that share any list are set aside once, for both rounds of comparisons.
    texts = docs.groupBy("text_key").agg(F.first("text").alias("text"))
    texts.join(lists.select("text_key").distinct(), "text_key", "left_semi").write.parquet(folder)
    texts = docs.sparkSession.read.schema("text_key long, text string").parquet(folder)
    groups = materialize(led_groups(lists))
    links = confirm(leader_pairs(groups, sketches), texts)
    more = remaining_links(groups, connected_components(links), texts)
    return connected_components(links.union(more))


def group_near_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that is reachable over links.  Null and empty
    texts have no shingles and are linked with nothing.  Equal texts are linked; rows that
    repeat an id are joined only if their texts are.  Ids that are null are never the
    smallest, unless a whole group lacks ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = materialize(sketch_texts(docs))
    some = rows.where("n_shingles > 0")
    sketches = materialize(some.select("text_key", "n_shingles", "sketch").dropDuplicates(["text_key"]))
    folder = folder or new_work_dir(docs.sparkSession, "near-duplicates") + "/texts"
    linked = link_texts(docs, sketches, folder).withColumnRenamed("node", "text_key")
    smallest = some.groupBy("text_key").agg(F.min("doc_id").alias("first"))
    component = F.coalesce("component", "text_key")
    placed = smallest.join(linked, "text_key", "left").select("text_key", "first", component.alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(firsts, "component").select("text_key", "component_id")
    joined = rows.drop("sketch").join(names, "text_key", "left")
    return joined.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one kept."""
    return group_near_duplicates(read_texts(spark, tables_dir)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def keep_first_of_group(docs: DataFrame, whole: DataFrame | None = None) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    ``whole`` has the texts (doc_id, text) to compare if those of ``docs`` are cut: documents
    that were alike may have lost different parts.  Documents that it lacks stay, and so do
    rows without an id.  Rows that repeat an id stay or go together.
    """
    folder = new_work_dir(docs.sparkSession, "kept-documents")
    texts = docs.select("doc_id", "text")
    if whole is not None:
        ids = sent_if_small(stored(docs.select(F.col("doc_id").alias("id")).distinct(), f"{folder}/ids"))
        found = whole.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
        texts = stored(found, f"{folder}/whole")
    groups = group_near_duplicates(texts).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("gone"))
    gone = groups.agg(F.min(F.col("doc_id") != F.col("component_id")).alias("follows")).where("follows").select("gone")
    gone = sent_if_small(stored(gone, f"{folder}/gone"))
    rows = docs.select(F.col("doc_id").cast("long").alias("row_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(gone, F.col("row_id") == F.col("gone"), "left_anti").select("row.*")
