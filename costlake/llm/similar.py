"""Exact n-gram Jaccard join of documents by token groups.

Documents link when their sets of word shingles are similar enough. Copies with equal sets become one
node first. Nodes that could link meet in a group: two linked sets share one of their rarest shingles at
least, so lines and passages that many documents have in common bring none together by themselves. Short outlines of
the sets then rule out most meetings, and only texts that could still link are moved. Within a
group, sets are ordered so that similar ones lie together and are stored as blocks with their token union; the
overlap of a document with a union bounds its similarity to every member, and only blocks that reach the
threshold are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.components import components
from costlake.llm.outlines import outline, possible_meetings
from costlake.llm.tables import read, sent, stored
from costlake.llm.words import mix, shingle_sets
from costlake.session import new_path
from costlake.sinks.fs import delete_own

#: Sets of one task's group at most; larger groups are split.
GROUP_ROWS = 1000
#: Sets in one block of the token-group matrix.
BLOCK_ROWS = 16
#: Cells of the table that tells how common shingles are, and the cells in one of its stored pieces.
CELLS = 1 << 20
PIECE = 1 << 14


def cells_of(shingles: np.ndarray) -> np.ndarray:
    """The cell of each shingle in the table of common shingles."""
    return (shingles >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell the number of documents with a shingle in it, over all of ``docs`` (text).

    The table has one size whatever the input's: tasks count on their own, and their counts are added up piece by
    piece. It only orders shingles. Rare ones that share a cell with a common one come later than they could,
    which costs time and never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                counts[cells_of(shingles)] += 1
        yield pieces({start: counts[start:start + PIECE] for start in range(0, CELLS, PIECE)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
        yield pieces(sums)

    def pieces(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        found = {start: counts for start, counts in found.items() if counts.any()}
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()),
                                           pa.array([c.tobytes() for c in found.values()], pa.binary())],
                                          ["start", "counts"])

    schema = "start long, counts binary"
    table = np.zeros(CELLS, np.uint64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("start").mapInArrow(add, schema).collect():
        table[row["start"]:row["start"] + PIECE] += np.frombuffer(row["counts"], np.uint64)
    return table


class Sizes:
    """Size classes of sets. A pair of linked sets meets in the class of its smaller set."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]

    def of(self, size: int) -> list[tuple[int, int]]:
        """The classes in which a set of this size looks for partners, each with the number of its rarest shingles
        of which a linked set of that class shares one.

        Linked sets of a and b shingles share (a + b) * percent / (100 + percent) at least.
        """
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, -(-self.starts[-1] * 112 // self.percent)))
        least = -(-size * self.percent // 100)
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        found = []
        while band >= 0 and self.starts[band + 1] > least:
            partner = max(self.starts[band], least)
            shared = -(-(partner + size) * self.percent // (100 + self.percent))
            found.append((band, size - shared + 1))
            band -= 1
        return found


def set_keys(shingles: np.ndarray, sizes: Sizes, common: np.ndarray) -> np.ndarray:
    """Keys of a sorted set, of which two linked sets share one at least: its rarest shingles by ``common``, told
    apart by size class, so that only sets of comparable size meet."""
    if not len(shingles):
        return shingles
    rarest = shingles[np.argsort(common[cells_of(shingles)], kind="stable")]
    return np.concatenate([mix(rarest[:n] + mix(np.array([band + 1], np.uint64)))
                           for band, n in sizes.of(len(shingles))])


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _profiles(width: int, percent: int, common: Broadcast):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(percent)
        for batch in batches:
            counts, names, keys, outlines = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                counts.append(len(shingles))
                names.append(set_name(shingles))
                keys.append(set_keys(shingles, sizes, common.value).view(np.int64))
                outlines.append(outline(shingles))
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_hash"], pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(outlines, pa.binary())],
                ["doc_id", "row_hash", "n_shingles", "node", "keys", "outline"])
    return profile


def similar_pairs(sets: list[np.ndarray], percent: int, tested: int = 0) -> list[tuple[int, int]]:
    """Links that connect every two sets with a similarity of ``percent`` or more, directly or by way of
    others. Pairs among the first ``tested`` sets are known already and not looked at."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), int(sets[i][-1])))
    tokens, places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum([len(sets[i]) for i in order])
    firsts = ends - [len(sets[i]) for i in order]
    blocks = range(0, len(order), BLOCK_ROWS)
    unions = np.zeros((len(blocks), len(tokens)), bool)
    for k, b in enumerate(blocks):
        unions[k, places[firsts[b]:ends[min(b + BLOCK_ROWS, len(order)) - 1]]] = True
    group = np.arange(len(order))
    mark = np.zeros(len(tokens), bool)
    old = np.array([i < tested for i in order])
    lengths = ends - firsts
    links = []
    for i in range(len(order)):
        own = places[firsts[i]:ends[i]]
        reach = np.count_nonzero(unions[i // BLOCK_ROWS:, own], axis=1)
        mark[own] = True
        for k in np.flatnonzero(reach * 100 >= percent * len(own)) + i // BLOCK_ROWS:
            a, b = max(i + 1, k * BLOCK_ROWS), min((k + 1) * BLOCK_ROWS, len(order))
            if a >= b or (group[a:b] == group[i]).all() or old[i] and old[a:b].all():
                continue
            shared = np.add.reduceat(mark[places[firsts[a]:ends[b - 1]]], firsts[a:b] - firsts[a], dtype=np.int64)
            near = shared * 100 >= percent * (lengths[a:b] + len(own) - shared)
            for j in np.flatnonzero(near) + a:
                if group[j] != group[i] and not (old[i] and old[j]):
                    links.append((order[i], order[j]))
                    group[group == group[j]] = group[i]
        mark[own] = False
    return links


def _link_groups(width: int, percent: int):
    """Links within each run of rows with equal (leader, part), and the nodes not connected to the leader."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names, sets, asks = None, [], [], []

        def close():
            first = sorted(range(len(sets)), key=lambda i: asks[i])
            links = similar_pairs([sets[i] for i in first], percent, sum(not a for a in asks) if any(asks) else 0)
            links = [(names[first[i]], names[first[j]]) for i, j in links]
            joined, grown = {now[0]}, True
            while grown:
                more = {x for pair in links if joined & set(pair) for x in pair} - joined
                joined, grown = joined | more, bool(more)
            left = [] if any(asks) else [x for x in names if x not in joined]
            return ([(now[0], a, b) for a, b in links] + [(now[0], x, None) for x in left])

        for batch in batches:
            out = []
            rows = zip(batch["leader"].to_pylist(), batch["part"].to_pylist(), batch["node"].to_pylist(),
                       batch["asks"].to_pylist(), shingle_sets(batch["text"], width))
            for leader, part, node, ask, shingles in rows:
                if (leader, part) != now:
                    if len(sets) > 1:
                        out += close()
                    now, names, sets, asks = (leader, part), [], [], []
                if set_name(shingles) == node and node not in names[-2:]:
                    names.append(node)
                    sets.append(shingles)
                    asks.append(ask)
            yield _links_batch(out)
        if len(sets) > 1:
            yield _links_batch(close())
    return link


def _links_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["leader", "a", "b"])


def _grouped_links(rows: DataFrame, width: int, percent: int) -> DataFrame:
    return (rows.repartition("leader", "part").sortWithinPartitions("leader", "part", "node", "asks")
            .mapInArrow(_link_groups(width, percent), "leader long, a long, b long"))


def linked_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, row_hash and root.

    n_shingles counts the distinct shingles of ``width`` words, A-Z read as a-z; a text with fewer words is
    one shingle. Two documents link when their shingle sets have a Jaccard similarity of ``percent`` / 100 or
    more, and component_id is the smallest doc_id reachable by links. A null text, or one without words, has
    0 shingles and links with nothing: its component is itself. Rows with one doc_id are documents of their
    own, which row_hash (XXH64 of doc_id and text) tells apart; a null doc_id stays null and counts for no component. root
    is the same for connected documents only, also where doc_ids repeat, and null without shingles. Other columns of
    ``docs`` are not read.
    Shingles and sets are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
    spark = docs.sparkSession
    keyed_path = new_path(spark, "shingle-keys")
    common = spark.sparkContext.broadcast(common_shingles(docs, width))
    keyed = stored(docs.mapInArrow(_profiles(width, percent, common),
                                   "doc_id long, row_hash long, n_shingles long, node long, keys array<long>, outline binary"),
                   "shingle-keys", keyed_path)
    profile = stored(keyed.drop("keys", "outline"), "shingle-sets")
    nodes = profile.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_hash").alias("example"))
    alone = keyed.filter("size(keys) > 0").groupBy("node").agg(F.first("keys").alias("keys"))
    by_key = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    meets = stored(alone.select("node", F.explode("keys").alias("key"))
                   .select("node", F.first("node").over(by_key).alias("leader"))
                   .filter("node != leader").distinct(), "meetings")
    met = meets.select("node").union(meets.select("leader")).distinct()
    outlines = (keyed.join(met, "node", "left_semi").groupBy("node")
                .agg(F.first("n_shingles").alias("size"), F.first("outline").alias("outline")))
    meets = possible_meetings(meets, outlines, percent)
    delete_own(spark, keyed_path)  # the largest table of the job, and no longer needed
    links = group_links(meets, _example_texts(docs, nodes, meets), width, percent)
    roots = components(links)
    named = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    firsts = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.join(firsts, "root").select("node", "component_id", "root")
    return (profile.select("doc_id", "row_hash", "n_shingles", F.expr("if(n_shingles > 0, node, null)").alias("node"))
            .join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_hash", "root"))


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of linked documents, that with the smallest doc_id. Rows that link
    with nothing stay, also where they share a doc_id; of rows with equal doc_id and text one stays. All columns are kept."""
    rows = stored(linked_documents(docs, width, percent).select("doc_id", "row_hash", "root"), "linked-rows")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    groups = (rows.filter("root IS NOT NULL").groupBy(F.col("root").alias("of"))
              .agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    later = rows.join(groups, F.col("root") == F.col("of")).filter("row_hash != first.row_hash").select("row_hash")
    again = rows.groupBy("row_hash").agg(F.count("*").alias("n")).filter("n > 1").select("row_hash")
    # Only what is left out or repeated is looked up, so that most texts need not move.
    left_out = sent(stored(later.union(again).distinct(), "left-out"))
    repeated = sent(stored(again.join(later, "row_hash", "left_anti"), "repeated-rows"))
    row = F.xxhash64(docs["doc_id"], docs["text"])
    return (docs.join(left_out, row == left_out["row_hash"], "left_anti")
            .union(docs.join(repeated, row == repeated["row_hash"], "left_semi").dropDuplicates(["doc_id", "text"])))


def _example_texts(docs: DataFrame, nodes: DataFrame, meets: DataFrame) -> DataFrame:
    """The text of one document (node, text) for every node that meets another."""
    needed = (meets.select("node").union(meets.select("leader")).distinct().join(nodes, "node")
              .select("node", F.col("example").alias("row_hash")))
    return docs.join(sent(stored(needed, "met-rows")), "row_hash").select("node", "text")


def group_links(meets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links (a, b) among nodes that share a leader in ``meets`` (node, leader).

    ``texts`` (node, text) has the text whose shingle set a node names. A group within GROUP_ROWS is compared in
    full. A larger one is dealt out in parts that hold the leader each: whatever connects to the leader is
    one component, and only the nodes left over are then compared with all parts.
    """
    spark = texts.sparkSession
    texts_path = new_path(spark, "group-texts")
    texts = stored(texts, "group-texts", texts_path)
    sizes = stored(meets.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts")), "groups")
    members = meets.join(sizes, "leader").select(
        "node", "leader", "parts", F.expr("cast(pmod(xxhash64(node), parts) as int)").alias("part"))
    leaders = sizes.select(F.col("leader").alias("node"), "leader", "parts",
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    tested = stored(_grouped_links(members.union(leaders).join(texts, "node").withColumn("asks", F.lit(False)),
                                   width, percent), "group-links")
    links = tested.filter("b IS NOT NULL").select("a", "b")
    left = tested.filter("b IS NULL").select("leader", F.col("a").alias("node")).distinct().join(
        sizes.filter("parts > 1"), "leader")
    if left.isEmpty():
        delete_own(spark, texts_path)
        return links
    blocks = left.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("blocks"))
    asking = (left.join(blocks, "leader")
              .withColumn("block", F.expr("cast(pmod(xxhash64(node, 1), blocks) as int)"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "leader", F.expr("part * blocks + block").alias("part"), F.lit(True).alias("asks")))
    asked = (members.join(blocks, "leader")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "leader", F.expr("part * blocks + block").alias("part"), F.lit(False).alias("asks")))
    more = stored(_grouped_links(asking.union(asked).join(texts, "node"), width, percent), "more-links")
    delete_own(spark, texts_path)
    return links.union(more.filter("b IS NOT NULL").select("a", "b"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined at 90% similarity of their 3-word shingles."""
    return linked_documents(read(spark, folder, "documents"), width=3, percent=90).drop("row_hash", "root")
