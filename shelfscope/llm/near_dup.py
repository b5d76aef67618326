"""Groups of near-duplicate documents from an LSH forest.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``; a group is all documents connected by
links.  Words are separated by ``[\\x20\\x09-\\x0D]``, with A-Z in lower case; a
text with fewer words than a shingle has one shingle, its whole sequence, and a
text without words (null and empty ones) is linked with nothing.

1. Each text gets a signature: one byte of the smallest value of its shingles
   under each of ``HASHES`` hash functions.  Texts with equal sets become one node.
2. The signatures are sorted in ``ORDERS`` ways, each starting at another byte.
   In each order a node is paired with its nearest neighbours, those with the
   longest common prefix, as long as that is ``LEAST_PREFIX`` bytes or more.
   Where many texts are alike the neighbours share far longer prefixes, so the
   depth of the comparison adapts to each region.
3. Pairs whose signatures roughly agree are confirmed on the full sets: first
   each node's best partner, then those pairs that still join different groups.
4. A region with more nodes than a node has neighbours may hide a link between
   two groups.  There, nodes of different groups are compared in blocks, on their
   full sets.  Groups that a link joins count as one from then on, so a block
   returns fewer links than it has groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import checked_broadcast, write_scratch
from shelfscope.llm.components import connected_components
from shelfscope.session import read_table

HASHES = 128
ORDERS = 21
STRIDE = 6  # bytes between the starts of two orders
KEY_BYTES = 16  # of a signature that an order sorts by

# With a similarity of 0.8, the chance that two texts share no prefix of this
# length in any order is (1 - 0.8^4)^21, or 0.00002.
LEAST_PREFIX = 4
NEIGHBOURS = 4
BLOCK = 500  # nodes of a crowded region that one block holds, about

# Pairs whose signatures agree less than this below the wanted similarity are not confirmed.
SIGNATURE_ERROR = 0.16

# Odd factors for both halves of a shingle's hash.
MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, (2, HASHES), np.uint32) * np.uint32(2) + np.uint32(1)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
CACHE_WORDS = 100_000


class Shingler(dict):
    """Maps words (as UTF-8 bytes) to 64-bit hashes and texts to sets of shingle hashes."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingle hashes, in ascending order."""
        if len(self) > CACHE_WORDS:
            self.clear()
        words = (text or "").encode().translate(LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[k : len(codes) - size + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function, equal for two sets about as often as they are similar."""
    high, low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None], shingles.astype(np.uint32)[:, None]
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 512):
        values = high[at : at + 512] * MULTIPLIERS[0]
        values ^= low[at : at + 512] * MULTIPLIERS[1]
        np.minimum(least, values.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def signed(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (null without words) and ``signature``."""

    @F.arrow_udf("n_shingles long, node long, signature binary")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(size)
        for texts in batches:
            rows = []
            for text in texts:
                found = shingler.shingles(text.as_py())
                if len(found):
                    node = int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes()))))
                    rows.append((len(found), node, signature(found)))
                else:
                    rows.append((0, None, None))
            types = {"n_shingles": pa.int64(), "node": pa.int64(), "signature": pa.binary()}
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types.values())]
            yield pa.StructArray.from_arrays(columns, list(types))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("own")).select(
        "doc_id", "text_hash", "own.*"
    )


def neighbour_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes that are neighbours in some order."""
    turned = F.concat("signature", "signature")
    keys = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda t: F.substring(turned, t * STRIDE + 1, F.lit(KEY_BYTES)))
    rows = nodes.select("node", F.posexplode(keys).alias("forest_order", "key"))
    rows = rows.repartitionByRange("forest_order", "key", "node").sortWithinPartitions("forest_order", "key", "node")

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            prefix = np.frombuffer(b"".join([k[:LEAST_PREFIX] for k in batch["key"]]), ">u4").astype(np.int64)
            region = np.concatenate([held[0], prefix << 8 | batch["forest_order"].to_numpy()])
            node = np.concatenate([held[1], batch["node"].to_numpy()])
            fresh = len(held[0])
            for step in range(1, NEIGHBOURS + 1):
                second = np.arange(max(step, fresh), len(node))
                second = second[region[second] == region[second - step]]
                if len(second):
                    a, b = node[second - step], node[second]
                    yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            held = region[-NEIGHBOURS:], node[-NEIGHBOURS:]

    return rows.mapInPandas(pair, "a long, b long").distinct()


def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each (``region``, ``low``, ``high``) in turn, from batches sorted by these."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = rows[["region", "low", "high"]].to_numpy()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield rows.iloc[start:end]
        held = rows.iloc[starts[-1] :]
    if held is not None and len(held):
        yield held


def by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("region", "low", "high").sortWithinPartitions("region", "low", "high")


class Cell:
    """Two blocks of a crowded region, or one with itself, in which links between groups are searched."""

    def __init__(self, rows: pd.DataFrame, percent: int):
        self.percent = percent
        self.node, self.group, self.size, self.block = (rows[c].to_numpy() for c in ("node", "group", "n_shingles", "block"))
        self.group = self.group.copy()
        self.signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, HASHES)
        self.sets = rows["found"].to_list() if "found" in rows else []
        self.low, self.high, self.turn = (rows[c].iat[0] for c in ("low", "high", "turn"))

    def rough_partners(self, i: int, among: np.ndarray) -> np.ndarray:
        """Those ``among`` the nodes that may be similar to node ``i`` and are of another group, likeliest first."""
        n = self.size
        fits = 100 * np.minimum(n[among], n[i]) >= self.percent * np.maximum(n[among], n[i])
        near = among[fits & (self.group[among] != self.group[i])]
        same = self.signatures[near] == self.signatures[i]
        count = np.count_nonzero(same, axis=1)
        # A pair that shares an earlier region, too, is compared there.
        turned = np.concatenate([same, same], axis=1)
        new = np.ones(len(near), bool)
        for turn in range(self.turn):
            new &= ~turned[:, turn * STRIDE : turn * STRIDE + LEAST_PREFIX].all(axis=1)
        kept = new & (count >= (self.percent / 100 - SIGNATURE_ERROR) * HASHES)
        return near[kept][np.argsort(-count[kept], kind="stable")]

    def pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each node of the lower block and its rough partners in the higher one."""
        right = np.flatnonzero(self.block == self.high)
        for i in np.flatnonzero(self.block == self.low):
            yield i, self.rough_partners(i, right[right > i] if self.low == self.high else right)

    def with_partners(self) -> np.ndarray:
        """Whether each node has a rough partner of another group."""
        found = np.zeros(len(self.node), bool)
        for i, partners in self.pairs():
            found[partners] = True
            found[i] |= len(partners) > 0
        return found

    def are_similar(self, i: int, j: int) -> bool:
        x, y = self.sets[i], self.sets[j]
        shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
        # The same as 100 * shared >= percent * union.
        return shared * (100 + self.percent) >= self.percent * (len(x) + len(y))

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect groups; none between groups that those before connect already."""
        for i, partners in self.pairs():
            for j in partners:
                if self.group[i] != self.group[j] and self.are_similar(i, j):
                    yield self.node[i], self.node[j]
                    self.group[self.group == self.group[j]] = self.group[i]


def crowded_links(nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between nodes of different ``group`` that share a crowded region, as many as it takes to connect the groups.

    The nodes of a region are dealt into blocks, those of its largest group
    apart from the others, and each pair of blocks is compared on its own.  Two
    blocks of the largest group never meet, so a huge group costs no more than
    its size times the number of other nodes.
    """
    turned = F.concat("signature", "signature")
    regions = F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)),
        lambda t: F.xxhash64(t, F.substring(turned, t * STRIDE + 1, F.lit(LEAST_PREFIX))),
    )
    rows = nodes.select("node", "group", F.posexplode(regions).alias("turn", "region"))
    crowded = rows.groupBy("region").agg(F.count("*").alias("n"), F.min("group").alias("first"), F.max("group").alias("last"))
    crowded = checked_broadcast(crowded.where((F.col("n") > NEIGHBOURS + 1) & (F.col("first") != F.col("last"))).select("region"))
    rows = write_scratch(rows.join(crowded, "region"), "crowded_nodes")
    if rows.isEmpty():
        return rows.select(F.col("node").alias("a"), F.col("node").alias("b"))
    sizes = rows.groupBy("region", "group").count().groupBy("region")
    sizes = sizes.agg(F.max_by("group", "count").alias("main"), F.max("count").alias("most"), F.sum("count").alias("n"))
    others, mains = F.ceil((F.col("n") - F.col("most")) / BLOCK), F.ceil(F.col("most") / BLOCK)
    sizes = checked_broadcast(sizes.select("region", "main", others.alias("others"), mains.alias("mains")))

    of_main = F.col("group") == F.col("main")
    part = F.xxhash64("node")
    block = F.when(of_main, F.col("others") + F.pmod(part, "mains")).otherwise(F.pmod(part, "others"))
    meets = F.when(of_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    rows = rows.join(sizes, "region").withColumn("block", block)
    rows = rows.select("region", "turn", "node", "group", "block", F.explode(F.sequence(F.lit(0), meets - 1)).alias("other"))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    rows = rows.join(nodes.select("node", "n_shingles", "signature"), "node")
    percent = round(100 * similarity)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in cells(batches):
            yield cell[Cell(cell, percent).with_partners()]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in cells(batches):
            found = list(Cell(cell, percent).links())
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    # Signatures first: few nodes have a partner at all, and only their full sets are needed.
    rows = write_scratch(by_cell(rows).mapInPandas(search, rows.schema), "crowded_partners")
    sets = shingle_sets(rows.select("node").distinct(), docs, nodes, size)
    return by_cell(rows.join(sets, "node")).mapInPandas(compare, "a long, b long")


def agreement(a: Column, b: Column) -> Column:
    """Share of equal bytes of two signatures."""

    @F.pandas_udf("double")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, HASHES) for s in (left, right))
        return pd.Series((x == y).mean(axis=1))

    return agree(a, b)


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both nodes, as ``column_a`` and ``column_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def shingle_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full shingle set, in ascending order, of each node of the table ``wanted``: ``node``, ``found``."""
    wanted = nodes.join(wanted, "node").select("node", F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_text"))
    wanted = checked_broadcast(wanted)

    @F.arrow_udf("array<long>")
    def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(size)
        for texts in batches:
            yield pa.array([np.sort(shingler.shingles(t.as_py()).view(np.int64)) for t in texts], pa.list_(pa.int64()))

    same = docs["doc_id"].eqNullSafe(wanted["own_id"]) & (F.xxhash64(docs["text"]) == wanted["own_text"])
    texts = docs.join(wanted, same).select("node", "text").dropDuplicates(["node"])
    return write_scratch(texts.select("node", shingle_set("text").alias("found")), "shingle_sets")


def confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, similarity: float) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    percent = round(100 * similarity)
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, nodes, size)
    shared = F.size(F.array_intersect("found_a", "found_b"))
    # The same as 100 * shared >= percent * union.
    similar = shared * (100 + percent) >= percent * (F.size("found_a") + F.size("found_b"))
    return with_both(pairs, sets, "found").where(similar).select("a", "b")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` (``node``, ``component``) after further ``links``.

    A group enters as links to its smallest node, so few rounds are left to do.
    """
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def linked_groups(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, similarity: float) -> DataFrame:
    """The groups that those of the ``pairs`` form that are links: ``node``, ``component``."""
    best = pairs.groupBy("b").agg(F.max(F.struct("agreement", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    best = write_scratch(best, "best")
    groups = connected_components(confirmed(best, docs, nodes, size, similarity))
    ends = pairs.select("a", "b")
    for end in ("a", "b"):
        ends = ends.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    rest = write_scratch(ends.where(apart).select("a", "b").join(best, ["a", "b"], "left_anti"), "rest")
    return groups if rest.isEmpty() else joined(groups, confirmed(rest, docs, nodes, size, similarity))


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``.

    The component is named by its smallest ``doc_id``; a document without links
    is its own.  Rows with null ids take part, but name a component only if it
    has no other id.
    """
    docs = docs.select("doc_id", "text")
    rows = write_scratch(signed(docs, size), "signatures")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature")).alias("one"))
    nodes = write_scratch(nodes.select("node", "one.*"), "nodes")

    pairs = with_both(neighbour_pairs(nodes), nodes, "signature")
    pairs = pairs.select("a", "b", agreement(F.col("signature_a"), F.col("signature_b")).alias("agreement"))
    pairs = write_scratch(pairs.where(F.col("agreement") >= similarity - SIGNATURE_ERROR), "pairs")

    groups = linked_groups(pairs, docs, nodes, size, similarity)
    own_group = F.coalesce("component", "node")
    grouped = write_scratch(nodes.join(groups, "node", "left").withColumn("group", own_group), "grouped")
    groups = joined(groups, crowded_links(grouped, docs, size, similarity))

    grouped = nodes.join(groups, "node", "left").select("node", "doc_id", own_group.alias("component"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(names, "component").select("node", "component_id")
    return rows.join(grouped, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest id, and columns as they are."""
    found = write_scratch(near_duplicates(docs, size, similarity), "near_duplicates")
    extra = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    copies = found.where("n_shingles > 0").groupBy("doc_id", "text_hash").count().where("count > 1")

    def rows_of(table: DataFrame, how: str) -> DataFrame:
        table = checked_broadcast(table.select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_text")).distinct())
        return docs.join(table, docs["doc_id"].eqNullSafe(table["own_id"]) & (F.xxhash64(docs["text"]) == table["own_text"]), how)

    if copies.isEmpty():
        return rows_of(extra, "left_anti")
    # The same row several times: keep one where the document stays at all.
    repeated = rows_of(copies.join(extra, ["doc_id", "text_hash"], "left_anti"), "left_semi").dropDuplicates(["doc_id", "text"])
    return rows_of(extra.select("doc_id", "text_hash").unionByName(copies.select("doc_id", "text_hash")), "left_anti").unionByName(repeated)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on sets of four-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
