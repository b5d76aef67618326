"""Text probabilities from a maximum-entropy model of words given the words before them.

Words are the leaves of a binary tree, frequent ones near its root.  A word's
probability is the product of the turns on the way to it, and each turn is a
logistic model over context features: the previous word, the word two places back,
and both together.  Word counts are the bias of every turn.  Words beyond the most
frequent ones share a leaf with others of the same ending, and have their share of
its probability by their counts.

The weights grow with the texts and are never held in one place.  Every token goes
to the shard of its previous word, whose weights are learned there from the training
tokens and used there for the tokens to score.  So a weight of the word two places
back belongs to one shard of previous words.  The number of shards follows the number
of training tokens.  A very frequent previous word is spread over several shards by
the word before it and, where that is very frequent too, by text; equal texts always
get equal scores.

Weights are learned by gradient updates.  All shards run them side by side, one kind of
feature after the other.  A step divides a weight's gradient by the upper bound of its
curvature, so no step overshoots.

A text is lower-cased (A-Z), split at ``[\\x20\\x09-\\x0D]`` and closed by an end
token.  A null text counts as empty: only the end token.  Words never seen in
training share one unseen word's place in the leaf of their ending.  Repeated rows each
count in training and each get their score; without any training text every word is
equally unseen, and an empty table to score gives no rows.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch
from shelfscope.llm.labelled import is_held_out
from shelfscope.session import read_table

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b"\n"  # can't be a word

ENDINGS = 128  # leaves for the words that have none of their own

# Words whose counts every worker holds, about 15 MB at most; the rest are looked up by a join.
FREQUENT_WORDS = 1 << 17

SHARD_TOKENS = 1 << 17  # training tokens in a shard, on average
TASK_SHARDS = 32  # neighbouring shards whose tokens travel together
UNPACKED_SHARDS = 8  # of these, as many as are unpacked at a time
PARTS = TASK_SHARDS // UNPACKED_SHARDS  # of a packet
SORTED = [1, 3, 4, 5]  # rows of a packet whose neighbouring values are alike
UPDATES = 3  # of each weight
PRIOR = 0.3  # pull of each weight towards 0
ROOM = 8  # places for each turn taken in a context, so that few nodes share a weight
GROUP = 1 << 20  # tokens looked up and sent together
BLOCK_TURNS = 1 << 16  # worked on at a time, so that temporary arrays stay small
NODE_HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd factors, so that each kind of context has collisions of its own
LEAF_BITS = 18  # enough for all leaves and the start

# Words a counting task holds before it passes them on.
HELD_WORDS = 400_000


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().translate(LOWER).split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, its ``ending`` and ``n``, how often it occurs in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            words = list(held)
            return pd.DataFrame({"word": words, "ending": [ending(w) for w in words], "n": list(held.values())})

        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(tokens(text))
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    counts = texts.select("text").mapInPandas(count, "word binary, ending int, n long")
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most frequent words and their counts, ``FREQUENT_WORDS`` at most.

    Words are taken down to a lowest count, found from the number of words in
    each band of counts 1 % wide.
    """
    band = F.floor(100 * F.log("n"))
    found = counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect()
    fitting = [r.band for r, total in zip(found, np.cumsum([r["count"] for r in found])) if total <= FREQUENT_WORDS]
    top = counts.where(band >= min(fitting)) if fitting else counts.limit(0)
    top = top.select("word", "n").toArrow()
    rows = sorted(zip(top["n"].to_pylist(), top["word"].to_pylist()), key=lambda r: (-r[0], r[1]))
    return [word for _, word in rows], np.array([n for n, _ in rows], np.int64)


class Tree(NamedTuple):
    """A Huffman tree: the turns to leaf ``i`` are ``first[i]`` to ``first[i + 1]`` of ``nodes`` and ``right``."""

    first: np.ndarray
    nodes: np.ndarray
    right: np.ndarray
    bias: np.ndarray  # log odds of a right turn at each node

    def turns(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many turns lead to each of ``leaves``, and the positions of all of them."""
        lengths = self.first[leaves + 1] - self.first[leaves]
        ends = np.cumsum(lengths)
        return lengths, np.arange(lengths.sum()) + np.repeat(self.first[leaves] - ends + lengths, lengths)


def huffman_tree(counts: np.ndarray) -> Tree:
    n = len(counts)
    heap = [(c, i) for i, c in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parent, is_right, bias = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool), np.zeros(n - 1, np.float32)
    for node in range(n - 1):
        (left, a), (right, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[a, b]], is_right[b], bias[node] = n + node, True, np.log(right / left)
        heapq.heappush(heap, (left + right, n + node))
    leaves, at, steps = np.arange(n), np.arange(n), []
    while len(at):
        steps.append((leaves, parent[at] - n, is_right[at]))
        leaves, at = leaves[parent[at] < 2 * n - 2], parent[at][parent[at] < 2 * n - 2]
    leaf, nodes, right = map(np.concatenate, zip(*steps))
    order = np.argsort(leaf, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=n))])
    return Tree(first, nodes[order].astype(np.int32), right[order], bias)


def mixed(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column of ``parts``."""
    found = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        found = (found ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


class Vocabulary(dict):
    """The leaf of each word, and the shards of contexts."""

    def __init__(self, words: list[bytes], counts: np.ndarray, ending_sizes: np.ndarray, n_tokens: int):
        super().__init__(zip(words, range(len(words))))
        self.n_frequent = len(words)
        self.start = len(words) + ENDINGS  # stands before the first word
        self.log_counts = np.log10(np.append(counts + 1.0, np.ones(ENDINGS)))
        self.log_sizes = np.log10(np.append(np.ones(len(words)), ending_sizes))
        sizes = np.append(counts + 1.0, ending_sizes)
        self.tree = huffman_tree(sizes)
        self.n_shards = 1 + n_tokens // SHARD_TOKENS
        # As many texts start as end.
        self.spread = np.ceil(4 * np.append(sizes, sizes[self[END]]) / SHARD_TOKENS).astype(np.int64)

    def __missing__(self, word: bytes) -> int:
        return self.n_frequent + ending(word)

    def shards(self, last: np.ndarray, skip: np.ndarray, salts: np.ndarray) -> np.ndarray:
        by_skip = self.spread[last]
        spread = np.flatnonzero(by_skip > 1)
        by_skip, skip = by_skip[spread], skip[spread]
        skips, texts = np.zeros((2, len(last)), np.int64)
        skips[spread] = mixed(skip) % by_skip.astype(np.uint64)
        texts[spread] = salts[spread] % np.minimum(by_skip, self.spread[skip])
        # As small numbers as will do: they are sorted faster.
        return (mixed(last, skips, texts) % np.uint64(self.n_shards)).astype(np.min_scalar_type(self.n_shards))


class Group(NamedTuple):
    """The tokens of several texts."""

    leaves: np.ndarray
    lengths: np.ndarray  # of the texts
    salts: np.ndarray  # a hash of each text
    rare: list[np.ndarray]  # hashes of each text's words that have no leaf of their own


def groups_of_tokens(texts: Iterable[str], vocabulary: Vocabulary) -> Iterator[Group]:
    """The tokens of all ``texts``, about ``GROUP`` at a time."""
    found: list[tuple[np.ndarray, int, int, np.ndarray]] = []
    size = 0

    def group() -> Group:
        leaves, lengths, salts, rare = zip(*found)
        return Group(np.concatenate(leaves), np.array(lengths), np.array(salts), list(rare))

    for text in texts:
        words = tokens(text)
        leaves = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        rare = [xxhash.xxh64_intdigest(words[i], 42) for i in np.flatnonzero(leaves >= vocabulary.n_frequent).tolist()]
        found.append((leaves, len(words), zlib.crc32(text.encode()), np.array(rare, np.uint64).astype(np.int64)))
        size += len(words)
        if size >= GROUP:
            yield group()
            found, size = [], 0
    if found:
        yield group()


def packets(vocabulary: Vocabulary, group: Group, places: np.ndarray, times: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The tokens for each task, sorted by shard.

    A packet has, for each token, its leaf, the previous one, the one before that, its
    text's number in ``places``, how many ``times`` the text is learned from, and the shard.
    """
    n, lengths = len(group.leaves), group.lengths
    texts = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(n) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last, skip = np.full((2, n), vocabulary.start, np.int32)
    last[1:] = np.where(position[1:] >= 1, group.leaves[:-1], vocabulary.start)
    skip[2:] = np.where(position[2:] >= 2, group.leaves[:-2], vocabulary.start)
    shards = vocabulary.shards(last, skip, group.salts[texts])
    # Equal previous words stand together, which takes less room; 16 bits are sorted fast and nearly tell them apart.
    order = np.argsort(last.astype(np.uint16), kind="stable")
    order = order[np.argsort(shards[order], kind="stable")]
    shards, texts = shards[order], texts[order]
    rows = np.stack([group.leaves[order], last[order], skip[order], places[texts], times[texts], shards % TASK_SHARDS]).astype("<i4")
    tasks, first = np.unique(shards // TASK_SHARDS, return_index=True)
    return tasks.tolist(), [packed(rows[:, a:b]) for a, b in zip(first, [*first[1:], n])]


def packed(rows: np.ndarray) -> bytes:
    """``rows`` in parts of ``UNPACKED_SHARDS`` shards, each compressed on its own, after the sizes of all parts.

    The rows of ``SORTED`` go as differences, which are mostly small, and bytes of equal weight go together.
    """
    bounds = np.searchsorted(rows[5], np.arange(0, TASK_SHARDS + 1, UNPACKED_SHARDS))
    parts = []
    for own in np.split(rows, bounds[1:-1], axis=1):
        own = own.astype("<i4")
        own[SORTED] = np.diff(own[SORTED], axis=1, prepend=np.int32(0))
        parts.append(zstandard.compress(own.reshape(-1, 1).view(np.uint8).T.tobytes(), 1) if own.size else b"")
    return np.array([len(part) for part in parts], "<u4").tobytes() + b"".join(parts)


def unpacked_parts(packet: bytes | pa.Buffer, parts: Iterable[int]) -> Iterator[np.ndarray]:
    """The rows of some ``parts`` of a packet."""
    data = memoryview(packet)
    ends = np.cumsum([PARTS * 4, *np.frombuffer(data[: PARTS * 4], "<u4")])
    for part in parts:
        own = data[ends[part] : ends[part + 1]]
        planes = np.frombuffer(zstandard.decompress(own) if len(own) else b"", np.uint8).reshape(4, -1)
        rows = np.array(planes.T, order="C").view("<i4").reshape(6, -1)
        rows[SORTED] = np.cumsum(rows[SORTED], axis=1, dtype=np.int32)
        yield rows


def unpacked(packet: bytes | pa.Buffer) -> np.ndarray:
    return np.concatenate([*unpacked_parts(packet, range(PARTS))], axis=1)


class Turns(NamedTuple):
    """The turns on the way to some leaves, and blocks of them: the leaves of each, and their turns."""

    lengths: np.ndarray  # how many turns lead to each leaf
    nodes: np.ndarray
    right: np.ndarray
    blocks: list[tuple[slice, slice]]


def turns_to(tree: Tree, leaves: np.ndarray, cut: int) -> Turns:
    """The turns to ``leaves``; a block ends before leaf number ``cut``."""
    lengths = tree.first[leaves + 1] - tree.first[leaves]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    nodes, right = np.empty(ends[-1], np.uint32), np.empty(ends[-1], bool)
    cuts = np.unique([*np.searchsorted(ends, np.arange(0, ends[-1], BLOCK_TURNS)), cut, len(leaves)])
    blocks = [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(cuts, cuts[1:])]
    for own, turns in blocks:
        at = tree.turns(leaves[own])[1]
        nodes[turns], right[turns] = tree.nodes[at], tree.right[at]
    return Turns(lengths, nodes, right, blocks)


def weight_places(contexts: np.ndarray, turns: Turns, learned: np.ndarray, factor: int) -> np.ndarray:
    """Where the weight of each turn stands; each of ``contexts`` has the turns to one leaf.

    A context has ``ROOM`` places for every turn ``learned`` in it, to which nodes are
    hashed by ``factor``.  Contexts never learned share the last place, whose weight stays 0.
    """
    found, number = np.unique(contexts, return_inverse=True)
    sizes = ROOM * np.bincount(number, turns.lengths * learned, len(found)).astype(np.uint64)
    first = np.where(sizes > 0, np.cumsum(sizes) - sizes, sizes.sum())
    places = np.empty(len(turns.nodes), np.uint32)
    taken = np.zeros(int(sizes.sum()) + 1, bool)
    for own, block in turns.blocks:
        lengths = turns.lengths[own]
        at = np.repeat(sizes[number[own]], lengths)
        at *= turns.nodes[block] * np.uint32(factor)
        at >>= np.uint64(32)
        at += np.repeat(first[number[own]], lengths)
        taken[at] = True
        places[block] = at
    # Places that no turn has are left out, so that the weights take little memory: a place's
    # number is how many taken ones come before it, in earlier bytes of eight and in its own.
    taken = np.packbits(taken)
    each = np.bitwise_count(taken)
    before = np.cumsum(each, dtype=np.uint32) - each
    for _, block in turns.blocks:
        at = places[block]
        byte = at >> np.uint32(3)
        earlier = taken[byte] >> (np.uint8(8) - (at & np.uint32(7)).astype(np.uint8))
        places[block] = before[byte] + np.bitwise_count(earlier)
    return places


def sums_by_place(places: np.ndarray, size: int, blocks: list[slice], values: Callable[[slice], np.ndarray]) -> np.ndarray:
    """For each of ``size`` places the sum of its turns' ``values``, which are computed block by block."""
    sums = np.zeros(size)
    for block in blocks:
        np.add.at(sums, places[block].astype(np.intp), values(block).astype(float))
    return sums


def log_chances(tree: Tree, leaves: np.ndarray, last: np.ndarray, skip: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Base-10 logarithm of each token's chance to be its leaf, by weights learned from the tokens that have ``times``."""
    grams = (last.astype(np.int64) << LEAF_BITS | skip) << LEAF_BITS | leaves
    grams, number = np.unique(grams, return_inverse=True)
    times = np.bincount(number, times)
    # Those to learn from come first: the others change no weights.
    order = np.argsort(times == 0, kind="stable")
    grams, times = grams[order], times[order].astype(np.float32)
    both, n_learned = grams >> LEAF_BITS, np.count_nonzero(times)
    turns = turns_to(tree, grams & ((1 << LEAF_BITS) - 1), n_learned)
    lengths, right, blocks = turns.lengths, turns.right, turns.blocks
    lessons = [block for own, block in blocks if own.stop <= n_learned]
    counts = np.repeat(times[:n_learned], lengths[:n_learned])
    scores = tree.bias[turns.nodes]

    def errors(block: slice) -> np.ndarray:
        return counts[block] * (right[block] - 1 / (1 + np.exp(-scores[block])))

    features = []
    for factor, contexts in zip(NODE_HASHES, (both >> LEAF_BITS, both & ((1 << LEAF_BITS) - 1), both)):
        at = weight_places(contexts, turns, times > 0, factor)
        size = int(at.max()) + 1
        features.append((at, sums_by_place(at, size, lessons, counts.__getitem__).astype(np.float32), np.zeros(size)))
    del turns
    for _ in range(UPDATES):
        for at, seen, weights in features:
            step = sums_by_place(at, len(weights), lessons, errors)
            step -= PRIOR * weights
            step /= seen.astype(float) / 4 + PRIOR
            weights += step
            step = step.astype(np.float32)
            for _, block in blocks:
                scores[block] += step.take(at[block].astype(np.intp), mode="clip")
    found = np.empty(len(grams))
    for own, block in blocks:
        chances = np.log1p(np.exp(np.where(right[block], -scores[block], scores[block])))
        found[order[own]] = np.add.reduceat(chances, np.cumsum(lengths[own]) - lengths[own], dtype=np.float64)
    return (found / -np.log(10))[number]


def sums_by_text(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``texts`` and the sum of the ``values`` of each."""
    distinct, number = np.unique(texts, return_inverse=True)
    return distinct, np.bincount(number, values, len(distinct))


def text_scores(tree: Tree, packets: Sequence[bytes | pa.Buffer]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The texts of each packet and the logarithms of their chances in its shards, each of which learns on its own.

    The packets hold millions of tokens, so they are unpacked anew for every few shards.
    """
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in packets]
    for part in range(PARTS):
        shards = np.arange(part * UNPACKED_SHARDS, (part + 1) * UNPACKED_SHARDS + 1)
        unpacked_rows = [next(unpacked_parts(packet, [part])) for packet in packets]
        bounds = [np.searchsorted(rows[5], shards) for rows in unpacked_rows]
        for k in range(UNPACKED_SHARDS):
            own = [rows[:5, ends[k] : ends[k + 1]] for rows, ends in zip(unpacked_rows, bounds)]
            ends = np.cumsum([rows.shape[1] for rows in own])
            if ends[-1]:
                leaves, last, skip, _, times = np.concatenate(own, axis=1)
                chances = np.split(log_chances(tree, leaves, last, skip, times), ends[:-1])
                for sums, rows, each in zip(found, own, chances):
                    sums.append(sums_by_text(rows[3], each))
    return [sums_by_text(*map(np.concatenate, zip(*sums))) for sums in found]


class MaxentModel:
    """The counted words, shared with the workers, and the texts that each shard learns from."""

    def __init__(self, texts: DataFrame):
        """Learn from ``text`` of all rows of ``texts``."""
        self.spark = texts.sparkSession
        self.texts = texts.select("text")
        self.counts = write_scratch(word_counts(texts), "word_counts")
        words, counts = frequent_words(self.counts)
        totals = self.counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        self.n_tokens, self.n_words = sum(r.n for r in totals), sum(r.words for r in totals)
        # Tokens, words and one unseen word of each ending, without the words that have their own leaf.
        sizes = np.ones(ENDINGS)
        for r in totals:
            sizes[r.ending] += r.n + r.words
        np.subtract.at(sizes, np.array([ending(w) for w in words], int), counts + 1)
        self.vocabulary = self.spark.sparkContext.broadcast(Vocabulary(words, counts, sizes, self.n_tokens))

    def lessons(self) -> DataFrame:
        """The training tokens for each ``task``."""
        vocabulary = self.vocabulary

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for group in groups_of_tokens(frame["text"], vocabulary.value):
                    once = np.ones(len(group.lengths), int)
                    yield pd.DataFrame(dict(zip(("task", "packet"), packets(vocabulary.value, group, 0 * once, once))))

        return self.texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, "task int, packet binary")

    def context_scores(self, asked: DataFrame) -> DataFrame:
        """``row`` and ``context``, the logarithm of the chance of its leaves, for the packets of ``asked``.

        Packets with a negative ``first_row`` are only learned from.
        """
        vocabulary = self.vocabulary

        def learn_and_score(group: pa.Table) -> pa.Table:
            found = text_scores(vocabulary.value.tree, [packet.as_buffer() for packet in group["packet"]])
            sums = [(row, *own) for row, own in zip(group["first_row"].to_pylist(), found) if row >= 0]
            return pa.table({
                "first_row": pa.array([row for row, *_ in sums], pa.int64()),
                "texts": pa.array([texts.astype("<i4").tobytes() for _, texts, _ in sums], pa.binary()),
                "sums": pa.array([own.astype("<f4").tobytes() for *_, own in sums], pa.binary()),
            })

        def add_up(group: pd.DataFrame) -> pd.DataFrame:
            texts, number = np.unique(np.frombuffer(b"".join(group["texts"]), "<i4"), return_inverse=True)
            sums = np.bincount(number, np.frombuffer(b"".join(group["sums"]), "<f4"))
            return pd.DataFrame({"row": group["first_row"].iloc[0] + texts, "context": sums})

        parts = asked.groupBy("task").applyInArrow(learn_and_score, "first_row long, texts binary, sums binary")
        return parts.groupBy("first_row").applyInPandas(add_up, "row long, context double")

    def score(self, docs: DataFrame, taught: Column | None = None) -> DataFrame:
        """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the base-10 logarithm of the model's probability of ``text``,
        ``base_score`` that of word counts with one added to each.  The shards'
        weights are learned anew in each call.  If ``docs`` holds all training texts,
        ``taught`` can tell which rows they are, so that they are read only once.
        """
        vocabulary = self.vocabulary

        @F.pandas_udf("back int, n_tokens long, n_known long, counts double, sizes double, rare array<long>, tasks array<int>, packets array<binary>")
        def look_up(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            known = vocabulary.value
            for texts, learned in series:
                # Equal texts are sent once, with the number of those to learn from.
                distinct: dict[str, int] = {}
                copy_of = np.array([distinct.setdefault(text, len(distinct)) for text in texts])
                places = np.unique(copy_of, return_index=True)[1]
                times = np.bincount(copy_of, learned, len(distinct)).astype(int)
                parts, sent, done = [], {}, 0
                for group in groups_of_tokens(distinct, known):
                    frequent = group.leaves < known.n_frequent
                    starts = np.cumsum(group.lengths) - group.lengths
                    counts = known.log_counts[group.leaves]
                    parts.append(pd.DataFrame({
                        "n_tokens": group.lengths,
                        "n_known": np.add.reduceat(frequent, starts, dtype=np.int64),
                        "counts": np.add.reduceat(counts, starts),
                        "sizes": np.add.reduceat(np.where(frequent, counts, known.log_sizes[group.leaves]), starts),
                        "rare": group.rare,
                    }))
                    own = slice(done, done + len(starts))
                    sent[places[done]] = packets(known, group, places[own] - places[done], times[own])
                    done = own.stop
                found = pd.concat(parts).iloc[copy_of].reset_index(drop=True)
                found.insert(0, "back", np.arange(len(texts)) - places[copy_of])
                # The first row of a group carries the tokens of all.
                for i, name in enumerate(("tasks", "packets")):
                    found[name] = pd.Series([sent[k][i] if k in sent else None for k in range(len(texts))], dtype=object)
                yield found

        row = F.monotonically_increasing_id().alias("row")
        own = look_up(F.coalesce("text", F.lit("")), F.lit(False) if taught is None else taught).alias("own")
        scored = write_scratch(docs.select(row, "doc_id", own).select("row", "doc_id", "own.*"), "scored")
        asked = scored.where(F.col("tasks").isNotNull()).select(F.col("row").alias("first_row"), F.inline(F.arrays_zip("tasks", "packets")))
        asked = asked.select(F.col("tasks").alias("task"), "first_row", F.col("packets").alias("packet"))
        if taught is None:
            asked = asked.unionByName(self.lessons().select("task", F.lit(-1).cast("long").alias("first_row"), "packet"))
        context = self.context_scores(asked).withColumnRenamed("row", "first_copy")
        # The hash that Spark's xxhash64 gives a word is the one the workers computed.
        counts = self.counts.select(F.xxhash64("word").alias("word_hash"), "n")
        looked_up = scored.select("row", F.explode("rare").alias("word_hash")).join(counts, "word_hash")
        rare = looked_up.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_counts"), F.count("*").alias("rare_known"))
        total = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
        return scored.join(context, F.col("row") - F.col("back") == F.col("first_copy")).join(rare, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (total - F.col("n_tokens") * float(np.log10(self.n_tokens + self.n_words + 1))).alias("base_score"),
            (total - F.col("sizes") + F.col("context")).alias("score"),
        )


def text_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), folds=7, fold=2)
    model = MaxentModel(docs.where(~held_out))
    scored = model.score(docs, taught=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
