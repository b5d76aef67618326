"""How word probabilities are learned, compared with a plain version. All texts are made up for the tests."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from rows import ODD_TEXTS, documents
from shelfscope.llm import maxent

TAUGHT = ["a red fox", "a red hen", "a red fox", "the old hen", "", "the red hen ran"] * 5
ASKED = ["a red fox", "the old fox", "unseen words", ""]


@pytest.fixture
def vocabulary():
    counts = Counter(word for text in TAUGHT for word in maxent.tokens(text))
    words = sorted(counts)
    return maxent.Vocabulary(words, np.array([counts[w] for w in words]), np.ones(maxent.ENDINGS), sum(counts.values()))


def model_scores(vocabulary, texts, times):
    group, = maxent.groups_of_tokens(texts, vocabulary)
    sent = maxent.packets(vocabulary, group, np.arange(len(texts)), np.array(times))[1]
    (leaves, last, skip, places, counts, _), = map(maxent.unpacked, sent)
    return np.bincount(places, maxent.log_chances(vocabulary.tree, leaves, last, skip, counts))


def plain_scores(vocabulary, texts, times):
    """The same model with a dictionary of weights, one turn at a time."""
    tree, turns = vocabulary.tree, []
    for text, n in zip(texts, times):
        leaves = [vocabulary.start, vocabulary.start, *(vocabulary[w] for w in maxent.tokens(text))]
        turns.append([
            (n, bool(tree.right[i]), float(tree.bias[tree.nodes[i]]), [(kind, context, tree.nodes[i]) for kind, context in enumerate((last, skip, (last, skip)))])
            for skip, last, leaf in zip(leaves, leaves[1:], leaves[2:])
            for i in range(tree.first[leaf], tree.first[leaf + 1])
        ])
    weights = defaultdict(float)

    def chance(bias, features):
        return 1 / (1 + math.exp(-bias - sum(weights[f] for f in features)))

    for _ in range(maxent.UPDATES):
        for kind in range(3):
            gradient, seen = Counter(), Counter()
            for n, right, bias, features in (turn for own in turns for turn in own):
                gradient[features[kind]] += n * (right - chance(bias, features))
                seen[features[kind]] += n
            for f, g in gradient.items():
                weights[f] += (g - maxent.PRIOR * weights[f]) / (seen[f] / 4 + maxent.PRIOR)
    return [sum(math.log10(chance(b, f) if right else 1 - chance(b, f)) for _, right, b, f in own) for own in turns]


def test_scores_equal_a_plain_version(vocabulary, monkeypatch):
    monkeypatch.setattr(maxent, "ROOM", 100_000)  # so that no two weights share a place
    texts, times = TAUGHT + ASKED, [1] * len(TAUGHT) + [0] * len(ASKED)
    assert model_scores(vocabulary, texts, times) == pytest.approx(plain_scores(vocabulary, texts, times), rel=1e-4)


def test_every_update_makes_the_taught_texts_more_probable(vocabulary, monkeypatch):
    totals = []
    for updates in range(5):
        monkeypatch.setattr(maxent, "UPDATES", updates)
        totals.append(model_scores(vocabulary, TAUGHT, [1] * len(TAUGHT)).sum())
    assert totals == sorted(totals) and totals[-1] > totals[0] + 10


def test_repeated_texts_count_as_often_as_they_occur(vocabulary):
    once = model_scores(vocabulary, [*dict.fromkeys(TAUGHT)], [TAUGHT.count(t) for t in dict.fromkeys(TAUGHT)])
    each = model_scores(vocabulary, TAUGHT, [1] * len(TAUGHT))
    assert each[: 2] == pytest.approx(once[: 2]) and each[3:6] == pytest.approx(once[2:])


def test_a_task_scores_each_shard_on_its_own_and_unpacks_few_at_a_time(monkeypatch):
    random = np.random.default_rng(5)
    tokens = [np.concatenate([random.integers(0, 9, (5, 60_000)), np.sort(random.integers(0, maxent.TASK_SHARDS, (1, 60_000)))]) for _ in range(20)]
    packets = [maxent.packed(rows.astype("<i4")) for rows in tokens]
    # A stand-in for the model: a token's share of all the times its shard learns.
    monkeypatch.setattr(maxent, "log_chances", lambda tree, leaves, last, skip, times: leaves / times.sum())
    tracemalloc.start()
    found = maxent.text_scores(None, packets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    learned = np.bincount(np.concatenate([rows[5] for rows in tokens]), np.concatenate([rows[4] for rows in tokens]))
    for rows, (texts, sums) in zip(tokens, found, strict=True):
        assert texts.tolist() == list(range(9))
        assert sums == pytest.approx(np.bincount(rows[3], rows[0] / learned[rows[5]]))
    assert peak < 20 * 60_000 * 20  # five numbers for each token


def test_no_rows_to_score_and_repeated_rows(spark):
    model = maxent.MaxentModel(documents(spark, TAUGHT))
    assert model.score(documents(spark, [])).collect() == []
    rows = {r.doc_id: r for r in model.score(documents(spark, [*ODD_TEXTS, *ODD_TEXTS])).collect()}
    n = len(ODD_TEXTS)
    assert len(rows) == 2 * n and all(rows[i][1:] == pytest.approx(rows[n + i][1:]) for i in range(n))


def test_a_shard_is_learned_in_little_memory(vocabulary):
    random = np.random.default_rng(6)
    n, words = 200_000, vocabulary.n_frequent
    last, skip = random.integers(0, 1 << maxent.LEAF_BITS, (2, n))
    leaves = random.integers(0, words, n)
    n_turns = np.diff(vocabulary.tree.first)[leaves].sum()
    tracemalloc.start()
    maxent.log_chances(vocabulary.tree, leaves, last, skip, np.ones(n, int))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * n_turns


def test_packets_come_apart_by_shards():
    random = np.random.default_rng(7)
    rows = np.concatenate([random.integers(0, 99, (5, 500)), np.sort(random.integers(9, maxent.TASK_SHARDS, (1, 500)))]).astype("<i4")
    parts = list(maxent.unpacked_parts(maxent.packed(rows), range(maxent.PARTS)))
    assert np.array_equal(np.concatenate(parts, axis=1), rows)
    assert all((part[5] // maxent.UNPACKED_SHARDS == i).all() for i, part in enumerate(parts))
