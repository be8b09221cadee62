import random
from collections import Counter

import numpy as np
import pytest

from triage.llm import ngram_join
from triage.llm.components import connected_components
from triage.llm.ngram_join import near_duplicate_groups, keep_one_per_group, spanning_links


def components(nodes, links):
    part = {n: n for n in nodes}

    def root(n):
        while part[n] != n:
            n = part[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        part[b] = a
    return {n: root(n) for n in nodes}


def similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def test_tree_links_the_same_sets_as_all_pairs():
    rng = random.Random(3)
    for _ in range(40):
        base = rng.sample(range(1000), 40)
        sets = [frozenset(x if rng.random() > rng.choice((0.02, 0.1, 0.3)) else rng.randrange(1000) for x in base[:rng.randint(1, 40)])
                for _ in range(30)]
        sets = list(dict.fromkeys(sets))
        pairs = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
        found = spanning_links([np.array(sorted(s), np.int64) for s in sets])
        assert all(similar(sets[a], sets[b]) for a, b in found)
        assert components(range(len(sets)), found) == components(range(len(sets)), pairs)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)} and len(found) == 41


def test_known_parts_get_no_links_of_their_own():
    sets = [np.arange(i, i + 40) for i in range(0, 12, 2)]
    assert spanning_links(sets, [7] * 6) == []
    (a, b), = spanning_links(sets, [7, 7, 7, 3, 3, 3])
    assert {a < 3, b < 3} == {True, False}


@pytest.mark.parametrize("block", [4000, 6])
def test_groups_match_brute_force_with_odd_rows(spark, monkeypatch, block):
    # Small blocks make most groups large, so that they are split and compared block by block.
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(15)]
    for text in list(texts):
        copy = text.split()
        copy[rng.randrange(len(copy))] = "changed"
        texts += [text.upper(), " ".join(copy)]
    # A chain of texts that each drop the first words of the one before, and a passage in unlike texts.
    chain, passage = rng.choices(words, k=120), " ".join(rng.choices(words, k=30))
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 60, 4)]
    texts += [passage + " " + " ".join(rng.choices(words, k=rng.randint(2, 60))) for _ in range(15)]
    texts += [None, "", " \n", "one two", "ONE  two"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    want = components(sets, [(a, b) for a in sets for b in range(a) if similar(sets[a], sets[b])])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
