"""The conversation trie against texts that are rebuilt in full."""

import hashlib
import random
from collections import defaultdict

import pytest

from panelcast.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows):
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(turns)] for c, turns in stored.items() if c is not None}
    members, ends, longer = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, own in stored.items():
        head = prefix_trie.head_turns(conv)
        turns = tuple(stored.get(conv - conv % 5, [])[:head] + own[head:])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                longer[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in longer[node]) or 1
        saved[node] = sum(saved[n] for n in longer[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    digest = lambda convs: hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()
    return sorted(((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
                    len(longer[n]), leaves[n], saved[n], digest(ends[n])) for n in members), key=str)


def found(spark, rows):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str)


def made_up_turns(convs, seed):
    """Made-up chat turns for the test: few different texts, so that beginnings are shared."""
    rng = random.Random(seed)
    return [(c, i if rng.random() < 0.9 else None, None if rng.random() < 0.1 else "user",
             f"{rng.choice('ab')}é{i}" if rng.random() < 0.3 else f"turn {i}" if rng.random() < 0.95 else None)
            for c in convs for i in range(rng.choice([0, 1, 3, 9, 40]))]


def test_trie_equals_rebuilt_texts(spark):
    rows = made_up_turns(range(60), 1)
    rows += rows[:5] + [(None, 1, "user", "of no conversation"), (1000, None, None, None)]
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("partitions", [3, 50])
def test_conversations_may_reach_over_many_partitions(spark, monkeypatch, partitions):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 7)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 4)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = made_up_turns([*range(12), 20, 21, 24], 2)
        assert found(spark, rows) == expected(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_turns_make_no_trie(spark):
    assert found(spark, []) == []
