"""The trie of conversation beginnings, against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from voltwatch.llm import conversation_trie


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node's values, found by grouping all beginnings."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def sums(node):
        leaves, saved = (0, 0) if below[node] else (1, 0)
        saved += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in below[node]:
            more = sums(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, own in list(members.items()):
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(below[node]), *sums(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with few different turns, so that many begin alike, end early or are copies."""
    rng = random.Random(seed)
    turns = [("user", "é" * i) for i in range(3)] + [("", "user"), ("us", "er")]
    return {c: [("system", "x" * 9)] * (c % 3 > 0) + [rng.choice(turns) for _ in range(rng.randrange(6))] for c in rng.sample(range(-(10**6), 10**7), n)}


@pytest.fixture()
def separate_partitions(spark):
    """The session, without joining small partitions, so that few rows lie in many stretches."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield spark
    spark.conf.set(setting, before)


@pytest.mark.parametrize(("n", "seed", "stretch", "fan_in"), [(400, 1, 7, 2), (400, 2, 50_000, 256), (3, 3, 2, 2), (1, 4, 1, 2)])
def test_all_beginnings(separate_partitions, n, seed, stretch, fan_in):
    spark = separate_partitions
    conversations = made_up(n, seed)
    items = []
    for conv, turns in conversations.items():
        items += [(conv, None if i == 0 else i, role or None, text or None, "clash") for i, (role, text) in enumerate(turns)]
    rows = spark.createDataFrame(items or [(1, 1, None, None, "")], "conv_id long, turn long, role string, text string, digest string")
    made = conversation_trie.ordered_turns(rows)
    silent = [(c,) for c, turns in conversations.items() if not turns]
    if silent:  # conversations without turns
        made = made.union(spark.createDataFrame(silent, "conv_id long").selectExpr("conv_id", "cast(array() as array<struct<digest: string, chars: long>>)"))
    if not items:
        made = made.where("conv_id != 1")
    got = conversation_trie.prefix_trie(made.repartition(5), stretch, fan_in)
    assert sorted((tuple(r) for r in got.collect()), key=str) == trie(conversations)


def test_stretches_are_merged_level_by_level():
    """Contracting any cuts of the sorted rows and then what is left gives the same nodes."""
    conversations = made_up(300, 5)
    keys = {t: hashlib.md5(str(t).encode()).digest() for turns in conversations.values() for t in turns}
    groups = defaultdict(list)
    for c, turns in conversations.items():
        groups[b"".join(keys[t] for t in turns)].append(c)
    texts = {keys[t]: len(t[1]) for t in keys}

    def item(content):
        sizes = [texts[content[i : i + 16]] for i in range(0, len(content), 16)]
        chars = [sum(sizes[: i + 1]) for i in range(len(sizes))]
        own = sorted(groups[content])
        return conversation_trie.Item(content, chars, len(own), own[0], saved=(len(own) - 1) * sum(sizes), ends=hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())

    for size in (1, 2, 3, 10, 1000):
        nodes, level = [], [item(c) for c in sorted(groups)]
        for width in (size, 3 * size):
            left = []
            for at in range(0, len(level), width):
                forest = conversation_trie.Forest(level[at : at + width], whole=False)
                nodes += forest.nodes
                left += forest.rest
            level = left
        nodes += conversation_trie.Forest(level, whole=True).nodes
        ids = {own: values[0] for values, own, _ in nodes if own}
        got = [(*v[:2], v[2] if parent is None else ids[parent], *v[3:]) for v, _, parent in nodes]
        assert sorted(got, key=str) == trie(conversations)


def test_no_conversations_and_ties(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_trie.prefix_trie(conversation_trie.ordered_turns(spark.createDataFrame([(None, 1, "user", "no id")], schema))).count() == 0
    # Made-up turns: two with the same number, in either order of rows, one row repeated.
    rows = [(1, 5, "b", "x"), (1, 5, "a", "y"), (1, None, "c", "z"), (1, 5, "a", "y")]
    orders = {tuple(t.digest for t in conversation_trie.ordered_turns(spark.createDataFrame(r, schema)).first().turns) for r in (rows, rows[::-1])}
    assert len(orders) == 1 and len(next(iter(orders))) == 4
