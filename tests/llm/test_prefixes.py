"""The prefix trie against a plain one held in dictionaries."""

import hashlib
import random
from collections import defaultdict

from crustline.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shard int"


def plain_trie(sequences: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv)
    nodes, totals = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(totals[c][0] for c in children[node]) or 1
        totals[node] = leaves, own + sum(totals[c][1] for c in children[node])
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() if ends[node] else None
        nodes[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), *totals[node], digest)
    return nodes


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids is not None else None
    nodes, ends = prefixes.prefix_trie(turns, listed)
    digests = {(r.node_conv_id, r.depth): r.ends_sha256 for r in prefixes.end_digests(ends).collect()}
    found = [tuple(r) for r in nodes.select(*prefixes.NODE_COLUMNS).collect()]
    assert len({r[:2] for r in found}) == len(found)
    return {r[:2]: (*r[2:], digests.get(r[:2])) for r in found}


def made_up_conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: a hot opening, many copies of one chat, deep chains and chats without turns."""
    rng, out = random.Random(seed), {}
    for conv in range(n):
        kind = rng.random()
        if kind < 0.3:
            turns = [("user", "Hi"), ("assistant", "Hello é"), ("user", "")]
        else:
            turns = [("user", "Hi")] * (kind < 0.7) + [(rng.choice(("user", "")), rng.choice("abc") * rng.randint(0, 3)) for _ in range(rng.randint(0, 6))]
        out[conv * 37 - 500] = turns
    out[10**12] = [("user", str(i % 3)) for i in range(300)]
    out[10**12 + 1] = [("user", str(i % 3)) for i in range(200)]
    return out


def test_trie_equals_the_plain_one(spark):
    sequences = made_up_conversations(600, 3)
    # Empty roles and texts are written as null here, which counts the same.
    rows = [(c, i, role or None, text or None) for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    assert trie(spark, rows, sequences) == plain_trie(sequences)


def test_full_queues_spill_and_keep_their_order():
    queue, rng = prefixes.SpillingQueue(limit=50), random.Random(2)
    items = [(rng.randrange(9), rng.randrange(9), rng.randrange(99)) for _ in range(3000)]
    for item in items:
        queue.push(item)
    assert queue.spilled > 10
    taken = [list(queue.pop_at((a, b))) for a in range(9) for b in range(9)]
    assert taken == [sorted(x for x in items if x[:2] == (a, b)) for a in range(9) for b in range(9)]


def test_odd_rows(spark):
    # A null turn comes first, repeated rows are repeated turns, rows without conv_id take no part.
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "a")]
    a, b = ("user", "a"), ("user", "b")
    assert trie(spark, rows) == plain_trie({1: [a, b], 2: [a, b, b]})
    assert trie(spark, []) == {} == trie(spark, [], [])
    assert trie(spark, [], [4, 3]) == plain_trie({3: [], 4: []})
