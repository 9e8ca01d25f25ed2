"""Reply trees: paths, ranking, and an exact round trip of turns. All messages are made up for the test."""

from __future__ import annotations

import random

from logis.llm.chat import best_paths, format_conversations, format_turns, parse_turns, restore, threads

SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"


def test_round_trip_of_control_strings():
    rng = random.Random(6)
    bits = ["<|turn|>", "<|end|>", "\n", "\\", "</s>", "[INST]", "[\\/INST]", "<", "s>", "|end|>", "é", "<<SYS>>", "<|im_end|>", ""]
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "a\nb", "<|end|>\\n"]), "".join(rng.choices(bits, k=8))) for _ in range(3)]
        text, spans = format_turns(turns)
        assert parse_turns(text) == turns
        assert text.count("<|turn|>") == text.count("<|end|>") == 3 and "</s>" not in text and "[INST]" not in text
        trained = [restore(text[s["start"] : s["start"] + s["length"]]) for s in spans]
        assert trained == [t for r, t in turns if r == "assistant"]


def test_paths_and_ranking(spark):
    tree = [(1, 10, None), (1, 11, 10), (1, 12, 10), (1, 13, 11), (1, 14, 99), (2, 20, 21), (2, 21, 20), (3, 30, None)]
    tree += [(4, i, i - 1) for i in range(100)]
    scores = {11: 0.5, 12: 3.0, 13: None}
    rows = [(t, m, p, scores.get(m, 1.0), "user" if m % 2 else "assistant", f"m{m}") for t, m, p in tree]
    messages = spark.createDataFrame([*rows, rows[0], (None, 1, None, 1.0, "user", "x")], SCHEMA)
    paths = {}
    for r in best_paths(messages).orderBy("tree_id", "leaf", "back", ascending=False).collect():
        paths.setdefault((r.tree_id, r.leaf), []).append(r.message_id)
    assert paths == {(1, 12): [10, 12], (1, 13): [10, 11, 13], (1, 14): [14], (3, 30): [30], (4, 99): list(range(100))}
    best = {(r.tree_id, r.leaf): [t for _, t in parse_turns(r.text)] for r in format_conversations(messages, 2).collect()}
    assert set(best) == {(1, 12), (1, 14), (3, 30), (4, 99)}
    assert best[1, 12] == ["m10", "m12"] and len(best[4, 99]) == 100


def test_plain_conversations(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 1, "assistant", None), (2, None, None, "odd")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree_id: parse_turns(r.text) for r in format_conversations(threads(df)).collect()}
    assert got == {1: [("user", "hi"), ("assistant", ""), ("assistant", "")], 2: [("", "odd")]}
    assert format_conversations(threads(df.limit(0))).count() == 0


def test_best_paths_match_brute_force(spark):
    rng = random.Random(9)
    trees = {t: {m: (rng.choice([None, *range(max(0, m - spread), m)]), rng.randrange(8) / 8) for m in range(60)} for t, spread in enumerate([1, 2, 5, 60])}
    trees[9] = {m: (m - 1 - m % 2 if m > 1 else None, 1.0) for m in range(200)}  # a long stem with a leaf at each turn
    rows = [(t, m, p, s, "user", "x") for t, tree in trees.items() for m, (p, s) in tree.items()]
    expected = set()
    for t, tree in trees.items():
        paths = []
        for leaf in set(tree) - {p for p, _ in tree.values()}:
            path = [leaf]
            while tree[path[-1]][0] is not None:
                path.append(tree[path[-1]][0])
            paths.append((-sum(tree[m][1] for m in path) / len(path), leaf, path))
        expected |= {(t, leaf, m, back) for _, leaf, path in sorted(paths)[:3] for back, m in enumerate(path)}
    got = best_paths(spark.createDataFrame(rows, SCHEMA), 3).select("tree_id", "leaf", "message_id", "back").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
