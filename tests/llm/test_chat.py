from collections import defaultdict

from plantlens.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string"

# Conversations made up for the test.
TURNS = [
    (1, 0, "user", "Hi"),
    (2, 0, "user", "Hi"),
    (2, 1, "assistant", "Hello"),
    (3, 0, "user", "Hi"),
    (3, 1, "assistant", "Hello"),
    (3, 2, "user", "Bye"),
    (4, 5, "user", "Hi"),
    (4, 7, "assistant", "Hello"),
    (4, 9, "user", "Bye"),
    (4, 9, "user", "Bye"),
    (5, 0, "user", None),
    (6, 0, "user", ""),
    (6, None, "system", "Be kind"),
    (None, 0, "user", "Lost"),
]


def test_only_maximal_conversations_stay(spark):
    rows = chat.collapse_and_render(spark.createDataFrame(TURNS, SCHEMA)).collect()
    assert {r["conv_id"]: (r["n_turns"], r["n_same"]) for r in rows} == {3: (3, 2), 5: (1, 1), 6: (2, 1)}
    text = {r["conv_id"]: r["chat"] for r in rows}
    assert text[3] == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )
    assert text[6].startswith("<|im_start|>system\nBe kind")
    assert chat.collapse_and_render(spark.createDataFrame([], SCHEMA)).count() == 0


def test_real_conversations_equal_a_prefix_search(spark, folder):
    turns = defaultdict(list)
    for r in queries.read(spark, folder, "conversations").orderBy("turn").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
    whole = {i: tuple(t) for i, t in turns.items()}
    wanted = {
        i
        for i, t in whole.items()
        if not any(o[: len(t)] == t and (len(o) > len(t) or k < i) for k, o in whole.items() if k != i)
    }
    assert {r["conv_id"] for r in queries.maximal_chats(spark, folder).collect()} == wanted
