from gridline.llm.preferences import conversations, preference_pairs

TURNS = "array<struct<role: string, text: string>>"


def test_pairs_share_their_prefix_once(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No <|im_end|> idea")
    rows = [
        (1, [ask, good, ask, good], [ask, good, ask, bad], "x"),
        (2, [ask], [ask], "x"), (3, None, [bad], "x"), (4, [], [], "x"), (5, [(None, None), good], [(None, None), bad], "x"),
    ]
    got = {r.id: r for r in preference_pairs(spark.createDataFrame(rows, f"id int, chosen {TURNS}, rejected {TURNS}, prompt string")).collect()}
    one = got[1]
    assert one.shared_turns == 3 and one.prompt.count("Why?") == 2 and "Because." in one.prompt
    assert one.chosen_text == "<|im_start|>assistant\nBecause.<|im_end|>\n"
    for r in got.values():
        for text, mask in ((r.chosen_text, r.chosen_mask), (r.rejected_text, r.rejected_mask)):
            assert [text[s.start : s.end] for s in mask] == [t.split("\n", 1)[1][:-1] for t in text.split("<|im_start|>")[1:]]
    assert [(got[k].shared_turns, got[k].chosen_text != "", got[k].rejected_text != "") for k in (2, 3, 4, 5)] == [
        (1, False, False), (0, False, True), (0, False, False), (1, True, True)]
    assert "<im_end|>" in got[3].rejected_text


def test_turns_are_ordered(spark):
    rows = [(7, 1, "assistant", "b"), (7, 0, "user", "a"), (8, 0, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {7: [("user", "a"), ("assistant", "b")], 8: [(None, None)]}


def test_turns_without_conversation_stay_apart(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 0, "user", "a"), (7, 0, "user", "c")]
    got = conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, [t.text for t in r.turns]) for r in got) == [(0, ["a"]), (0, ["a"]), (0, ["b"]), (7, ["c"])]
