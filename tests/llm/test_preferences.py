"""All turns here are made up for the tests."""

from touchcredit.llm.preferences import format_preferences


def test_every_distinct_turn_stays(spark):
    shared = [(0, "user", None), (0, "user", "Hi"), (0, "user", "Hi"), (1, "assistant", "Yes"), (1, "user", "And?")]
    own = {"chosen": [(None, "assistant", "Bye"), (2, "assistant", "Good")], "rejected": [(None, "assistant", "Bye"), (2, "assistant", "Bad")]}
    rows = [("p", side, *turn) for side, last in own.items() for turn in last + shared]
    found = format_preferences(spark.createDataFrame(rows, "pair_id string, side string, turn int, role string, text string").repartition(3)).first()
    assert found["prompt"] == "<|user|>\n\n<|user|>\nHi\n<|assistant|>\nYes\n<|user|>\nAnd?\n" and found["n_prompt_turns"] == 4
    assert found["chosen"] == "<|assistant|>\nGood\n<|assistant|>\nBye\n"
    assert [found["rejected"][a:b] for a, b in found["rejected_spans"]] == ["Bad\n", "Bye\n"]
