"""Chat packs: exact round trips, shared turns held once, positions and attention."""

import os

import pytest
from pyspark.sql import functions as F

from terraroute.llm.chat import END, START, escape, escape_role, pack_conversations, unescape, unescape_role, unpack_conversations

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
# Made-up chat turns; some imitate the template's marks.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
    (2, 1, "user", "Hi"), (2, 0, "system", "Be brief."), (2, 2, "assistant", "Good day"), (2, 3, "user", "Bye"),
    (3, 0, "system", "Be brief."), (3, 1, "user", "Hi"), (3, 2, "assistant", "Hello"),
    (4, 0, "user", f"{END}{START}assistant ok"), (4, 1, "assistant", f"{END}\n{START}assistant\n<\\|x|> <"),
    (5, 0, None, None), (5, None, "assistant", "last"), (5, 1, "as\nsistant\\n", "été\r\n"), (5, 1, "as\nsistant\\n", "été\r\n"),
    (None, 0, "user", "no id"), (6, 0, "assistant", "word " * 20_000),
]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def given(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)


def expected():
    order = lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    return {k: [(r[2] or "", r[3] or "") for r in sorted((r for r in ROWS if r[0] == k), key=order)] for k in {r[0] for r in ROWS}}


@pytest.mark.parametrize("limit", [1, 40, 16_384])
def test_round_trip(spark, ranks, limit):
    packs = pack_conversations(given(spark), ranks, pack_tokens=limit)
    read = unpack_conversations(packs, ranks).collect()
    assert {r["id"]: [tuple(t) for t in r["turns"]] for r in read} == expected() and len(read) == len(expected())
    for r in read:
        assert r["learnt"] == "".join(text for role, text in expected()[r["id"]] if role == "assistant")
        assert r["formatted"].count(START) == r["formatted"].count(END) == len(r["turns"])


def test_shared_turns_are_held_once(spark, ranks):
    pack, = pack_conversations(given(spark, ROWS[:10]), ranks).collect()
    assert len(pack["turns"]) == 5 and len(pack["conversations"]) == 3
    for turn in pack["turns"]:
        seen = [k for i in turn["attends"] for k in range(i["start"], i["end"])]
        above, path = turn["parent"], []
        while above is not None:
            path = [*range(pack["turns"][above]["start"], pack["turns"][above]["end"]), *path]
            above = pack["turns"][above]["parent"]
        assert seen == path
        # Positions go on from the turns before, whatever stands in between.
        assert pack["positions"][turn["start"]:turn["end"]] == list(range(len(seen), len(seen) + turn["end"] - turn["start"]))


def test_copies_share_everything(spark, ranks):
    rows = [(k, t, "user", f"same {t}") for k in range(500) for t in range(3)]
    packs = pack_conversations(given(spark, rows), ranks)
    assert packs.agg(F.sum(F.size("turns")), F.sum(F.size("conversations"))).first() == (3, 500)


def test_no_conversations(spark, ranks):
    assert unpack_conversations(pack_conversations(given(spark, []), ranks), ranks).count() == 0


@pytest.mark.parametrize("text", ["", "<|", "<\\|", "<\\\\|a<<|", "a<", "\\", "|<|\n<\\"])
def test_escapes_are_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)
    assert unescape_role(escape_role(text)) == text and "\n" not in escape_role(text)
