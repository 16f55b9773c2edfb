"""Chat conversations as token sequences that hold shared beginnings once.

Conversations are ordered by their turns, so those that begin alike follow each
other, and going through them in order is a depth-first walk of their prefix
tree. A pack holds one stretch of that walk: the turns a conversation shares
with the one before it are not repeated. Every token has the position it would
have in its own conversation, and every turn lists the intervals of the pack
that hold its earlier turns, the only ones its tokens may attend to besides
their own turn up to themselves.

A turn is written as ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` with a line end. The two marks are tokens of their own. Inside
roles and texts, ``<|`` gets a backslash in between (more, if some are there
already), so marks in a text never end its turn, and reading takes it out again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.functions.ranking import global_positions
from terraroute.llm.common import materialise
from terraroute.session import ensure_package_on_workers

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
PACK_TOKENS = 16_384
GROUP = 1_000  # conversations that go to one task together
BATCH_CHARS = 1 << 23  # characters read back before they are handed on

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_SEGMENT = pa.struct({"parent": pa.int32(), "start": pa.int32(), "end": pa.int32(),
                      "attends": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})
_PACK = ("tokens array<int>, positions array<int>, learnt array<boolean>, "
         "turns array<struct<parent int, start int, end int, attends array<struct<start int, end int>>>>, "
         "conversations array<struct<id {id}, turn int>>")


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role without line ends, as the first one ends it."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a file of ranks, with the two marks as further tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    free = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={START: free, END: free + 1})


@dataclass
class Turn:
    """A turn's tokens, of which those from ``first`` to ``last`` are its text."""
    role: str
    text: str
    tokens: np.ndarray
    first: int
    last: int
    place: int = -1

    @classmethod
    def encode(cls, encoder: tiktoken.Encoding, role: str, text: str) -> Turn:
        plain = lambda s: encoder.encode_to_numpy(s, disallowed_special=())
        mark = lambda s: np.array([encoder.encode_single_token(s)], np.uint32)
        head, body = [mark(START), plain(escape_role(role) + "\n")], plain(escape(text))
        first = sum(map(len, head))
        return cls(role, text, np.concatenate([*head, body, mark(END), plain("\n")]).astype(np.int32), first, first + len(body))


@dataclass
class Pack:
    tokens: list[np.ndarray] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    learnt: list[np.ndarray] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    size: int = 0

    def add(self, turn: Turn, before: list[Turn]) -> None:
        """Append a turn that follows the turns ``before`` it, which the pack holds."""
        above = self.turns[before[-1].place] if before else None
        attends = [dict(i) for i in above["attends"]] if above else []
        if above and attends and attends[-1]["end"] == above["start"]:
            attends[-1]["end"] = above["end"]
        elif above:
            attends.append({"start": above["start"], "end": above["end"]})
        at = sum(i["end"] - i["start"] for i in attends)
        n = len(turn.tokens)
        turn.place = len(self.turns)
        self.turns.append({"parent": before[-1].place if before else None, "start": self.size, "end": self.size + n, "attends": attends})
        self.tokens.append(turn.tokens)
        self.positions.append(np.arange(at, at + n, dtype=np.int32))
        mask = np.zeros(n, bool)
        mask[turn.first:turn.last] = turn.role == LEARNT_ROLE
        self.learnt.append(mask)
        self.size += n

    def row(self, id_type: pa.DataType) -> pa.RecordBatch:
        one = lambda parts, kind: pa.array([np.concatenate(parts)], pa.list_(kind))
        return pa.record_batch({
            "tokens": one(self.tokens, pa.int32()), "positions": one(self.positions, pa.int32()), "learnt": one(self.learnt, pa.bool_()),
            "turns": pa.array([self.turns], pa.list_(_SEGMENT)),
            "conversations": pa.array([self.conversations], pa.list_(pa.struct({"id": id_type, "turn": pa.int32()})))})


def _packs(ranks_file: str, pack_tokens: int):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_file)
        id_type = pa.null()

        def rows() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("id").type
                yield from zip(*(batch.column(c).to_pylist() for c in ("place", "id", "role", "text")), strict=True)

        pack, path = Pack(), []
        for _, conversation in groupby(rows(), key=lambda row: row[0]):
            shared, turns = 0, []
            for _, name, role, text in conversation:
                same = shared == len(turns) < len(path) and (path[shared].role, path[shared].text) == (role, text)
                turns.append(path[shared] if same else Turn.encode(encoder, role, text))
                shared += same
            new = sum(len(t.tokens) for t in turns[shared:])
            if pack.turns and (pack.size + new > pack_tokens or len(pack.conversations) >= pack_tokens):
                yield pack.row(id_type)
                pack, shared = Pack(), 0
            for k in range(shared, len(turns)):
                pack.add(turns[k], turns[:k])
            pack.conversations.append({"id": name, "turn": turns[-1].place})
            path = turns
        if pack.turns:
            yield pack.row(id_type)
    return of_partition


def pack_conversations(conversations: DataFrame, ranks_file: str, pack_tokens: int = PACK_TOKENS, id_col: str = "conv_id") -> DataFrame:
    """Conversations (``id_col``, turn, role, text; one row per turn) as packs of tokens.

    A pack has its ``tokens``, their ``positions``, and in ``learnt`` whether a
    token belongs to the text of an assistant. ``turns`` gives each turn's
    interval of tokens, the turn it follows and the intervals it attends to;
    ``conversations`` names each conversation's last turn. Packs have at most
    ``pack_tokens`` tokens; a longer conversation has a pack of its own and is
    never cut. Turns that packs have in common are in each of them.

    Null roles and texts are empty. Rows without a turn number come last, and
    rows with equal numbers go by role and text; repeated rows are repeated
    turns. Rows without an id form one conversation. Other columns are ignored.
    One conversation at a time is held in memory. ``ranks_file`` must be
    readable under the same path by every worker.
    """
    ensure_package_on_workers(conversations.sparkSession)
    turns = conversations.select(F.col(id_col).alias("id"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    # Only hashes of the turns are sorted; texts move once the order is known.
    step = F.struct(F.col("turn").isNull(), "turn", F.xxhash64("role", "text").alias("hash"))
    paths = turns.groupBy("id").agg(F.sort_array(F.collect_list(step))["hash"].alias("path"))
    places = materialise(global_positions(paths, ["path", "id"], "place").select(F.col("id").alias("of"), "place"), "conversation-order")
    placed = turns.join(places, F.col("id").eqNullSafe(F.col("of"))).withColumn("group", F.floor(F.col("place") / GROUP))
    ordered = placed.repartition("group").sortWithinPartitions("place", F.asc_nulls_last("turn"), "role", "text")
    kind = conversations.schema[id_col].dataType.simpleString()
    return ordered.select("place", "id", "role", "text").mapInArrow(_packs(ranks_file, pack_tokens), _PACK.format(id=kind))


_TURN = re.compile(f"{re.escape(START)}(.*?)\n(.*){re.escape(END)}\n", re.DOTALL)


def _unpack(ranks_file: str):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_file)
        for batch in batches:
            id_type = batch.schema.field("conversations").type.value_type.field("id").type
            schema = pa.schema({"id": id_type, "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
                                "learnt": pa.string(), "formatted": pa.string()})
            for tokens, learnt, turns, conversations in zip(*(batch.column(c) for c in ("tokens", "learnt", "turns", "conversations")), strict=True):
                tokens, learnt, turns = tokens.values.to_numpy(), learnt.values.to_numpy(zero_copy_only=False), turns.as_py()
                read = []
                for turn in turns:
                    span = slice(turn["start"], turn["end"])
                    written = encoder.decode_bytes(tokens[span].tolist()).decode()
                    role, text = _TURN.fullmatch(written).groups()
                    loss = unescape(encoder.decode_bytes(tokens[span][learnt[span]].tolist()).decode())
                    read.append(({"role": unescape_role(role), "text": unescape(text)}, loss, written))
                rows, held = [], 0
                for one in conversations.as_py():
                    at, path = one["turn"], []
                    while at is not None:
                        path.append(read[at])
                        at = turns[at]["parent"]
                    path.reverse()
                    rows.append({"id": one["id"], "turns": [p[0] for p in path], "learnt": "".join(p[1] for p in path),
                                 "formatted": "".join(p[2] for p in path)})
                    held += len(rows[-1]["formatted"])
                    if held >= BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return of_partition


def unpack_conversations(packs: DataFrame, ranks_file: str) -> DataFrame:
    """The conversations of packs, read back from their tokens: id, turns (role and text), learnt and formatted text."""
    kind = packs.schema["conversations"].dataType.elementType["id"].dataType.simpleString()
    return packs.mapInArrow(_unpack(ranks_file), f"id {kind}, turns array<struct<role string, text string>>, learnt string, formatted string")
