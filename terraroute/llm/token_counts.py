"""Exact token counts of texts and of every prefix of them.

The table of a text says for each character by how much it changes the number of
tokens of the text up to there. Any truncation or budget question is answered
from it, without encoding again.

Inside a word, the table comes from dynamic programming over prefixes. A prefix
ends in exactly one token: the one that, put after the tokens of the shorter
prefix before it, would not have been merged across that border. So the count
of a prefix is one more than that of the shorter one. The tokenizer never joins
what lies on either side of a word start, so a text's table is made of the
tables of its words.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.session import ensure_package_on_workers

REMEMBERED = 500_000  # words, and pairs of tokens
RUN = 1_000  # texts whose new words are learnt together
_BLANK = "▁"  # how the tokenizer writes a blank
_PIECE = re.compile(f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+")


class PrefixCounter:
    """Prefix tables by a SentencePiece BPE model whose pieces have blanks only at their start."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k)
        self.scores = {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size()) if not special(k)}
        if any(_BLANK in piece.lstrip(_BLANK) for piece in self.scores):
            raise ValueError("the model has pieces that go on after a blank")
        self.ends: dict = {}  # pieces read from their last character; '' leads to the piece
        for piece in self.scores:
            node = self.ends
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = piece
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: neighbours are joined, highest score first, then leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[both], k) for k in range(len(parts) - 1) if (both := parts[k] + parts[k + 1]) in self.scores]
            if not pairs:
                return parts
            _, k = min(pairs)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, before: str, token: str) -> bool:
        """Whether a token stays as it is after another one, or at the start of a word after ''."""
        return self.merged(before + token) == ([before, token] if before else [token])

    def learn(self, words: set[str]) -> None:
        """Keep the tables of new words: changes of the token count by the blank before a word and by each character.

        Words are taken in order, so that each goes on from the beginning it shares with the one before it.
        """
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        ends, apart = self.ends, self.apart
        before, last, counts, changes = "", [""], [0], bytearray()  # last tokens; characters without a piece merge with nothing
        for word in sorted(words - self.known.keys()):
            text = _BLANK + word
            shared, most = 0, min(len(before), len(text))
            while shared < most and before[shared] == text[shared]:
                shared += 1
            del last[shared + 1:], counts[shared + 1:], changes[shared:]
            for end in range(shared + 1, len(text) + 1):
                node, start = ends, end
                while start:
                    start -= 1
                    node = node.get(text[start])
                    if node is None:
                        start = 0
                    elif "" in node:
                        pair = last[start], node[""]
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.follows(*pair)
                        if fits:
                            last.append(pair[1])
                            counts.append(counts[start] + 1)
                            break
                else:
                    last.append("")
                    counts.append(counts[-1] + len(text[end - 1].encode()))
                changes.append((counts[-1] - counts[-2]) % 256)
            self.known[word] = bytes(changes)
            before = text

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut before each blank that starts a word, without that blank.

        The model puts a blank before the text, so the first word has one too.
        """
        if not text:
            return []
        if "  " not in text and _BLANK not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [p[1:] for p in _PIECE.findall(_BLANK + text.replace(" ", _BLANK))]

    def tables(self, texts: list[str]) -> list[bytes]:
        """Changes of the token count by each character of each text, as signed bytes."""
        words = [self.words(text) for text in texts]
        self.learn(set().union(*words))
        found = []
        for each in words:
            changes = bytearray(b"".join(map(self.known.__getitem__, each)))
            if changes:
                # The blank before the first word is not in the text; its token counts with the first character.
                changes[1] = (changes[0] + changes[1]) % 256
            found.append(bytes(changes[1:]))
        return found


@cache
def _counter(model_file: str) -> PrefixCounter:
    """The counter of this worker, which keeps what it has learnt from one task to the next."""
    return PrefixCounter(model_file)


def counts_from(table: bytes) -> np.ndarray:
    """Tokens of each prefix of a text, the first of one character, from the text's table."""
    return np.frombuffer(table, np.int8).cumsum(dtype=np.int64)


def prefix_table(text: Column, model_file: str) -> Column:
    """The table of a text: a binary with one signed byte per code point.

    No begin or end tokens are counted, and special strings in a text are
    ordinary text. The table of a null or empty text is empty. The model file
    must be readable under the same path by every worker.
    """
    def tables(texts: pd.Series) -> pd.Series:
        counter = _counter(model_file)
        parts = ([text or "" for text in texts[k:k + RUN]] for k in range(0, len(texts), RUN))
        return pd.Series([table for part in parts for table in counter.tables(part)], dtype=object)

    return F.pandas_udf(tables, "binary")(text)


def tokens_within(table: Column, budgets: list[int]) -> Column:
    """Answers from a text's table: n_tokens, and in ``fitting_chars`` the length in
    code points of the longest prefix within each budget."""
    def answers(tables: pd.Series) -> pd.DataFrame:
        rows = []
        for each in tables:
            counts = counts_from(each)
            # A further character can lower the count, so the last prefix within the budget is meant.
            fitting = [int(np.flatnonzero(np.r_[0, counts] <= budget)[-1]) for budget in budgets]
            rows.append((int(counts[-1]) if len(counts) else 0, fitting))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    return F.pandas_udf(answers, "n_tokens long, fitting_chars array<long>")(table)


def count_tokens(docs: DataFrame, model_file: str, budget: int, text_col: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into``: n_tokens, and fitting_chars for one budget of 0 or more tokens.

    A column that already has the name is replaced. See ``prefix_table`` for
    what is counted, and keep its table to answer further questions later.
    """
    ensure_package_on_workers(docs.sparkSession)
    found = tokens_within(prefix_table(F.col(text_col), model_file), [budget])
    return docs.withColumn(into, found).withColumn(into, F.struct(
        F.col(into)["n_tokens"].alias("n_tokens"), F.col(into)["fitting_chars"][0].alias("fitting_chars")))
