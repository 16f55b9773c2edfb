"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton knows every passage of every item. Reading a document word by
word it tracks the longest passage that ends at each word, so each word costs
a few dictionary lookups whatever the number of items.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.session import ensure_package_on_workers

WINDOW = 13
WORDS_PER_HIT = 20  # a document is contaminated from one hit word in so many
BLOCK_BYTES = 8 << 20  # of benchmark text in one automaton, which takes about 30 times as much memory
PIECE_WORDS = 2_000  # windows in one piece of a long item

# Bytes outside words become blanks, A-Z become a-z; letters beyond ASCII stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normalised_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of ASCII letters and digits and of anything beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Finds the windows of a set of items in sequences of words.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window. States are rows of number arrays and
    all steps between them share one dictionary, which takes about 200 bytes
    for each word of the items.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        self.words: dict[bytes, int] = {}
        self.next: dict[int, int] = {}  # by state << 32 | word
        self.link, self.length = array("i", [-1]), array("i", [0])
        # The words that lead on from each state, chained: its last one, and the one before each.
        self._last, self._word, self._before = array("i", [-1]), array("i"), array("i")
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, self.words.setdefault(w, len(self.words)))
        del self._last, self._word, self._before
        # The item whose windows a state holds, or all of them where there are more; short items by their own state.
        self.owner = array("i", [-1]) * len(self.link)
        self.owners: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, (_, words) in enumerate(items):
            state = 0
            for k, w in enumerate(words, 1):
                state = self.next[state << 32 | self.words[w]]
                if k >= window:
                    self._own(self._holding(state, window), item)
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), item))
        # The state itself or its nearest suffix that ends a short item.
        self.ends = array("i", [-1]) * len(self.link)
        for s in np.argsort(np.asarray(self.length), kind="stable")[1:]:
            self.ends[s] = s if s in self.short else self.ends[self.link[s]]

    def _own(self, state: int, item: int) -> None:
        if self.owner[state] < 0:
            self.owner[state] = item
        elif self.owner[state] != item:
            self.owners.setdefault(state, {self.owner[state]}).add(item)

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the passage of state ``last``; returns the new passage's state."""
        known = self.next.get(last << 32 | word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0)
        while last >= 0 and last << 32 | word not in self.next:
            self._lead(last, word, new)
            last = self.link[last]
        if last >= 0:
            known = self.next[last << 32 | word]
            self.link[new] = (known if self.length[known] == self.length[last] + 1
                              else self._split(last, word, known))
        return new

    def _state(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self._last.append(-1)
        return len(self.link) - 1

    def _lead(self, state: int, word: int, to: int) -> None:
        """Let a word that did not lead on from ``state`` lead to ``to``."""
        self.next[state << 32 | word] = to
        self._word.append(word)
        self._before.append(self._last[state])
        self._last[state] = len(self._word) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of state ``known`` a state of their own."""
        part = self._state(self.length[last] + 1, self.link[known])
        step = self._last[known]
        while step >= 0:
            self._lead(part, self._word[step], self.next[known << 32 | self._word[step]])
            step = self._before[step]
        self.link[known] = part
        while last >= 0 and self.next.get(last << 32 | word) == known:
            self.next[last << 32 | word] = part
            last = self.link[last]
        return part

    def _holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a longer passage."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans [start, end) of words inside any window, and the items they are from."""
        known, follow, link, length, ends, window = self.words, self.next, self.link, self.length, self.ends, self.window
        spans: list[list[int]] = []
        items: set[int] = set()
        state = size = 0
        for k, text in enumerate(words, 1):
            w = known.get(text)
            if w is None:
                state = size = 0
                continue
            to = follow.get(state << 32 | w)
            while to is None:  # every known word leads on from the empty passage
                state = link[state]
                size = length[state]
                to = follow.get(state << 32 | w)
            state, size = to, size + 1
            covered = 0
            if size >= window:
                covered = window
                full = self._holding(state, window)
                items |= self.owners.get(full) or {self.owner[full]}
            end = ends[state]
            while end > 0:
                for n, item in self.short.get(end, ()):
                    if n <= size:
                        covered = max(covered, n)
                        items.add(item)
                end = ends[link[end]]
            if covered:
                start = k - covered
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = k
                else:
                    spans.append([start, k])
        return spans, {self.names[i] for i in items}


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


_FOUND = "n_words long, n_hit long, spans array<array<int>>, items array<string>"


def item_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW,
                block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The benchmark as (item, words, block), and the number of blocks.

    Long items are cut into pieces that overlap by all but one word of a
    window, so that no window is lost, and repeated pieces count once. A hash
    deals the pieces to blocks of about ``block_bytes``.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = normalised_words(text)
                for k in range(0, max(1, len(words) - window + 1) if words else 0, PIECE_WORDS):
                    rows.append((item, b" ".join(words[k:k + PIECE_WORDS + window - 1])))
            yield pd.DataFrame(rows, columns=["item", "words"])

    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(text_col).cast("binary").alias("text"))
    cut = materialise(items.mapInPandas(pieces, "item string, words binary").distinct(), "items")
    size = cut.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = size // block_bytes + 1
    return cut.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks))), blocks


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", into: str = "contamination", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, spans of words, and the items found.

    The benchmark is taken in blocks of about ``block_bytes``, each an automaton
    of its own. A task holds one of them, however large the benchmark is: every
    block reads the documents by itself, and what the blocks find is put
    together by document. With a single block no document moves. Null and
    empty texts have no words; items without words match nothing; a column that
    already has the name is replaced.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    items, blocks = item_blocks(benchmark, item_col, item_text_col, window, block_bytes)

    def finder(block: int):
        rows = items.where(F.col("block") == block).select("item", "words").collect()
        return _finder(spark.sparkContext.broadcast([(r["item"], bytes(r["words"])) for r in rows]), window)

    if blocks == 1:
        return docs.withColumn(into, finder(0)(F.col(text_col).cast("binary")))
    number = "number" + "_" * max(len(c) for c in docs.columns)
    rows = materialise(docs.drop(into).withColumn(number, F.monotonically_increasing_id()), "documents")
    found = None
    for block in range(blocks):
        part = rows.select(number, finder(block).asNondeterministic()(F.col(text_col).cast("binary")).alias("found"))
        part = part if found is None else part.where("found.n_hit > 0")
        found = part if found is None else found.unionByName(part)
    every = found.groupBy(number).agg(
        F.max("found.n_words").alias("n_words"), F.flatten(F.collect_list("found.spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items"))
    together = F.pandas_udf(_together, _FOUND)("n_words", "spans", "items")
    return rows.join(every.select(number, together.alias(into)), number).drop(number)


def _together(n_words: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
    """What several blocks found in each text."""
    merged = [_merged([list(map(int, s)) for s in found]) for found in spans]
    return pd.DataFrame({"n_words": n_words, "n_hit": [sum(b - a for a, b in found) for found in merged],
                         "spans": merged, "items": [sorted(i) for i in items]})


def _finder(part, window: int):
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ItemAutomaton([(i, w.split()) for i, w in part.value], window)
        for texts in batches:
            rows = []
            for text in texts:
                words = normalised_words(text)
                spans, items = automaton.find(words)
                rows.append((len(words), sum(b - a for a, b in spans), spans, sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return F.pandas_udf(find, _FOUND)


def is_contaminated(found: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether words inside windows make up at least one in ``words_per_hit``."""
    return (found["n_hit"] > 0) & (words_per_hit * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """``docs`` without contaminated documents; columns stay as they are."""
    name = "contamination" + "_" * max([0, *(len(c) for c in docs.columns)])
    found = find_contamination(docs, benchmark, text_col, into=name)
    return found.where(~is_contaminated(F.col(name), words_per_hit)).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = WINDOW,
                 words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """``docs`` with passages of benchmark items cut out of their texts; no document goes.

    A passage is cut if it has ``least_words`` words, or if all passages of its
    text together make up at least one in ``words_per_hit`` of the words.
    """
    name = "contamination" + "_" * max([0, *(len(c) for c in docs.columns)])
    found = find_contamination(docs, benchmark, text_col, into=name)
    spans = F.filter(F.col(name)["spans"], lambda s: (F.get(s, F.lit(1)) - F.get(s, F.lit(0)) >= least_words)
                     | is_contaminated(F.col(name), words_per_hit))
    cut = F.pandas_udf(_without_spans, "string")(F.col(text_col).cast("binary"), spans)
    return found.withColumn(text_col, F.when(F.size(spans) > 0, cut).otherwise(F.col(text_col))).drop(name)


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the bytes from the first to the last word of each span."""
    def rest(text: bytes | None, cuts) -> str | None:
        if text is None or cuts is None or not len(cuts):
            return None if text is None else text.decode("utf-8", "replace")
        words = [w.span() for w in re.finditer(rb"\S+", text.translate(_WORD_BYTES))]
        parts, at = [], 0
        for a, b in sorted(map(tuple, cuts)):
            parts.append(text[at:words[a][0]])
            at = words[b - 1][1]
        return b"".join([*parts, text[at:]]).decode("utf-8", "replace")

    return pd.Series([rest(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)
