"""Token counts by greedy longest match, in time linear in the text."""

from __future__ import annotations

import json
import os
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import kept

#: Follows the last byte of each word, as a symbol of its own.
END = 256
SYMBOLS = 257
END_MARK = "</w>"
#: Distinct words whose counts a task remembers.
REMEMBERED = 300_000


def byte_alphabet() -> dict[str, int]:
    """Character to byte in byte-level vocabularies: printable bytes stand for themselves, the others follow from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def vocabulary_symbols(path: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level tokenizer file as symbol sequences; an end-of-word mark becomes END."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    alphabet = byte_alphabet()
    return [(*(alphabet[c] for c in piece.removesuffix(END_MARK)), *[END] * piece.endswith(END_MARK))
            for piece in pieces if all(c in alphabet for c in piece.removesuffix(END_MARK))]


class PieceCounter:
    """A trie of the vocabulary whose failure links carry the number of pieces they finish.

    Reading a symbol either goes down the trie or, by a failure link, gives up
    the pieces that the longest match has settled. No piece is ever built.
    """

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.goto: dict[int, int] = {}
        ends, parents = {0: False}, []
        for piece in pieces:
            node = 0
            for symbol in piece:
                key = node * SYMBOLS + symbol
                if key not in self.goto:
                    self.goto[key] = len(ends)
                    ends[len(ends)] = False
                node = self.goto[key]
            ends[node] = bool(piece)
        # A word end that no piece covers is free.
        free = self.goto.setdefault(END, len(ends))
        ends[free] = True
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.goto.items():
            children.setdefault(key // SYMBOLS, []).append((key % SYMBOLS, child))
        self.fail: list[int | None] = [None] * len(ends)
        self.popped = [0] * len(ends)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in children.get(parent, ()):
                waiting.append(node)
                if ends[node]:
                    self.fail[node], self.popped[node] = 0, int(node != free)
                    continue
                back, popped = self.fail[parent], self.popped[parent]
                while back is not None and back * SYMBOLS + symbol not in self.goto:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back is not None:
                    self.fail[node], self.popped[node] = self.goto[back * SYMBOLS + symbol], popped

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 if the vocabulary can't spell it."""
        goto, fail, popped, node, found = self.goto, self.fail, self.popped, 0, 0
        for symbol in (*word, END):
            while (after := goto.get(node * SYMBOLS + symbol)) is None:
                found += popped[node]
                node = fail[node]
                if node is None:
                    return 1
            node = after
        while node:
            found += popped[node]
            node = fail[node]
            if node is None:
                return 1
        return found


def count_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a
    byte-level tokenizer file that executors can read (by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names). Texts are
    lower-cased and split at white space. From left to right, each word takes the
    longest piece of the vocabulary that fits, the word's end included. A word
    that can't be spelt counts as one piece.

    Returns doc_id, n_words and n_tokens; both are 0 for null or blank texts.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        automaton, known = kept(("pieces", path), lambda: (PieceCounter(vocabulary_symbols(path)), {}))
        out = []
        for text in texts:
            words = (text or "").lower().split()
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(words).difference(known):
                known[word] = automaton.count(word.encode("utf-8", "surrogatepass"))
            out.append((len(words), sum(map(known.__getitem__, words))))
        return pd.DataFrame(out, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", counted("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")
