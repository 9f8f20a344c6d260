"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece at every position. A
dynamic program carries the best score and its number of pieces. Among equal
scores the longest last piece wins, as in the SentencePiece library.

Where a model has scores of -1e9 beside small ones, as files of BPE pieces may,
the library can choose other pieces, and the counts here differ from its counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from claimguard.llm.textblocks import blocks

BLANK = "▁"
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN = 10.0
#: Words that a worker remembers with their counts, and how long they may be.
REMEMBERED, LONGEST = 500_000, 40


def read_pieces(model_path: str) -> tuple[tuple[str, float], ...]:
    """Ordinary pieces and their scores; raises ValueError if one reaches over the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special))
    if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece, _ in pieces):
        raise ValueError("the vocabulary has pieces that reach over the start of a word")
    return pieces


class Counter(dict):
    """Remembers the number of tokens of words."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall

    def __missing__(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, piece in self.automaton.iter(word):
            ending[last].append(piece)
        score, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            best, tokens, single = float("-inf"), 0, False
            for length, value in sorted(ending[end - 1], reverse=True):
                single |= length == 1
                if (total := score[end - length] + value) > best:
                    best, tokens = total, count[end - length] + 1
            if not single and (total := score[end - 1] + self.unknown) > best:
                # A character outside the vocabulary becomes one token for each of its bytes.
                best, tokens = total, count[end - 1] + len(word[end - 1].encode())
            score[end], count[end] = best, tokens
        if n <= LONGEST:
            self[word] = count[n]
        return count[n]

    def count(self, text: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.words(BLANK + text.replace(" ", BLANK)))) if text else 0


@cache
def _counter(pieces: tuple[tuple[str, float], ...]) -> Counter:
    return Counter(pieces)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens`` (long) for ``text`` to ``docs``, replacing a column of that name.

    ``model_path`` names a SentencePiece model whose pieces and scores serve as
    the unigram vocabulary; it is read on the driver. A null or empty text has no
    tokens. Blanks are kept as they are and one is put before the text.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    rows = docs.drop("n_tokens")
    names = [*rows.columns, "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces.value)
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                counts = pa.array([counter.count(t.decode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns, counts], names=names)

    return rows.mapInArrow(run, type(rows.schema)(list(rows.schema.fields)).add("n_tokens", "long"))
