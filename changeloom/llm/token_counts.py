"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word. A
Viterbi pass over those matches carries two numbers per position, the best score
and how many pieces reach it. Ties are broken as unigram tokenizers do: of equal
scores the piece that starts first wins.

White space opens a piece and never continues one (runs of it are pieces of
their own), so words are counted one by one and each distinct word only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space in pieces.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 500_000

_WORD = re.compile(f"{SPACE}*[^{SPACE}]*")


@dataclass
class UnigramVocabulary:
    """Pieces with scores. With ``byte_fallback`` an unknown character counts as
    many tokens as it has bytes, else unknown neighbours count as one."""

    pieces: list[tuple[str, float]]
    byte_fallback: bool = True

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """The ordinary pieces of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in ids],
                   any(model.is_byte(i) for i in range(model.get_piece_size())))


class TokenCounter(dict):
    """Counts a text's tokens; remembers words."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.whole = not any(SPACE in p.lstrip(SPACE) for p, _ in vocabulary.pieces)

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.whole:
            return self.best_count(text)
        return sum(map(self.__getitem__, _WORD.findall(text)))

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        n = self.best_count(word)
        if len(word) < 64:
            self[word] = n
        return n

    def best_count(self, text: str) -> int:
        """Viterbi over the matches that end at each position, longest first, so
        that among equal scores the earliest start wins."""
        scores, counts, fused = [0.0], [0], [False]
        at = 0

        def unknown() -> None:
            if self.byte_fallback:
                more, joined = len(text[at].encode()), False
            else:
                more, joined = 0 if fused[at] else 1, True
            scores.append(scores[at] + self.unknown)
            counts.append(counts[at] + more)
            fused.append(joined)

        single = False
        for end, (length, score) in self.matches.iter(text) if len(self.matches) else ():
            while at < end:
                if len(scores) == at + 1:
                    unknown()
                elif not single and scores[at] + self.unknown > scores[at + 1]:
                    for column in (scores, counts, fused):
                        column.pop()
                    unknown()
                at, single = at + 1, False
            start = end + 1 - length
            single |= length == 1
            if len(scores) == at + 1:
                scores.append(scores[start] + score)
                counts.append(counts[start] + 1)
                fused.append(False)
            elif scores[start] + score > scores[at + 1]:
                scores[at + 1], counts[at + 1], fused[at + 1] = scores[start] + score, counts[start] + 1, False
        while at < len(text):
            if len(scores) == at + 1:
                unknown()
            elif not single and scores[at] + self.unknown > scores[at + 1]:
                for column in (scores, counts, fused):
                    column.pop()
                unknown()
            at, single = at + 1, False
        return counts[-1]


def _counted(vocabulary: UnigramVocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(
                [counter.count(t or "") for t in batch["text"].to_pylist()], pa.int64())})
    return run


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole text; null and empty texts
    have none. Other columns are ignored, repeated rows counted each."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counted(vocabulary), "doc_id long, n_tokens long")
