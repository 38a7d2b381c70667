"""Number of byte-pair pieces of a text, without building the pieces.

An Aho-Corasick automaton lists all vocabulary matches of a word in one pass.
Merging leaves exactly one row of pieces, the one in which every two neighbours
would also be left if they stood alone. So one piece fits at each place after
the pieces before it, and only that piece and the count so far are carried on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm import words
from cohortlens.sources.tables import read_table

BLANK = "▁"


class PieceCounter:
    """Counts the pieces of words under a vocabulary of ``(piece, score)``.

    Of all neighbours that form a piece together, those with the highest score
    merge first, the leftmost of equal ones. A character that no piece covers
    counts one piece for each of its UTF-8 bytes. Pieces may hold blanks only
    before their other characters.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], limit: int = 500_000):
        self.vocabulary, self.limit = vocabulary, limit
        self._forget()

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "limit": self.limit}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.merges: dict[str, list[tuple[str, str, float]]] = {}

    @cached_property
    def scores(self) -> dict[str, float]:
        return dict(self.vocabulary)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for piece in self.scores:
            if len(self._steps(piece)[-1][0]) == len(piece):  # others are never left by merging
                out.add_word(piece, piece)
        out.make_automaton()
        return out

    def _steps(self, piece: str) -> list[tuple[str, str, float]]:
        """First part, last part and score of the next merge, at every step of merging the piece alone."""
        if piece not in self.merges:
            parts, steps = list(piece), []
            while True:
                values = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(values, default=-np.inf)
                steps.append((parts[0], parts[-1], best))
                if best == -np.inf:
                    break
                i = values.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.merges[piece] = steps
        return self.merges[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters never joins any across the border."""
        before, after = self._steps(left), self._steps(right)
        i = j = 0
        while True:
            (_, last, left_next), (first, _, right_next) = before[i], after[j]
            across = self.scores.get(last + first, -np.inf)
            if across > left_next and across >= right_next:
                return False
            if left_next == right_next == -np.inf:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1

    def count(self, word: str) -> int:
        """Pieces of one word, which is matched as it stands."""
        last, pieces, fitting = [""], [0], self.fitting
        matches = self.automaton.iter(word)
        end, piece = next(matches, (-1, ""))
        for i, char in enumerate(word):
            chosen, number = "", 0
            while end == i:
                start = i + 1 - len(piece)
                if not chosen:
                    pair = last[start], piece
                    fit = not start or fitting.get(pair)
                    if fit is None:
                        fit = fitting[pair] = self.fits(*pair)
                    if fit:
                        chosen, number = piece, pieces[start] + 1
                end, piece = next(matches, (-1, ""))
            if not chosen:  # a character without a piece of its own
                chosen, number = char, pieces[i] + len(char.encode())
            last.append(chosen)
            pieces.append(number)
        return pieces[-1]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of whole texts; a text that is not empty gets one more blank in front."""
        data, offsets = words.text_bytes(pc.replace_substring(texts.cast(pa.large_string()), BLANK, " "))
        filled = np.diff(offsets) > 0
        if not filled.any():
            return np.zeros(len(texts), dtype=np.int64)
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        # A word runs from the first of the blanks before it to the next blank; no piece reaches across.
        blank = data == 0x20
        start = np.union1d(np.flatnonzero(blank & ~np.concatenate([[False], blank[:-1]])), offsets[:-1][filled])
        found = words.Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets), offsets)
        keys, sample, place = np.unique(found.hashes(), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if max(len(self.known) + len(keys), len(self.fitting)) > self.limit:
            self._forget()
        for i, key in enumerate(keys):
            if key not in self.known:
                self.known[key] = self.count(found.text(sample[i]).decode().replace(" ", BLANK))
        number = np.fromiter((self.known[k] for k in keys), np.int64, len(keys))[place]
        return np.diff(np.concatenate([[0], np.cumsum(number)])[found.first])


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_pieces`` for every row of ``doc_id, text``; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.count_texts(part.column("text")), pa.int64())],
                    names=["doc_id", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_pieces long")


def document_piece_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-pair pieces of every document under the vocabulary file."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read_table(spark, root, "documents"), read_vocabulary(path))
