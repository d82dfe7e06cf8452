"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces in a word; a Viterbi pass carries
the best score and its number of pieces. Ties fall as in the tokenizer: of equal scores
the longest last piece wins, and unknown characters in a row are one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from natalis.llm.common import id_and_text, worker_cache, with_memos

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 700_000


def piece_scores(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a vocabulary file with the score -ln(rank + 1).

    The file is ordered by how common its pieces are, so the score follows their rank.
    Scores are multiples of 2**-16, so sums are exact and ties are real ones. Pieces with a space
    mark behind their first character can't occur within a word and are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in pieces if SPACE not in p[1:]]
    return [(p, -round(math.log(rank + 1) * 65536) / 65536) for rank, p in enumerate(pieces, 1)]


class PieceCounter(dict):
    """Number of tokens of each word, worked out when it is first asked for."""

    def __init__(self, scores: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in scores:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known = {p for p, _ in scores if len(p) == 1}
        self.unknown = min((s for _, s in scores), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self[word] = self.count(SPACE + word)
        return n

    def count(self, word: str) -> int:
        """Tokens on the best path through a word with its space mark."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best = [(0.0, 0, False)]  # score, tokens, whether the last one is unknown
        for end, c in enumerate(word):
            top = None
            for size, score in sorted(ends[end], reverse=True):
                before = best[end + 1 - size]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if c not in self.known:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best.append(top)
        return best[-1][1]

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; a text that doesn't begin with a space gets one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if not words[0] else words))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_chars, n_tokens`` of every whole text; null and empty texts have none."""

    @with_memos
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache("piece counters")
        if model_file not in cache:
            cache[model_file] = PieceCounter(piece_scores(model_file))
        counter = cache[model_file]
        for batch in batches:
            if len(counter) > MEMO_WORDS:
                counter.clear()
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([counter.tokens(t) for t in texts], pa.int64())], ["doc_id", "n_chars", "n_tokens"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, n_tokens long")
