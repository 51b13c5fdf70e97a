"""Token counts of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character; dynamic
programming carries the best score, and with it the number of pieces, to the end of the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, text_or_empty

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
#: An unknown character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0


@lru_cache(maxsize=2)
def scored_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """The text pieces of a SentencePiece model file with their stored scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


class PieceCounter(dict):
    """Maps a word to its number of pieces, unknown runs and score on the best path.

    Ties follow the tokenizer: of equal scores the path found first stays, which at every
    character is the one with the longest last piece. Adjacent unknown characters are one piece.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...], most: int = 1_000_000):
        import ahocorasick

        super().__init__()
        self.most = most
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, int, float]:
        if len(self) >= self.most:
            self.clear()
        text = WORD_START + word
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            ends[end].append(match)
        # Best score, pieces, unknown runs, and whether the last piece is unknown, up to here.
        best: list[tuple[float, int, int, bool] | None] = [(0.0, 0, 0, False)]
        for end, matches in enumerate(ends):
            top = None
            for length, score in sorted(matches, reverse=True):
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = before[0] + score, before[1] + 1, before[2], False
            if text[end] not in self.single:
                score, n, runs, open_run = best[end]
                if top is None or score + self.unknown > top[0]:
                    top = score + self.unknown, n + (not open_run), runs + (not open_run), True
            best.append(top)
        found = self[word] = (best[-1][1], best[-1][2], best[-1][0])
        return found


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for a model file; kept from task to task."""
    return PieceCounter(scored_pieces(path))


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """Count the tokens of every whole text under a unigram reading of ``model``'s pieces.

    ``model`` is a SentencePiece file that all workers can read; its pieces and scores are taken
    as a unigram vocabulary. Texts are split at white space and no piece spans two words. Returns
    ``doc_id``, ``n_tokens``, ``n_unknown`` (runs of characters without a piece, part of
    ``n_tokens``) and ``score``, the sum over the best path. Null and empty texts have none.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = piece_counter(model)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = [words[w] for w in text.split()]
                n, unknown, score = zip(*found) if found else ((), (), ())
                rows.append((sum(n), sum(unknown), float(sum(score))))
            n, unknown, score = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": n,
                                "n_unknown": unknown, "score": score})

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInPandas(
        count, "doc_id long, n_tokens long, n_unknown long, score double")


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table.

    The model defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(documents(spark, folder), path)
