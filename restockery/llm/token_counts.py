"""Greedy WordPiece token counting in linear time.

See Song et al., "Fast WordPiece Tokenization", EMNLP 2021. Their automaton stores each node's list of
failure pops; this one stores only the count, so the tokens themselves are never constructed.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from restockery.llm.arrays import row_sums
from restockery.llm.runtime import map_texts
from restockery.llm.tables import read_corpus_table, sanitize_text, get_tokenizer_path
from restockery.llm.words import encode_words

WORD_START = " "
_ROOT, _NOWHERE = 0, -1


def read_vocabulary(path: str) -> list[str]:
    """Read a SentencePiece ``.model`` or WordPiece ``vocab.txt``, prefixing word-initial pieces with ``WORD_START``."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        return [
            model.id_to_piece(piece_id).replace("▁", WORD_START)
            for piece_id in regular_ids
        ]
    lines = Path(path).read_text(encoding="utf-8").split("\n")
    return [
        line[2:] if line.startswith("##") else WORD_START + line
        for line in lines
        if line
    ]


class LongestMatchAutomaton:
    """A vocabulary trie in which each node stores a failure link and the number of tokens emitted by following it."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self.failure = [_NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                self.failure[node], self.popped[node] = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links from ``node`` until ``character`` matches; return the next node and popped token count."""
        num_tokens = 0
        while self.failure[node] != _NOWHERE:
            num_tokens += self.popped[node]
            node = self.failure[node]
            if character in self.edges[node]:
                return self.edges[node][character], num_tokens
        return _NOWHERE, 0

    def count(self, word: str) -> int:
        """Count the tokens in ``word`` using greedy longest match, or return 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, num_tokens = _ROOT, 0
        for character in WORD_START + word:
            while (next_node := edges[node].get(character)) is None:
                num_tokens += popped[node]
                if (node := failure[node]) == _NOWHERE:
                    return 0
            node = next_node
        while node != _ROOT:
            num_tokens += popped[node]
            if (node := failure[node]) == _NOWHERE:
                return 0
        return num_tokens


def count_word_pieces(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row, without a shuffle.

    A word that cannot be tokenized is unknown and counts as one token. There is no limit on word length.
    Null or blank text has no words; null and duplicate ids pass through; other columns are ignored.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(
        LongestMatchAutomaton(pieces)
    )

    def count_tokens(batch):
        vocabulary, codes, bounds = encode_words(batch["text"])
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(automaton.value.count, distinct_words), np.int64, len(distinct_words)
        )[codes]
        unknown_counts = row_sums(token_counts == 0, bounds)
        return (
            batch["doc_id"],
            np.diff(bounds),
            row_sums(token_counts, bounds) + unknown_counts,
            unknown_counts,
        )

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_texts(
        texts,
        count_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
        size=2**24,
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's WordPiece tokens using a public 32,000-piece vocabulary."""
    pieces = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    return count_word_pieces(read_corpus_table(spark, data_dir, "documents"), pieces)
