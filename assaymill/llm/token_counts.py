"""Count each document's unigram tokens without materialising them.

The best segmentation of a prefix doesn't depend on what follows it, so each task
inserts its distinct pre-tokens into a trie whose nodes hold the forward score and token
count of their prefix. Both are computed once, when the node is created, and a
pre-token's count is read from its terminal node. No shuffle is required.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from assaymill.llm.ragged import Ragged
from assaymill.llm.texts import chunk_groups, distinct_words_across_chunks

WORD_START = "▁"
# The trie is reset at this many nodes, even partway through a pre-token. Pre-tokens
# are inserted in sorted order, so only the current prefix needs to be recomputed.
MAX_TRIE_NODES = 20_000

# Number of text chunks whose distinct pre-tokens are sorted together.
_CHUNKS_PER_GROUP = 48
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Piece log probabilities. Unknown characters count as one token per UTF-8 byte."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the non-special pieces from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store only ranks, which are
        converted to probabilities using Zipf's law. Counts then reflect the most likely
        segmentation into those pieces, which approximates the BPE output but may not
        match it exactly.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {p: -log(rank * harmonic) for rank, p in enumerate(scores, 1)}
        return cls(scores)


class _SuffixMatches(dict):
    """Cache of the pieces that match a suffix of the key, shortest first.

    Each value is a list of ``(length, score, n_tokens)`` matches and the longest suffix
    that a later piece could still start with (the partial match).
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {piece[:n] for piece in scores for n in range(len(piece))}

    def __missing__(self, tail: str) -> tuple[list[tuple[int, float, int]], str]:
        suffixes = [tail[-n:] for n in range(1, len(tail) + 1)]
        pieces = [(len(s), self._scores[s], 1) for s in suffixes if s in self._scores]
        if tail[-1] not in self._scores:
            pieces.insert(0, (1, self._unknown, len(tail[-1].encode())))
        partial_match = max(
            self._beginnings.intersection(suffixes), key=len, default=""
        )
        if len(self) < 8 * len(self._scores):
            self[tail] = pieces, partial_match
        return pieces, partial_match


class ForwardTrie:
    """Trie that caches the score and token count of each prefix's best segmentation.

    Each node is a tuple of score, token count, partial match and children.
    """

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        self._endings = _SuffixMatches(model.scores)
        self._max_nodes = max_nodes
        self._root, self._n_nodes = (0.0, 0, "", {}), 0

    def __len__(self) -> int:
        return self._n_nodes

    def count(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count."""
        path = [node := self._root]
        for character in pre_token:
            path.append(node := node[3].get(character) or self._grow(path, character))
        return node[1]

    def _grow(self, path: list[tuple], character: str) -> tuple:
        """Add a child to the end of ``path``. Ties prefer the longer final piece."""
        _, _, partial_match, children = path[-1]
        if self._n_nodes >= self._max_nodes:
            # No piece starts before the partial match, so drop earlier nodes too.
            self._root, self._n_nodes = (0.0, 0, "", {}), 0
            del path[: -len(partial_match) - 1]
        pieces, partial_match = self._endings[partial_match + character]
        best_score, count = -inf, 0
        for length, score, n_tokens in pieces:
            start_node = path[-length]
            if start_node[0] + score >= best_score:
                best_score = start_node[0] + score
                count = start_node[1] + n_tokens
        self._n_nodes += 1
        node = children[character] = best_score, count, partial_match, {}
        return node


def _count_batch_tokens(trie: ForwardTrie, texts: Iterable[pa.Array]) -> pa.StructArray:
    dictionary, word_ids = distinct_words_across_chunks(texts)
    order = pc.sort_indices(dictionary).to_numpy()
    sorted_words = dictionary.take(order).to_numpy(zero_copy_only=False)
    counts = np.empty(len(order), np.int64)
    counts[order] = [trie.count(WORD_START + word) for word in sorted_words]
    n_tokens = [Ragged(counts[ids.values], ids.offsets).sums() for ids in word_ids]
    columns = np.concatenate([ids.sizes for ids in word_ids]), np.concatenate(n_tokens)
    return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens"])


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each row's full ``text``.

    Existing columns with those names are replaced. Pre-tokens are split on ASCII
    whitespace and prefixed with ``WORD_START``. A null or blank text has none. Each row
    is counted independently, regardless of its other columns.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(model.scores))

    @arrow_udf("n_pre_tokens long, n_tokens long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = ForwardTrie(UnigramModel(broadcast_scores.value))
        for texts in chunk_groups(batches, _CHUNKS_PER_GROUP):
            yield _count_batch_tokens(trie, texts)

    counts = count_tokens_udf(col("text").cast("string"))
    return docs.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )
