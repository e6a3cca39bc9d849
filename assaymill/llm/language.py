"""Identify languages using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or a document. Each
document is assigned the language with the smallest out-of-place distance.
Every letter yields a unigram, a bigram with the preceding character, and a trigram with
both neighbours. Letters are lower-cased, and any other character is a word boundary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from assaymill.llm.blocks import Batches
from assaymill.llm.ragged import (
    Ragged,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    count_values_per_list,
)
from assaymill.llm.texts import CHUNK_BYTES, chunks
from assaymill.operators.skew import top_k

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Texts scoring below this have almost no overlap with any language profile.
MIN_SCORE = 0.1
# Exceeds any real language count. Caps the profiles broadcast to every executor.
MAX_LANGUAGES = 10_000

_CODE_POINT_BITS = 21
_BOUNDARY = ord(" ")


def _extract_trigrams(texts: pa.Array) -> Ragged:
    """Return a bit-packed trigram centred on each letter of each text."""
    strings = texts.fill_null("").to_pylist()
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    fold_table = np.full(codes.max() + 1, _BOUNDARY)
    for code in np.flatnonzero(np.bincount(codes)):
        if chr(code).isalpha():
            fold_table[code] = ord(chr(code).lower()[0])
    codes = fold_table[codes]
    letter_idx = np.flatnonzero(codes != _BOUNDARY)
    bigrams = codes[letter_idx] << _CODE_POINT_BITS | codes[letter_idx - 1]
    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in strings], np.int64)
    )
    return Ragged(
        bigrams << _CODE_POINT_BITS | codes[letter_idx + 1],
        letter_idx.searchsorted(text_starts),
    )


def _count_ngrams(trigrams: Ragged) -> tuple[np.ndarray, ...]:
    """Return (list index, n-gram, count) arrays for unigrams, bigrams and trigrams.

    Shorter n-grams are counted as prefixes of the sorted longer ones.
    """
    levels = [count_values_per_list(trigrams)]
    for _ in range(2):
        list_idx, longer_ngrams, counts = levels[0]
        ngrams = longer_ngrams >> _CODE_POINT_BITS
        runs = run_offsets(list_idx, ngrams)
        sums = Ragged(counts, runs).sums()
        levels.insert(0, (list_idx[runs[:-1]], ngrams[runs[:-1]], sums))
    return tuple(map(np.concatenate, zip(*levels)))


def _count_by_language(batches: Batches) -> Batches:
    for docs in chunks(batches):
        docs = docs.sort_by("lang")
        runs = run_offsets(docs["lang"].dictionary_encode().indices.to_numpy())
        trigrams = _extract_trigrams(docs["text"])
        by_language = Ragged(trigrams.values, trigrams.offsets[runs])
        language_idx, ngrams, counts = _count_ngrams(by_language)
        languages = docs["lang"].take(runs[language_idx])
        yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})


def learn_profiles(
    labelled_docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Output columns are ``lang``, ``gram`` (code points packed into an integer) and a
    zero-based ``rank``. Ties are broken by ascending ``gram``. Rows with a null
    ``lang`` or ``text`` are ignored.
    """
    docs = labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
    counts = (
        docs.dropna()
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(expr("sum(n) AS n"))
    )
    top_ngrams = top_k(counts, ["lang"], [desc("n"), "gram"], size)
    return top_ngrams.selectExpr("lang", "gram", "rank_no - 1 AS rank")


class _Profiles(NamedTuple):
    """All language profiles, stored as parallel arrays sorted by n-gram."""

    names: np.ndarray
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray
    penalty: int
    document_size: int

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        doc_idx, ngrams, counts = _count_ngrams(_extract_trigrams(texts))
        n_distinct = np.bincount(doc_idx, minlength=len(texts))
        profile_sizes = np.minimum(n_distinct, self.document_size)
        by_frequency = np.argsort((doc_idx << 32) - counts, kind="stable")
        top_idx = by_frequency[
            concat_ranges(sizes_to_offsets(n_distinct)[:-1], profile_sizes)
        ]
        doc_idx = doc_idx[top_idx]
        ngrams = ngrams[top_idx]
        ranks = concat_ranges(0, profile_sizes)

        first_match = np.searchsorted(self.grams, ngrams)
        n_matches = np.searchsorted(self.grams, ngrams, "right") - first_match
        ngram_idx = parent_indices(n_matches)
        profile_idx = concat_ranges(first_match, n_matches)
        weights = np.maximum(
            self.penalty - abs(ranks[ngram_idx] - self.ranks[profile_idx]), 0
        )
        flat_idx = doc_idx[ngram_idx] * len(self.names) + self.languages[profile_idx]
        similarity = np.bincount(flat_idx, weights, len(texts) * len(self.names))
        similarity = similarity.reshape(len(texts), -1)

        names = np.where(
            profile_sizes, self.names[similarity.argmax(axis=1)], UNDETERMINED
        )
        scores = similarity.max(axis=1) / np.maximum(profile_sizes * self.penalty, 1)
        columns = [pa.array(names, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _collect_profiles(profiles: DataFrame, document_size: int) -> _Profiles:
    max_rows = MAX_LANGUAGES * LANGUAGE_PROFILE_SIZE
    table = profiles.limit(max_rows + 1).toArrow().sort_by("gram")
    if len(table) > max_rows:
        raise ValueError(
            f"the profiles hold over {max_rows} n-grams; are these languages?"
        )
    names, languages = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ranks = table["rank"].to_numpy()
    return _Profiles(
        names if len(names) else np.array([UNDETERMINED], object),
        table["gram"].to_numpy(),
        languages,
        ranks,
        penalty=max(int(ranks.max(initial=0)) + 1, document_size),
        document_size=document_size,
    )


def _predict_language(docs: DataFrame, profiles: _Profiles) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(profiles))
    # The cost of a chunk grows with the number of languages that share its n-grams.
    chunk_bytes = CHUNK_BYTES // (1 + len(profiles.names) // 16)

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _Profiles(*broadcast.value).nearest, chunks(batches, chunk_bytes)
        )

    return predict(col("text").cast("string"))


def identify_language(
    docs: DataFrame, profiles: DataFrame, document_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, computed from the full ``text``.

    The score is 1 minus the out-of-place distance normalised by its maximum. An n-gram
    missing from a profile is penalised by the length of the longest profile. Ties are
    broken by language sort order. Null texts and texts without letters get ``und``
    with score 0, as do all texts if ``profiles`` is empty.
    """
    prediction = _predict_language(docs, _collect_profiles(profiles, document_size))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, profiles: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents scoring above ``min_score``, with their columns unchanged.

    If ``profiles`` is empty, scoring is impossible, so only texts without letters are
    dropped.
    """
    local_profiles = _collect_profiles(profiles, DOCUMENT_PROFILE_SIZE)
    if not len(local_profiles.grams):
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(_predict_language(docs, local_profiles)["score"] > min_score)
