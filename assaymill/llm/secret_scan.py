"""Find and redact credentials, including those inside arbitrarily nested encodings.

A worklist is seeded with the document's text. Each layer is scanned and then passed to
every applicable decoder, and the results are enqueued until no new layers appear.
Matches in decoded layers are mapped back to their spans in the original text.
"""

import re
from collections import deque
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from assaymill.llm import encodings
from assaymill.llm.encodings import Layer, DecompressionLimitError
from assaymill.llm.texts import chunks

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# The kind reported for an encoded span that is too large to scan.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)

# The decode budget per document is a fixed allowance plus a multiple of its size. Only
# decompression bombs reach it. They are reported as opaque, never silently skipped.
DECODE_BUDGET_BYTES = 8 << 20
DECODE_BUDGET_FACTOR = 32
MASK = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
            "match_start": pa.int64(),
        }
    )
)
# A text that matches none of these contains no secrets and nothing to decode.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in PATTERNS.values()),
        encodings.PERCENT_ESCAPE,
        encodings.UNICODE_ESCAPE,
        encodings.WIDE_RUN,
        encodings.BASE64_RUN,
    ]
)


class Secret(NamedTuple):
    """A secret's span in code points and its encodings, outermost first.

    The full match, including the key of an assignment, begins at ``match_start``.
    """

    kind: str
    start: int
    end: int
    encodings: list[str]
    match_start: int


def _iter_matches(
    text: bytes, budget: int
) -> Iterator[tuple[str, Layer, int, int, int]]:
    """Yield (kind, layer, match start, start, end), visiting layers breadth-first."""
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern.encode(), layer.content):
                if len(match[1]) >= min_length:
                    yield kind, layer, match.start(), *match.span(1)
        try:
            decompressed = list(encodings.from_compressed(layer, budget))
        except DecompressionLimitError:
            yield OPAQUE, layer, 0, 0, len(layer.content)
            continue
        for decoded in chain(
            decompressed,
            encodings.split_zip_members(layer),
            encodings.decode_percent(layer),
            encodings.decode_unicode_escapes(layer),
            encodings.decode_wide_characters(layer),
            encodings.decode_base64(layer),
        ):
            # Deduplicate by content and origin to skip cycles and reordered decode steps.
            size = len(decoded.content)
            dedup_key = (
                blake2b(decoded.content, digest_size=16).digest(),
                decoded.origin,
            )
            if not size or dedup_key in seen:
                continue
            seen.add(dedup_key)
            if size > budget:
                yield OPAQUE, decoded, 0, 0, size
            else:
                budget -= size
                worklist.append(decoded)


def scan(text: str, room_bytes: int = DECODE_BUDGET_BYTES) -> list[Secret]:
    """Return the secrets in a text, sorted by start, kind and end.

    Each secret is reported once, from the shallowest layer that contains it.
    """
    encoded, matches = text.encode(), {}
    budget = room_bytes + DECODE_BUDGET_FACTOR * len(encoded)
    for kind, layer, match_start, start, end in _iter_matches(encoded, budget):
        (match_start, _), _ = layer.trace(match_start, end)
        (start, end), path = layer.trace(start, end)
        matches.setdefault((start, KINDS.index(kind), end), (path, match_start))
    if not matches:
        return []
    continuations = np.flatnonzero(np.frombuffer(encoded, np.uint8) >> 6 == 0b10)

    def to_char_offset(byte_offset: int) -> int:
        return byte_offset - int(np.searchsorted(continuations, byte_offset))

    return [
        Secret(
            KINDS[kind],
            *map(to_char_offset, (start, end)),
            path,
            to_char_offset(match_start),
        )
        for (start, kind, end), (path, match_start) in sorted(matches.items())
    ]


def _scan_texts(texts: pa.Array) -> Iterator[tuple[str | None, list[Secret]]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    for text, is_candidate in zip(texts.to_pylist(), candidate_mask.to_pylist()):
        yield text, scan(text) if is_candidate else []


def find_secrets(text: Column) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``encodings`` of each secret in a text.

    Spans are end-exclusive code point offsets. For an assignment, the span covers the
    value and the key begins at ``match_start``. Plaintext secrets have no encodings.
    Null and empty texts produce an empty array.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            yield pa.array([secrets for _, secrets in _scan_texts(texts)], _SPANS_TYPE)

    return find(text.cast("string"))


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start > cursor or not parts:
            parts += text[cursor : secret.start], mask
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each run of adjacent or overlapping secrets in ``text`` with ``mask``.

    No rows are dropped, and rows without secrets are unchanged. If an ``n_chars``
    column exists, it is recomputed for redacted rows.
    """

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            redacted = [
                _mask_secrets(text, secrets, mask) if secrets else None
                for text, secrets in _scan_texts(texts)
            ]
            yield pa.array(redacted, pa.string())

    redacted = redact_texts(col("text").cast("string"))
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(updates)
