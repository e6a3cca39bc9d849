"""Test scanning for plaintext and encoded secrets. All credentials here are fake."""

import bz2
import gzip
import json
import lzma
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from io import BytesIO
from itertools import product
from string import ascii_letters, digits
from urllib.parse import quote_plus
from zipfile import ZIP_DEFLATED, ZipFile

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from assaymill.llm import encodings
from assaymill.llm.secret_scan import redact, scan, find_secrets
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

SECRET = "password = 'made-up-value'"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def make_compressed_encoder(compress):
    return lambda text: b64encode(compress(text.encode())).decode()


def zipped(content):
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr("empty.txt", "")
        archive.writestr("settings.env", content)
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "html": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": lambda text: urlsafe_b64encode(text.encode()).decode().rstrip("="),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib": make_compressed_encoder(zlib.compress),
    "deflate": make_compressed_encoder(
        lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)
    ),
    "zip": make_compressed_encoder(zipped),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstd": make_compressed_encoder(zstandard.compress),
    "form": quote_plus,
    "utf-16": lambda text: b64encode(text.encode("utf-16")).decode(),
}
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "abc123",
    "AKIA",
    "A1B2C3D4",
    " é",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plaintext_secrets_match_brute_force(text):
    plaintext_secrets = [secret[:3] for secret in scan(text) if not secret.encodings]
    assert plaintext_secrets == brute_force.plain_secrets(text)


def test_decodes_any_three_nested_encodings():
    for names in product(ENCODERS, repeat=3):
        encoded = SECRET
        for name in names:
            encoded = ENCODERS[name](encoded)
        secrets = [s for s in scan(f"é😀 {encoded} after") if s.kind == "assign"]
        assert secrets, names
        assert all(3 <= s.start < s.end <= 3 + len(encoded) for s in secrets), names


@pytest.mark.parametrize(
    "text, covered, layers",
    [
        ("é ?token%3Dab%2563def&x", "ab%2563def", ["url", "url"]),
        ("é token = \\u0061bcdef;", "\\u0061bcdef", ["unicode"]),
        (json.dumps(json.dumps({"secret": "abcdef"})), "abcdef", ["unicode"]),
        ("é a/dG9rZW49YWJjZGVm", "YWJjZGVm", ["base64"]),
        ("é q=my+token+%3D++ab+c%2Fdef&x", "ab+c%2Fdef", ["url"]),
        ("é " + "\0".join("token=abcdef;"), "\0".join("abcdef"), ["wide"]),
        ("é " + "\0\0\0".join("token=abcdef"), "\0\0\0".join("abcdef"), ["wide"]),
    ],
)
def test_span_covers_only_encoded_secret(text, covered, layers):
    (secret,) = scan(text)
    assert (text[secret.start : secret.end], secret.encodings) == (covered, layers)


def test_scans_line_wrapped_concatenated_and_truncated_streams():
    wrapped = encodebytes(f"{'. ' * 25}{ACCESS_KEY}".encode()).decode()
    gzip_members = gzip.compress(b"nothing") + gzip.compress(ACCESS_KEY.encode())
    concatenated = b64encode(gzip_members).decode()
    for text in (wrapped, json.dumps(wrapped), concatenated, concatenated[:-8]):
        assert [secret.kind for secret in scan(text)] == ["access"]


def test_handles_archive_truncated_at_any_offset():
    archive = ENCODERS["zip"](SECRET)
    kinds = {s.kind for end in range(len(archive)) for s in scan(archive[:end])}
    assert kinds == {"assign"}


def test_repeated_character_is_not_flagged_as_decompression_bomb():
    for character in f"{ascii_letters}{digits}+/":
        assert "opaque" not in {s.kind for s in scan(character * 20_000, room_bytes=0)}


def test_decoding_depth_is_unlimited():
    secrets = scan("token%" + "25" * 200 + "3Dabcdef")
    assert [s.encodings for s in secrets if s.kind == "assign"] == [["url"] * 201]


@pytest.mark.parametrize("filler", ["plain words ", "漢字かな"])
def test_long_clean_line_with_nested_escapes_is_not_flagged(filler):
    nested_escapes = f"&{'amp;' * 60} %252520"
    assert scan(filler * 20_000 + nested_escapes + filler * 20_000, room_bytes=0) == []


@settings(deadline=None)
@given(*[st.lists(st.sampled_from([" ", "%20", "&#32;", "%2520"]), max_size=9)] * 2)
def test_detects_assignment_with_plain_or_encoded_spaces(spaces_before, spaces_after):
    text = f"a b c token{''.join(spaces_before)}={''.join(spaces_after)}abc%64ef d e f"
    assert [text[s.start : s.end] for s in scan(text)] == ["abc%64ef"]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    def decode_to_self(layer, budget):
        yield encodings.Layer(layer.content, layer, "quine", lambda *span: span)

    monkeypatch.setattr(encodings, "from_compressed", decode_to_self)
    assert [secret.kind for secret in scan(SECRET)] == ["assign"]


def test_gzip_bomb_is_reported_as_opaque():
    bomb = ENCODERS["gzip"](" " * 5_000_000 + SECRET)
    assert [secret.kind for secret in scan(bomb)] == ["assign"]
    assert ("opaque", 0) in [secret[:2] for secret in scan(bomb, room_bytes=1000)]


def test_zstandard_bomb_is_reported_as_opaque():
    bomb = ENCODERS["zstd"](" " * 5_000_000 + SECRET)
    # Zstandard stores short literals uncompressed, so the secret appears in two layers.
    assert [s.encodings for s in scan(bomb)] == [["base64", "zstd"], ["base64"]]
    assert ("opaque", 0) in [secret[:2] for secret in scan(bomb, room_bytes=1000)]


def test_dataframe_scan_matches_per_text_scan(spark):
    texts = [*EDGE_CASE_TEXTS, ". " * 600_000 + ACCESS_KEY, "&#99999999; \\ud800 %ff"]
    texts += ["\0".join(SECRET), *(encode(SECRET) for encode in ENCODERS.values())]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = collect_sorted_rows(docs_df.select("doc_id", find_secrets(col("text"))))
    assert [secrets for _, secrets in actual] == [scan(text or "") for text in texts]


def test_redaction_masks_only_secrets(spark):
    row_with_secrets = (1, f"é token={'ab12' * 8}, {ACCESS_KEY}.")
    docs_df = documents(
        spark,
        [
            row_with_secrets,
            row_with_secrets,
            (2, "clean"),
            (3, None),
            (None, ACCESS_KEY),
        ],
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("n_chars", lit(99))
    redacted_row = (1, "é token=[REDACTED], [REDACTED].", 31)
    assert redact(docs_df).dtypes == docs_df.dtypes
    assert collect_sorted_rows(redact(docs_df), "doc_id", "text", "n_chars") == [
        (None, "[REDACTED]", 10),
        redacted_row,
        redacted_row,
        (2, "clean", 99),
        (3, None, 99),
    ]
    assert redact(documents(spark, [])).isEmpty()
