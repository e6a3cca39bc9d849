"""Test the built-in queries and the pipeline on the sample tables against brute force."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from assaymill.llm import queries
from assaymill.llm.tokenization import resolve_vocabulary_path


@pytest.fixture(scope="module")
def given(data_dir):
    """Return a function that reads source columns as tuples, sorted by the first column."""

    def read_rows(table_name, *columns):
        source_table = pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*source_table.sort_by(columns[0]).to_pydict().values()))

    return read_rows


@pytest.fixture(scope="module")
def docs(given):
    return given("documents", "doc_id", "text")


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def assert_valid_packing(packed_rows, docs):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_TOKENIZER))
    expected, sequence_lengths = [], Counter()
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 4096):
            piece = np.array(ids[start : start + 4096], "<u4")
            expected.append((doc_id, start // 4096, start, len(piece), crc32(piece)))
    assert [row[:5] for row in packed_rows] == expected
    for *_, length, _, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 4096 + 1


def test_assignment_span_includes_key_name(spark, tmp_path):
    # The credential is a fake test value.
    input_rows = [(1, f"é Token = '{'ab12' * 6}'"), (2, None)]
    docs_df = spark.createDataFrame(input_rows, "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = ["assign:2:35", "hex:11:35"]
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (1, 1, 0, 1, digest(spans), ",".join(spans)),
        (2, 0, 0, 0, digest([]), ""),
    ]
