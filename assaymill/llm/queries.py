"""Predefined corpus operator queries over a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). When an
operator returns texts, spans or files, its query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from assaymill import scratch
from assaymill.llm import (
    capture_index,
    decontamination,
    hash_forest,
    jaccard,
    language,
    packing,
    secret_scan,
    sharding,
    warc,
)
from assaymill.llm.texts import limit_arrow_batch_size
from assaymill.llm.token_counts import UnigramModel, count_tokens
from assaymill.llm.tokenization import token_pieces, resolve_vocabulary_path
from assaymill.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Gambling, pharmacy and adult keywords. A page containing any is labelled as spam.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "viagra", "xxx")

N_SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
QUERY_EVERY = 20
N_NEIGHBOURS = 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table, limiting the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by its path template's spam rate."""
    is_spam = col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    return classify_urls(read(spark, data_dir, "pages"), is_spam, URL_RULES)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items matched."""
    docs, benchmark = (read(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.check_corpus_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = language.learn_profiles(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return jaccard.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each URL and read its records back."""
    base_dir = output_dir or scratch.new_path(spark, "crawl")
    archive_dir = f"{base_dir}/archives"
    index_dir = f"{base_dir}/index"
    pages = read(spark, data_dir, "pages")
    capture_index.write_index(warc.write_archives(pages, archive_dir), index_dir)
    url_bounds = pages.select(capture_index.exact_url_bounds(col("url")))
    records = warc.read_records(
        capture_index.find_captures(url_bounds, index_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_secret_matches(secrets: Column) -> Column:
    """Format full matches as ``kind:start:end``, sorted by start and then kind."""

    def to_sortable_match(secret: Column) -> Column:
        return struct(
            secret.match_start.alias("start"),
            array_position(lit(list(secret_scan.KINDS)), secret.kind),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    matches = sort_array(transform(secrets, to_sortable_match))
    spans = transform(matches, lambda s: concat_ws(":", s.kind, s.start, s.end))
    return array_join(array_distinct(spans), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of plaintext ones."""
    scanned = read(spark, data_dir, "documents").select(
        "doc_id", secret_scan.find_secrets(col("text")).alias("secrets")
    )
    plaintext = F.filter(
        "secrets", lambda s: (size(s.encodings) == 0) & (s.kind != secret_scan.OPAQUE)
    )

    def count_kind(kind: str) -> Column:
        return size(F.filter(plaintext, lambda secret: secret.kind == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(_format_secret_matches(plaintext), 256).alias("base_sha256"),
        _format_secret_matches(col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    docs = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and assign each piece a training sequence and offset."""
    tokenizer_path = resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_sequences(checksummed, SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences using best-two-fit."""
    return tokenize_and_pack(read(spark, data_dir, "documents"), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return hash_forest.find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's source, pre-token count and unigram token count."""
    vocabulary_path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    model = UnigramModel.from_sentencepiece(vocabulary_path)
    counts = count_tokens(read(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "source", "n_pre_tokens", "n_tokens")
