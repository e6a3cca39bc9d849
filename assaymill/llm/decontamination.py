"""Find and remove training documents that contain benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from assaymill.llm.phrase_index import build_index, find_passages, indexed_documents
from assaymill.operators.skew import with_join_hint
from assaymill.scratch import WIDE_ROW_OPTIONS, discard, materialise

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each indexed document's overlap with a benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any matched passage), the
    sorted ``item_ids`` as strings, and ``contaminated``, which is true if there is a
    match and at least ``min_hit_percent`` of the words are covered. Documents with no
    words are clean, as are all documents if the benchmark is empty. Items with a null
    id count towards ``n_hit`` but aren't listed. Duplicate documents each produce an
    identical row, and different texts with the same id are evaluated separately.
    """
    doc_keys = ["doc_id", "text_hash"]
    doc_window = Window.partitionBy(doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        find_passages(index, benchmark, window, slop)
        .withColumn("n_new", n_new_words)
        .groupBy(doc_keys)
        .agg(
            expr("sum(n_new) AS n_hit"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    meets_threshold = f"100 * n_hit >= {int(min_hit_percent)} * n_words"
    return (
        indexed_documents(index)
        .hint("merge")
        .join(hits, doc_keys, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({meets_threshold}, false) AS contaminated",
        )
    )


def check_corpus_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Run ``compute_contamination`` against a temporary index of ``docs``."""
    index = materialise(build_index(docs), WIDE_ROW_OPTIONS)
    report = materialise(compute_contamination(index, benchmark, **settings))
    discard(index)
    return report


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return the uncontaminated documents with all their columns.

    Rows with a null id are dropped, as are all rows of an id with any contaminated text.
    """
    report = check_corpus_contamination(docs, benchmark, **settings)
    contaminated_ids = with_join_hint(report.filter("contaminated").select("doc_id"))
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    return docs_with_id.join(
        contaminated_ids, docs.doc_id == contaminated_ids.doc_id, "left_anti"
    )
