"""Classify URLs by explicit rules, falling back to path templates learned from labels.

Each host's paths form a tree of segments. From the root down, ids and numbers become
placeholders, and siblings that are rare or have statistically indistinguishable labels
are merged into one ``*`` branch, along with their subtrees. A template is blocked if
its smoothed bad URL rate (``purity``) is high, which also covers its unlabelled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from assaymill.operators.skew import with_join_hint
from assaymill.scratch import discard, materialise

ALLOW, BLOCK = "allow", "block"

# Variable parts of a segment, replaced in order: UUIDs or long hex ids, then numbers.
_PLACEHOLDERS = {
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}": "{id}",
    "[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # A segment with fewer URLs is treated as a variable, such as a title or username.
    min_urls: int = 5
    # A branch with at least this many labels is merged with its siblings if its bad
    # URL rate is within ``max_z`` standard errors of theirs.
    min_labels: int = 10
    max_z: float = 2.0
    # Maximum tree depth. The last level treats the rest of the path as one segment.
    depth: int = 6
    # Smoothing: each template gets ``prior_weight`` pseudocounts at bad rate ``prior``.
    prior: float = 0.5
    prior_weight: float = 2.0
    reject_purity: float = 0.8


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` to any of ``/?#``."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(translate(host, ascii_uppercase, ascii_lowercase), lit(""))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict`` (first on ties)."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name:string,verdict:string>"))


def _normalise_path(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return path


def _summed(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(c).alias(prefix + c) for c in _COUNT_COLUMNS))


def _extend_templates(
    leaves: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append each leaf's segment at this level, or ``*``, to its ``template``."""
    parent_keys = ["host", "template"]
    leaves = leaves.withColumn("segment", get("segments", level))
    branch_counts = materialise(
        _summed(leaves.dropna(subset="segment"), *parent_keys, "segment")
    )
    parent_counts = materialise(_summed(branch_counts, *parent_keys, prefix="all_"))

    # Two-proportion z-test of this branch against its siblings.
    pooled_rate = try_divide("all_n_bad", "all_n_labelled")
    sibling_fraction = 1 - try_divide("n_labelled", "all_n_labelled")
    variance = col("n_labelled") * pooled_rate * (1 - pooled_rate) * sibling_fraction
    residual = col("n_bad") - col("n_labelled") * pooled_rate
    is_similar = (
        (col("n_labelled") >= settings.min_labels)
        & (sibling_fraction > 0)
        & (residual**2 <= settings.max_z**2 * variance)
    )
    wildcards = materialise(
        branch_counts.join(with_join_hint(parent_counts), parent_keys)
        .filter((col("n_urls") < settings.min_urls) | is_similar)
        .select(*parent_keys, "segment", lit("*").alias("wildcard"))
    )
    next_template = concat_ws("/", "template", coalesce("wildcard", "segment"))
    updated_leaves = materialise(
        leaves.join(with_join_hint(wildcards), [*parent_keys, "segment"], "left")
        .withColumn("template", next_template)
        .drop("segment", "wildcard")
    )
    discard(branch_counts, parent_counts, wildcards)
    return updated_leaves


def _build_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and ``shape``."""
    leaves = materialise(
        urls.groupBy("host", "shape")
        .agg(
            expr("count(*) AS n_urls"),
            expr("count(bad) AS n_labelled"),
            expr("count_if(bad) AS n_bad"),
        )
        .withColumn("segments", split("shape", "/", settings.depth + 1))
        .withColumn("template", lit(""))
    )
    (n_levels,) = leaves.selectExpr("coalesce(max(size(segments)), 0)").first()
    for level in range(1, n_levels):
        leaves, previous_leaves = _extend_templates(leaves, level, settings), leaves
        discard(previous_leaves)
    pseudocount = settings.prior_weight
    purity = (col("n_bad") + settings.prior * pseudocount) / (
        col("n_labelled") + pseudocount
    )
    template_stats = materialise(
        _summed(leaves, "host", "template").withColumn("purity", purity)
    )
    scored_leaves = leaves.join(template_stats, ["host", "template"])
    return materialise(scored_leaves.select("host", "shape", "template", "purity"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return a ``verdict`` for each ``url`` from its matching rule, else its template.

    ``is_bad`` is a nullable boolean label, which a matching rule overrides. The other
    output columns are ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
    ``template`` and ``purity``.

    A URL that is null or lacks ``://`` has an empty host and path. An unlabelled
    template's purity equals the prior. Duplicate rows are each counted and classified.
    """
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    rule = match_longest_rule(col("host"), col("path"), rules)
    urls = materialise(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
        )
        .withColumns({"rule": rule, "shape": _normalise_path(col("path"))})
        .withColumn("bad", coalesce(col("rule.verdict") == BLOCK, "bad"))
    )
    template_verdict = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    return urls.join(
        with_join_hint(_build_templates(urls, settings)), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
