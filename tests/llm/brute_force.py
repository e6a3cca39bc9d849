"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations
from math import inf
from string import ascii_lowercase, ascii_uppercase

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def contamination(docs, benchmark_items, window=13):
    """Return (doc ID, word count, matched word count, sorted item IDs, contaminated) rows."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    lengths, report = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        tokens = words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items.update(
                        str(item) for item in item_ids if item is not None
                    )
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_items),
                is_contaminated,
            )
        )
    return sorted(report)


def proximity_match_positions(text, phrase, slop):
    """Return all word positions spanned by in-order phrase matches within ``slop``."""
    tokens = words(text)
    phrase_tokens = words(phrase)
    positions = set()
    for start in (pos for pos, word in enumerate(tokens) if word == phrase_tokens[0]):
        remaining = list(phrase_tokens)
        for pos in range(start, min(start + len(phrase_tokens) + slop, len(tokens))):
            if tokens[pos] == remaining[0]:
                remaining.pop(0)
            if not remaining:
                positions.update(range(start, pos + 1))
                break
    return positions


def shingles(text, width=5):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def similar_pairs(sets, threshold_pct):
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if 100 * min(len(sets[a]), len(sets[b])) >= threshold_pct * len(sets[a])
        and (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    }


def similar_groups(docs, width=5, threshold_pct=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in similar_pairs(shingle_sets, threshold_pct):
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted((d, len(shingle_sets[d]), min(groups[d])) for d, _ in docs)


def ngram_counts(text):
    """Count 1- to 3-grams as prefixes of (letter, previous char, next char) tuples."""
    chars = [c.lower()[0] if c.isalpha() else " " for c in f" {text or ''} "]
    triples = [t for t in zip(chars[1:], chars, chars[2:]) if t[0] != " "]
    return Counter(triple[:n] for triple in triples for n in (1, 2, 3))


def ngram_profile(counts, size):
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def plain_secrets(text, whole_matches=False):
    assignment_prefix = r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
    rules = [
        (
            "assign",
            re.compile(assignment_prefix + "([A-Za-z0-9+/_.=-]+)", re.I | re.A),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        gap = capacity - sum(current_bin[:-1])
        pairs = [
            p for p in combinations(remaining, 2) if current_bin[-1] < sum(p) <= gap
        ]
        if pairs:
            best_pair = max(pairs, key=lambda p: (sum(p), min(p)))
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in best_pair:
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def unigram_token_count(word, scores):
    """Count tokens in the best segmentation; unknown characters use one token per byte."""
    unknown_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 20), end)
            if word[start:end] in scores
        ]
        if word[end - 1] not in scores:
            n_bytes = len(word[end - 1].encode())
            candidates.append((best[-1][0] + unknown_score, best[-1][1] + n_bytes))
        best.append(
            max(candidates, key=lambda candidate: candidate[0], default=(-inf, 0))
        )
    return best[-1][1]
