"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, zip_longest

WHITESPACE = " \t\n\x0b\x0c\r"
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def remove_common_lines(docs, indexed_docs, min_docs):
    """Yield (id, text, n_lines) for `docs`, removing lines that appear in at least `min_docs` of `indexed_docs`."""

    def normalize_line(line):
        return lowercase_ascii(line.strip(WHITESPACE))

    doc_freq = Counter(
        line
        for _, text in indexed_docs
        for line in set(map(normalize_line, (text or "").split("\n")))
        if line
    )
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        yield doc_id, text and "\n".join(
            line for line in lines if doc_freq[normalize_line(line)] < min_docs
        ), len(lines)


def benchmark_hits(docs, items, ngram_size):
    """Yield each document's n-gram overlap with the benchmark as (id, n_words, n_hit, item_ids)."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), min(ngram_size, len(tokenize(text))) or 1
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids)


def remove_repeats(docs, ngram_size):
    """Yield (id, n_words, remaining words) after removing previously seen n-grams. Document IDs must be unique."""
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def get_shingles(text):
    words = split_words(lowercase_ascii(text))
    return set(sliding_windows(words, min(5, len(words)) or 1))


def near_duplicate_groups(docs, threshold_percent):
    """Group documents by pairwise Jaccard similarity and yield (id, n_shingles, component_id, kept)."""
    shingle_sets = [get_shingles(text) for _, text in docs]
    groups = [{idx} for idx in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if groups[a] is not groups[b] else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for idx in merged:
                groups[idx] = merged
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups):
        component_id = min(
            (docs[idx][0] for idx in group if docs[idx][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, component_id == doc_id


def mix_targets(sizes, weights, max_copies=3):
    """Return each source's target size, allocated by weight and capped at `max_copies` times its input size."""
    capped = set()
    while True:
        remaining_size = sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: Fraction(remaining_size * weights[source], uncapped_weight or 1)
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source for source in targets if targets[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return {
                source: float(targets.get(source, max_copies * size))
                for source, size in sizes.items()
            }
        capped |= over_cap


def base_spans(text):
    """Return (kind, start, end) spans for the four common PII kinds: email, IP address, card and phone number."""

    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_digits = "".join(
            str(digit * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def top_k(queries, vectors, k):
    """Yield (query_id, rank, vec_id, score) for each query's top `k` vectors by dot product, excluding its own ID."""
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        neg_scores = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), i)
            for i, vector in candidates
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )
