"""Brute-force reference implementations of the operators, independent of the library under test."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def least_reachable(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_groups(docs, shingle_words: int) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(candidates, 2)
    )
    component_ids = least_reachable(
        (i, j)
        for i, j, n_shared, n_total in pairs
        if 100 * n_shared >= 80 * (n_total - n_shared)
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def repeats(docs, length: int) -> list[tuple]:
    """Return (doc ID, size in bytes, repeated spans, retained bytes) for each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        text[pos : pos + length]
        for _, text in texts
        for pos in range(len(text) - length + 1)
    )
    rows = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return rows


def passages(docs, length: int, n_words: int) -> list[list[dict]]:
    """Return the union of each document's repeated byte spans and repeated n-grams of ``n_words`` words."""

    def get_ngram_spans(text: bytes) -> list[tuple[int, int]]:
        words = list(re.finditer(rb"\S+", text))
        return [
            (first.start(), last.end())
            for first, last in zip(words, words[n_words - 1 :])
        ]

    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start:end] for text in texts for start, end in get_ngram_spans(text)
    )
    rows = []
    for text, (_, _, spans, _) in zip(texts, repeats(docs, length)):
        mask = bytearray(len(text))
        repeated_ngram_spans = [
            (start, end)
            for start, end in get_ngram_spans(text)
            if counts[text[start:end]] > 1
        ]
        for start, end in repeated_ngram_spans + [
            (span["start"], span["end"]) for span in spans
        ]:
            mask[start:end] = b"x" * (end - start)
        rows.append(
            [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"x+", mask)
            ]
        )
    return rows


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(text: str | None, window: int) -> set[tuple]:
    words = tokenize_words(text)
    return {
        words[pos : pos + window]
        for pos in range(max(len(words) - window + 1, bool(words)))
    }


def contamination(docs, items, window: int) -> list[tuple]:
    """Return (doc ID, word count, matched word count, sorted matching item IDs) for each document."""
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        for phrase in word_ngrams(text, window):
            item_ids_by_phrase[phrase] |= {str(item_id)} - {"None"}
    lengths = {len(phrase) for phrase in item_ids_by_phrase}
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in item_ids_by_phrase:
                    matched_positions.update(range(pos, pos + length))
                    matched_item_ids |= item_ids_by_phrase[words[pos : pos + length]]
        rows.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return rows


def proximity_matches(docs, items, window: int, slop: int) -> list[tuple]:
    """Return (doc ID, item ID, start, end, skipped word count) for each match."""
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        for item_id, phrase in (
            (item_id, phrase)
            for item_id, item_text in items
            for phrase in word_ngrams(item_text, window)
        ):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                lookahead = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if None not in ends:
                    rows.append(
                        (
                            doc_id,
                            str(item_id),
                            start,
                            ends[-1],
                            ends[-1] - start - len(phrase),
                        )
                    )
    return rows


def nearest(vectors, query_ids, k: int) -> list[tuple]:
    """Return (query ID, rank, neighbour ID, cosine similarity) for each query's ``k`` nearest neighbours."""
    valid_vectors = {
        i: np.array(v, float)
        for i, v in vectors
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    unit_vectors = {
        i: vector / math.hypot(*vector) for i, vector in valid_vectors.items()
    }
    rows = []
    for query_id in set(query_ids) & set(unit_vectors):
        ranked = sorted(
            (-math.fsum(vector * unit_vectors[query_id]), i)
            for i, vector in unit_vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


class KneserNey:
    """Recursive implementation of the interpolated modified Kneser-Ney language model over token lists."""

    def __init__(self, sequences, order: int, n_tokens: int):
        self.order, self.n_tokens = order, n_tokens
        self.counts = {
            order: Counter(
                ngram for tokens in sequences for ngram in self.grams(tokens)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.spare = Counter()
        for n, counts in self.counts.items():
            n1, n2, n3, n4 = (list(counts.values()).count(k) for k in (1, 2, 3, 4))
            self.discounts[n] = (0, 0.5, 1.0, 1.5)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimates = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                self.discounts[n] = (
                    (0, *estimates) if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, tokens):
        padded = ["begin"] * (self.order - 1) + list(tokens) + ["end"]
        return [tuple(padded[pos : pos + self.order]) for pos in range(len(tokens) + 1)]

    def chance(self, ngram) -> float:
        if not ngram:
            return 1 / self.n_tokens
        lower_order_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, tokens) -> float:
        return math.exp(
            -np.mean([math.log(self.chance(ngram)) for ngram in self.grams(tokens)])
        )
