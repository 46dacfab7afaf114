"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from kerbsight.llm.kneser_ney import FALLBACK_DISCOUNTS


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_counts(text: str, size: int = 5) -> Counter:
    words = split_words(text.lower())
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return Counter(tuple(words[start : start + size]) for start in starts)


def weighted_jaccard(one: Counter, other: Counter) -> float:
    intersection = sum(min(one[key], other[key]) for key in one.keys() & other.keys())
    return intersection and intersection / (one.total() + other.total() - intersection)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    counts = {
        doc_id: shingle_counts(text)
        for doc_id, text in texts.items()
        if text is not None
    }
    edges = (
        (a, b)
        for a, b in combinations(counts, 2)
        if texts[a] == texts[b] or weighted_jaccard(counts[a], counts[b]) >= threshold
    )
    return connected_components(texts, edges)


def common_prefix(one, other) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(one, other)) if a != b)
    return next(mismatches, min(len(one), len(other)))


def remove_repeated_passages(
    texts: dict[int, str | None],
    min_chars: int,
    min_lines: int,
    min_documents: int = 10,
) -> dict:
    doc_freq = Counter(
        line for text in texts.values() if text for line in {*text.split("\n")}
    )
    common_lines = {
        line
        for line, count in doc_freq.items()
        if count >= min_documents and split_words(line)
    }
    seen_suffixes, results = defaultdict(list), {}
    for doc_id in sorted(texts):
        lines = [] if texts[doc_id] is None else texts[doc_id].split("\n")
        removed = set()
        for start, line in enumerate(lines):
            suffix = lines[start:]
            length = max(
                (common_prefix(suffix, previous) for previous in seen_suffixes[line]),
                default=0,
            )
            if length >= min_lines and sum(map(len, suffix[:length])) >= min_chars:
                removed.update(range(start, start + length))
            elif length >= min_lines:
                removed.update(
                    i for i in range(start, start + length) if lines[i] in common_lines
                )
            seen_suffixes[line].append(suffix)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = (deduped_text if lines else None, len(removed))
    return results


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


class KneserNey:
    """Textbook recursive Kneser-Ney smoothing, backed by dictionaries."""

    def __init__(self, texts, order: int):
        self.order = order
        counts = Counter(ngram for text in texts if text for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n1, n2, n3, n4 = (Counter(counts.values())[k] for k in (1, 2, 3, 4))
            self.discounts[n] = (0, *FALLBACK_DISCOUNTS)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimated = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                if min(estimated) > 0:
                    self.discounts[n] = (0, *estimated)
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + text.encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )
