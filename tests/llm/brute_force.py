"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))


def least_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the set of word shingles used to compare documents."""
    tokens = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_components(
    texts: dict[int, str | None], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return ``(id, n_shingles, component_id, n_links)`` using the Jaccard similarity of every overlapping pair."""
    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}
    postings = defaultdict(list)
    edges = []
    for key, shingle_set in shingle_sets.items():
        for other, overlap in Counter(
            other for shingle in shingle_set for other in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingle_set) + len(shingle_sets[other]) - overlap
            ):
                edges.append((key, other))
        for shingle in shingle_set:
            postings[shingle].append(key)
    component_ids = least_reachable(shingle_sets, edges)
    degrees = Counter(key for edge in edges for key in edge)
    return sorted(
        (key, len(shingle_set), component_ids[key], degrees[key])
        for key, shingle_set in shingle_sets.items()
    )


def cosine_components(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple]:
    """Return ``(row, n_links, component_id, kept)`` using the cosine similarity of every pair."""
    normalized = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = least_reachable(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]


def benchmark_windows(
    items: Iterable[tuple], width: int = 13
) -> dict[int, dict[tuple, set]]:
    """Build an inverted index from word n-grams to benchmark item IDs, grouped by n-gram length."""
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        tokens = words(text)
        size = min(width, len(tokens))
        for i in range(len(tokens) - size + 1 if tokens else 0):
            ngram_index[size][tuple(tokens[i : i + size])].add(item_id)
    return ngram_index


def benchmark_hits(
    text: str | None, ngram_index: dict[int, dict[tuple, set]]
) -> tuple[set[int], list[str]]:
    """Return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    tokens, positions, item_ids = words(text), set(), set()
    for size, ngrams in ngram_index.items():
        for i in range(len(tokens) - size + 1):
            if matched_ids := ngrams.get(tuple(tokens[i : i + size])):
                positions.update(range(i, i + size))
                item_ids |= matched_ids
    return positions, sorted(
        str(item_id) for item_id in item_ids if item_id is not None
    )


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    """Return the starting word position and family for each mention of a common licence family."""
    tokens = words(text)
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    return [
        (i, label)
        for i in range(len(tokens))
        for label, name in names.items()
        if name.startswith(tokens[i])
        and tokens[i : i + name.count(" ") + 1] == name.split()
    ]


def find_high_confidence_secrets(
    text: str | None, full_match: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for assigned credentials, access keys and hex strings, sorted by start offset."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if full_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])
