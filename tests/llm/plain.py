"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import tiktoken

from tapewatch.llm.bpe import BytePairCoder


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def build_tiktoken_encoding(coder: BytePairCoder) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=coder.pattern,
        mergeable_ranks=dict(coder.ranks),
        special_tokens={},
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def compute_component_ids(
    texts: Mapping[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    """Compare all pairs by Jaccard similarity and map each document to the smallest id in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]
    return {doc_id: doc_id for doc_id in texts} | find_connected_components(edges)


def find_connected_components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(union := components[a] | components[b], union)
            )
    return {node: min(members) for node, members in components.items()}


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``length``-byte windows that repeat anywhere in ``texts``."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[offset : offset + length]
        for content in contents
        for offset in range(len(content) - length + 1)
    )
    spans = []
    for content in contents:
        mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if counts[content[offset : offset + length]] > 1:
                mask[offset : offset + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def compute_base_metrics(text: str | None) -> dict:
    tokens = words(text)
    ngram_starts = defaultdict(list)
    for start in range(len(tokens) - 7):
        ngram_starts[tuple(tokens[start : start + 8])].append(start)
    repeated_positions = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def allocate_source_targets(
    sizes: Mapping, weights: Mapping, total: float, max_copies: int
) -> dict:
    """Allocate ``total`` by weight, capping each source at ``max_copies`` times its size and reallocating the rest."""
    total_weight = sum(weights[source] for source in sizes)
    targets = {
        source: total * weights[source] / total_weight if total_weight else 0.0
        for source in sizes
    }
    capped_targets = {
        source: max_copies * size
        for source, size in sizes.items()
        if targets[source] > max_copies * size
    }
    if not capped_targets:
        return targets
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return capped_targets | allocate_source_targets(
        uncapped_sizes, weights, total - sum(capped_targets.values()), max_copies
    )


def top_k(
    queries: Mapping[int, list],
    vectors: Mapping[int, list],
    k: int,
    exclude_self: bool = True,
) -> list[tuple]:
    """Return ``(query_id, rank, vec_id, score)`` rows for each query's top ``k`` vectors by dot product."""
    hits = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id if exclude_self else None},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return hits
