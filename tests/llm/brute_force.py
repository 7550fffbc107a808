"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations

import tiktoken

from fleetgauge.llm.byte_pairs import Vocabulary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def shingle_set(text: str, width: int) -> set[tuple]:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def similar_pairs(
    texts: dict[int, str], width: int, threshold_percent: int
) -> dict[tuple[int, int], float]:
    doc_shingles = sorted(
        (doc_id, shingle_set(text, width)) for doc_id, text in texts.items()
    )
    pairs = {}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        doc_shingles, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            pairs[left_id, right_id] = overlap / (
                len(left_shingles) + len(right_shingles) - overlap
            )
    return pairs


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def remove_repeated_spans(
    texts: dict[int, str], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(substrings)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated
    return results


def alignment_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1][column - 1] + (
                2 if item_word == passage_word else -1
            )
            scores[row][column] = max(
                0, diagonal, scores[row - 1][column] - 1, scores[row][column - 1] - 1
            )
    return max(map(max, scores))


def build_tokenizer(vocabulary: Vocabulary) -> tiktoken.Encoding:
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
