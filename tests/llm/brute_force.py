"""Brute-force reference implementations of the corpus operators."""

import os
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from floorwatch.llm.bpe import DEFAULT_TOKENIZER

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
MAX_ID = 2**63 - 1


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _extract_digits(match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def span_report(docs: list[dict], rules: dict) -> list[dict]:
    report = []
    for doc in docs:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match)
        )
        counts = {f"n_{kind}": sum(span[2] == kind for span in spans) for kind in rules}
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        report.append(
            {"doc_id": doc["doc_id"], **counts, "base_sha256": digest(serialized_spans)}
        )
    return report


def _sliding_windows(tokens, size: int) -> list:
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def _remove_duplicate_spans(
    tokens, is_duplicate: list[bool], size: int
) -> tuple[list, dict]:
    drop_mask = [False] * len(tokens)
    for start in np.flatnonzero(is_duplicate):
        drop_mask[start : start + size] = [True] * size
    counts = {
        "n_removed": sum(drop_mask),
        "n_spans": sum(drop for drop, _ in groupby(drop_mask)),
    }
    return [token for token, drop in zip(tokens, drop_mask) if not drop], counts


def _id_sort_key(identifier: int | None) -> int:
    return MAX_ID if identifier is None else identifier


def without_seen_passages(docs: list[dict], size: int = 50) -> list[dict]:
    first_seen, result = {}, []
    for doc in sorted(docs, key=lambda doc: _id_sort_key(doc["doc_id"])):
        words, rank = tuple(WORD_PATTERN.findall(doc["text"] or "")), _id_sort_key(
            doc["doc_id"]
        )
        is_duplicate = [
            first_seen.setdefault(window, rank) < rank
            for window in _sliding_windows(words, size)
        ]
        deduped_words, counts = _remove_duplicate_spans(words, is_duplicate, size)
        result.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                **counts,
                "kept": " ".join(deduped_words),
            }
        )
    return result


def without_repeated_bytes(docs: list[dict], size: int = 200) -> list[dict]:
    texts = [(doc["text"] or "").encode() for doc in docs]
    result = []
    window_counts = Counter(
        window for text in texts for window in _sliding_windows(text, size)
    )
    for doc, text in zip(docs, texts):
        deduped_bytes, counts = _remove_duplicate_spans(
            text,
            [window_counts[window] > 1 for window in _sliding_windows(text, size)],
            size,
        )
        result.append(
            {
                "doc_id": doc["doc_id"],
                "n_bytes": len(text),
                **counts,
                "kept": bytes(deduped_bytes),
            }
        )
    return result


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, size: int = 5) -> set:
    words = tuple((text or "").encode().lower().split())
    return set(_sliding_windows(words, min(size, len(words)))) if words else set()


def jaccard_components(
    docs: list[dict], threshold_pct: int = 75, size: int = 5
) -> list[dict]:
    shingle_sets = {doc["doc_id"]: shingles(doc["text"], size) for doc in docs}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    roots = smallest_reachable(shingle_sets, edges)
    return [
        {"doc_id": a, "n_shingles": len(shingle_sets[a]), "component_id": roots[a]}
        for a in shingle_sets
    ]


def find_cosine_pairs(
    rows: list[dict], threshold: float = 0.93
) -> list[tuple[int, int]]:
    groups = {}
    for row in rows:
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and np.isfinite(vector).all() and vector.any():
            vectors_by_id = groups.setdefault((row["label"], len(vector)), {})
            vectors_by_id[row["vec_id"]] = vector / np.linalg.norm(vector)
    pairs = []
    for vectors_by_id in groups.values():
        ids, vectors = list(vectors_by_id), np.array(list(vectors_by_id.values()))
        similar_indices = np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))
        pairs += [(ids[a], ids[b]) for a, b in similar_indices]
    return pairs


def local_alignment_score(query, passage, match: int, mismatch: int, gap: int) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for query_word in query:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (
                match if query_word == passage_word else -mismatch
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] - gap, row[j] - gap))
        best_score, prev_row = max(best_score, *row), row
    return best_score
