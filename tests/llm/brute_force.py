"""Brute-force reference implementations of the training-data operators, in plain Python."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_classes(rows: list[tuple], threshold: str) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    roots, min_jaccard = {doc_id: doc_id for doc_id in shingles}, Fraction(threshold)
    for a, b in combinations(shingles, 2):
        intersection_size = roots[a] != roots[b] and len(shingles[a] & shingles[b])
        if intersection_size and intersection_size >= min_jaccard * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def remove_common_lines_reference(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(string.whitespace).translate(_ASCII_LOWER)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in filter(normalize, lines):
            doc_ids_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def remove_repeated_spans_reference(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_by_span, results = {}, []
    for doc_id, data in encoded_docs:
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_span.setdefault(data[start : start + length], doc_id)
                < doc_id
            ):
                is_removed[start : start + length] = [True] * length
        removed_spans = [
            list(span)
            for removed, span in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [(span[0], span[-1] + 1) for span in removed_spans],
                kept_bytes,
            )
        )
    return results
