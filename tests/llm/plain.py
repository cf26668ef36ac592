"""Brute-force reference implementations of the operators. Documents are (doc_id, text) pairs."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import regex

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(starts, width: int, length: int) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    groups = [
        list(group)
        for is_covered, group in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    ]
    return [(group[0], group[-1] + 1) for group in groups]


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = tuple(words((text or "").translate(_ASCII_LOWERCASE_TABLE)))
    return frozenset(windows(tokens, width) or ([tokens] if tokens else []))


def find_similar_pairs(
    documents, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int]]:
    """Return index pairs of documents whose shingle sets meet the Jaccard similarity threshold."""
    sets = [shingles(text, width) for _, text in documents]
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def components(documents, width: int = 5, threshold_pct: int = 80) -> list[tuple]:
    clusters = [{index} for index in range(len(documents))]
    for a, b in find_similar_pairs(documents, width, threshold_pct):
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    min_doc_ids = [
        min({documents[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles(text, width)), min_doc_ids[index], len(clusters[index]))
        for index, (doc_id, text) in enumerate(documents)
    ]


def base_measurements(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated_starts = [
        start for start, window in enumerate(windows(tokens, 8)) if counts[window] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(coverage_mask(repeated_starts, 8, len(tokens))),
    )


def overlaps(text: str | None, item: str | None) -> bool:
    """Return whether any alignment matches at least 13 of 16 tokens, or every token of an item shorter than 13."""
    segmented_texts = (
        regex.sub(r"[\p{Han}\p{Hiragana}\p{Thai}]", r" \g<0> ", (value or "").lower())
        for value in (text, item)
    )
    document, item = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", value) for value in segmented_texts
    )
    token_by_pos = dict(enumerate(document))
    for shift in {
        pos - offset
        for offset, token in enumerate(item)
        for pos in token_by_pos
        if token_by_pos[pos] == token
    }:
        matches = [
            token_by_pos.get(shift + offset) == token
            for offset, token in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 16]) >= min(13, len(item))
            for start in range(len(item))
        ):
            return True
    return False


def remove_repeated_spans(documents, width: int, shared_width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        window
        for doc_id, data in encoded
        if doc_id is not None
        for window in windows(data, width)
    )
    doc_freqs = Counter(
        window
        for doc_id, data in set(encoded)
        if doc_id is not None
        for window in set(windows(data, shared_width))
    )
    rows = []
    for doc_id, data in encoded:
        indexed = data if doc_id is not None else b""
        mask = coverage_mask(
            [
                start
                for start, window in enumerate(windows(indexed, width))
                if counts[window] > 1
            ],
            width,
            len(data),
        )
        shared_starts = [
            start
            for start, window in enumerate(windows(indexed, shared_width))
            if doc_freqs[window] > 1
        ]
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(mask),
                runs(mask),
                deduped_bytes,
                sum(coverage_mask(shared_starts, shared_width, len(data))),
            )
        )
    return rows


def remove_seen_spans(documents, width: int) -> list[tuple]:
    min_doc_ids = {}
    for doc_id, text in documents:
        for window in windows(tuple(words(text)), width) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    rows = []
    for doc_id, text in documents:
        tokens = tuple(words(text))
        doc_windows = windows(tokens, width) if doc_id is not None else []
        mask = coverage_mask(
            [
                start
                for start, window in enumerate(doc_windows)
                if min_doc_ids[window] < doc_id
            ],
            width,
            len(tokens),
        )
        deduped_text = " ".join(
            word
            for word, is_duplicate in zip(tokens, mask, strict=True)
            if not is_duplicate
        )
        rows.append((doc_id, len(tokens), sum(mask), runs(mask), deduped_text))
    return rows


def count_word_pieces(word: str, vocabulary: set[str]) -> int:
    """Count WordPiece tokens using greedy longest-match-first. Return 0 if the word can't be tokenized."""
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 40), start, -1)
        matching_ends = (end for end in ends if prefix + word[start:end] in vocabulary)
        if (start := next(matching_ends, None)) is None:
            return 0
        count += 1
    return count


def collocations(
    documents, max_words: int = 3, min_count: int = 10, limit: int = 2000
) -> list[tuple]:
    """Return the top-ranked collocations per language. ``documents`` contains (text, lang) pairs."""
    counts_by_lang, rows = defaultdict(Counter), []
    for text, lang in documents:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        ):
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    windows(tuple(words(segment)), size)
                )
    for lang, freqs in counts_by_lang.items():
        total_words, ranked = (
            sum(count for ngram, count in freqs.items() if len(ngram) == 1),
            [],
        )
        candidates = {
            ngram: count
            for ngram, count in freqs.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed_ngrams = {
            subgram
            for ngram in candidates
            for size in range(2, len(ngram))
            for subgram in windows(ngram, size)
            if 100 * freqs[ngram] >= 50 * freqs[subgram]
        }
        for ngram in candidates.keys() - subsumed_ngrams:
            score, k = min(
                (10**6 * freqs[ngram] ** 2 // (freqs[ngram[:k]] * freqs[ngram[k:]]), k)
                for k in range(1, len(ngram))
            )
            ranked.append(
                (
                    " ".join(ngram),
                    freqs[ngram],
                    freqs[ngram[:k]],
                    freqs[ngram[k:]],
                    total_words,
                    score,
                )
            )
        ranked.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(ranked[:limit], 1)]
    return rows


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def k_means(
    rows, num_clusters: int, num_iterations: int, seed: int
) -> tuple[list, list[tuple]]:
    """Cluster (vec_id, integer vector) rows. Return the centroids and each row's id, cluster and squared distance."""

    def find_nearest_centroid(vector) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    shuffled_rows = sorted(
        (i is None, hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), vector)
        for i, vector in rows
    )
    centroids = [vector for *_, vector in shuffled_rows[:num_clusters]]
    for _ in range(num_iterations):
        members = defaultdict(list)
        for _, vector in rows:
            members[find_nearest_centroid(vector)[0]].append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [
                sum(values) // len(vectors) for values in zip(*vectors, strict=True)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]
