"""Detect personal data (PII) in a batch of texts and extract terms from the remaining text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash

from earshot.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    hash_values,
    sizes_to_offsets,
)

# Number of leading characters kept when a term is generalized.
STEM_LENGTH = 3

_NOT_DIGITS = bytes(byte for byte in range(256) if byte not in b"0123456789")


def _digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_digits(match))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each entity type. (*SKIP) doesn't change the matches, but avoids
# retrying a failed run from each of its characters.
ENTITY_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}


def find_entities(texts: list[bytes], protected_pattern: str | None) -> dict:
    """Return each text's entity matches as (type, start, end, entity hash) tuples."""
    return {
        "entities": [
            list(_iter_entity_matches(text, protected_pattern)) for text in texts
        ]
    }


def list_terms(
    texts: pa.Array,
    text_hashes: np.ndarray,
    protected_pattern: str | None,
    text_filter: np.ndarray,
) -> dict:
    """Return the distinct terms of each text whose hash passes ``text_filter``."""
    selected = np.flatnonzero(_might_contain(text_hashes, text_filter))
    terms, text_indices = _find_non_entity_terms(
        texts.take(selected).to_pylist(), protected_pattern
    )
    return {"text_hash": text_hashes[selected][text_indices], "term": terms}


def count_terms(
    texts: pa.Array,
    text_hashes: np.ndarray,
    protected_pattern: str | None,
    term_filter: np.ndarray,
    duplicate_filter: np.ndarray,
) -> dict:
    """Compute the document frequency of each term that passes ``term_filter``.

    A text that passes ``duplicate_filter`` may have duplicates elsewhere, so its terms are emitted
    unaggregated, keyed by its hash. Counts for all other texts are aggregated under a null hash.
    """
    terms, text_indices = _find_non_entity_terms(texts.to_pylist(), protected_pattern)
    is_selected = _might_contain(terms, term_filter)
    maybe_duplicate = _might_contain(text_hashes, duplicate_filter)[text_indices]
    aggregated_terms, n_texts = np.unique(
        terms[is_selected & ~maybe_duplicate], return_counts=True
    )
    unaggregated_rows = np.flatnonzero(is_selected & maybe_duplicate)
    hashes = [
        pa.nulls(len(aggregated_terms), pa.int64()),
        pa.array(text_hashes[text_indices[unaggregated_rows]]),
    ]
    return {
        "text_hash": pa.concat_arrays(hashes),
        "term": np.concatenate([aggregated_terms, terms[unaggregated_rows]]),
        "n_texts": np.concatenate([n_texts, np.ones_like(unaggregated_rows)]),
    }


def locate_terms(texts: list[bytes], term_filter: np.ndarray) -> dict:
    """Return every occurrence of the words that pass ``term_filter``, grouped by text."""
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC)
    hashes = hash_values(words.vocabulary).view(np.int64)
    selected = np.flatnonzero(_might_contain(hashes, term_filter)[words.ids])
    stems = [_stem(words.vocabulary[word_id]) for word_id in words.ids[selected]]
    starts, ends = words.spans(selected).T
    columns = [
        hashes[words.ids[selected]],
        hash_values(stems).view(np.int64),
        stems,
        starts,
        ends,
    ]
    rows = pa.StructArray.from_arrays(
        columns, ["term", "stem_term", "stem", "start", "end"]
    )
    counts_per_text = np.bincount(words.owners()[selected], minlength=len(texts))
    return {
        "occurrences": pa.ListArray.from_arrays(sizes_to_offsets(counts_per_text), rows)
    }


def _iter_entity_matches(
    text: bytes, protected_pattern: str | None
) -> Iterator[tuple[str, int, int, int]]:
    has_enough_digits = len(text.translate(None, _NOT_DIGITS)) >= 4
    can_match = dict.fromkeys(ENTITY_PATTERNS, has_enough_digits) | {
        "email": b"@" in text
    }
    rules = {
        entity_type: rule
        for entity_type, rule in ENTITY_PATTERNS.items()
        if can_match[entity_type]
    }
    rules |= {"protected": (protected_pattern, bool)} if protected_pattern else {}
    for entity_type, (pattern, is_valid) in rules.items():
        for match in regex.finditer(pattern, text.decode()):
            if is_valid(match[0]):
                entity = (
                    _digits(match[0])
                    if entity_type in ("card", "phone")
                    else match[0].lower()
                )
                yield entity_type, *match.span(), xxhash.xxh3_64_intdigest(
                    entity.encode()
                ) >> 1


def _find_non_entity_terms(
    texts: list[bytes], protected_pattern: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term, text index) pairs for words outside all entity matches."""
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC)
    is_non_entity = np.ones(len(words.ids), np.bool_)
    starts, ends = np.ascontiguousarray(words.spans(np.arange(len(words.ids))).T)
    for text, offset, size in zip(texts, words.first, words.sizes):
        text_slice = slice(offset, offset + size)
        for _, start, end, _ in _iter_entity_matches(text, protected_pattern):
            entity_slice = slice(
                ends[text_slice].searchsorted(start, "right"),
                starts[text_slice].searchsorted(end),
            )
            is_non_entity[text_slice][entity_slice] = False
    terms, term_ids = np.unique(_term_hashes(words).ravel(), return_inverse=True)
    term_ids = term_ids.reshape(-1, 2)[words.ids[is_non_entity]]
    text_indices = words.owners()[is_non_entity]
    pairs = np.sort(term_ids * len(texts) + text_indices[:, None], axis=None)
    term_ids, text_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
    )
    return terms[term_ids], text_indices


def _stem(word: bytes) -> bytes:
    return word.decode()[:STEM_LENGTH].encode() + b"*"


def _term_hashes(words: TokenizedBatch) -> np.ndarray:
    """Return two hashes per vocabulary word: one for the word and one for its stem."""
    stems = list(map(_stem, words.vocabulary))
    return np.column_stack([hash_values(words.vocabulary), hash_values(stems)]).view(
        np.int64
    )


def _might_contain(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    return (bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63)) & 1 == 1
