"""Build a generalised suffix automaton over the words of test items and match texts against it."""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import find_runs
from earshot.llm.kernels.words import NOT_ALPHANUMERIC, TokenizedBatch


class Automaton(NamedTuple):
    """Accepts every word n-gram of any item (Blumer et al., JACM 1987). State 0 is the start."""

    symbols: dict[bytes, int]
    moves: list[dict[int, int]]
    # Per state: the length in words of its longest n-gram, and its suffix link.
    longest: list[int]
    link: list[int]
    # Ids of the items containing each window, keyed by the window's state and then its length.
    windows: dict[int, dict[int, set]]
    # Per state: the nearest state with a window on its suffix link chain, itself included, or 0.
    next_window: list[int]


def build_automaton(item_ids: list, texts: list[bytes], window: int) -> Automaton:
    """Index each item's windows: all n-grams of ``window`` words, or the whole item if shorter."""
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC)
    items = [
        words.ids[offset : offset + size].tolist()
        for offset, size in zip(words.first, words.sizes)
    ]
    symbols = {word: symbol for symbol, word in enumerate(words.vocabulary)}
    automaton = Automaton(symbols, [{}], [0], [-1], {}, [])
    _, transitions, max_length, suffix_link, windows, next_window = automaton
    for item in items:
        state = 0
        for symbol in item:
            state = _extend(automaton, state, symbol)

    for item_id, item in zip(item_ids, items):
        state, length = 0, min(window, len(item))
        for n_read, symbol in enumerate(item, 1):
            state = transitions[state][symbol]
            while max_length[suffix_link[state]] >= length:
                state = suffix_link[state]
            if n_read >= length:
                windows.setdefault(state, {}).setdefault(length, set()).add(item_id)

    next_window += [0] * len(suffix_link)
    for state in sorted(range(1, len(suffix_link)), key=max_length.__getitem__):
        next_window[state] = (
            state if state in windows else next_window[suffix_link[state]]
        )
    return automaton


def build_serialized_automaton(items: pa.Table, window: int) -> pa.Table:
    """Return a one-row table with the pickled ``automaton`` of items (``item_id``, ``text``)."""
    automaton = build_automaton(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window
    )
    return pa.table({"automaton": [pickle.dumps(tuple(automaton))]})


def deserialize_automaton(table: pa.Table) -> Automaton:
    """Load the automaton from a table produced by ``build_serialized_automaton``."""
    return Automaton(*pickle.loads(table["automaton"][0].as_py()))


def _extend(automaton: Automaton, last: int, symbol: int) -> int:
    _, transitions, max_length, suffix_link, *_ = automaton
    if symbol in transitions[last]:
        return _split_state(automaton, last, symbol)
    new_state = len(transitions)
    transitions.append({})
    max_length.append(max_length[last] + 1)
    suffix_link.append(0)
    while last >= 0 and symbol not in transitions[last]:
        transitions[last][symbol] = new_state
        last = suffix_link[last]
    if last >= 0:
        suffix_link[new_state] = _split_state(automaton, last, symbol)
    return new_state


def _split_state(automaton: Automaton, source: int, symbol: int) -> int:
    """Return the state whose longest n-gram is ``source``'s plus ``symbol``, cloning if needed."""
    _, transitions, max_length, suffix_link, *_ = automaton
    target = transitions[source][symbol]
    if max_length[target] == max_length[source] + 1:
        return target
    clone = len(transitions)
    transitions.append(dict(transitions[target]))
    max_length.append(max_length[source] + 1)
    suffix_link.append(suffix_link[target])
    suffix_link[target] = clone
    while source >= 0 and transitions[source].get(symbol) == target:
        transitions[source][symbol] = clone
        source = suffix_link[source]
    return clone


def search(automaton: Automaton, texts: list[bytes]) -> dict:
    """Return each text's ``n_words``, qualifying ``longest_match``, ``spans`` and ``item_ids``."""
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC)
    vocabulary_symbols = [automaton.symbols.get(word, -1) for word in words.vocabulary]
    symbols = np.array(vocabulary_symbols, np.int32)[words.ids]
    text_indices = words.owners()
    is_matched = np.zeros(len(symbols), np.bool_)
    longest_match = [0] * len(texts)
    item_ids = [set() for _ in texts]
    for text_index, (offset, size) in enumerate(
        zip(words.first.tolist(), words.sizes.tolist())
    ):
        matched_windows = set()
        for end, match_length, state, length in _stream(
            automaton, symbols[offset : offset + size]
        ):
            is_matched[offset + end - length : offset + end] = True
            longest_match[text_index] = max(longest_match[text_index], match_length)
            matched_windows.add((state, length))
        item_ids[text_index].update(
            *[automaton.windows[state][length] for state, length in matched_windows]
        )

    run_offsets, run_sizes = find_runs(np.where(is_matched, text_indices, -1))
    run_offsets, run_sizes = (
        run_offsets[is_matched[run_offsets]],
        run_sizes[is_matched[run_offsets]],
    )
    starts = words.spans(run_offsets)[:, 0]
    ends = words.spans(run_offsets + run_sizes - 1)[:, 1]
    spans = [[] for _ in texts]
    for text_index, offset, size, start, end in zip(
        text_indices[run_offsets], run_offsets, run_sizes, starts, ends
    ):
        first_word = offset - words.first[text_index]
        spans[text_index].append((first_word, first_word + size, start, end))
    return {
        "n_words": words.sizes,
        "longest_match": longest_match,
        "spans": spans,
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _stream(
    automaton: Automaton, symbols: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (end, longest match length, window state, window length) for each window occurrence."""
    _, transitions, max_length, suffix_link, windows, next_window = automaton
    positions = np.flatnonzero(symbols >= 0)
    state = match_length = end = 0
    for position, symbol in zip(positions.tolist(), symbols[positions].tolist()):
        if position != end:
            state = match_length = 0
        while symbol not in transitions[state]:
            state = suffix_link[state]
            match_length = max_length[state]
        state = transitions[state][symbol]
        match_length = match_length + 1
        end = position + 1
        window_state = next_window[state]
        while window_state:
            for length in windows[window_state]:
                if length <= match_length:
                    yield end, match_length, window_state, length
            window_state = next_window[suffix_link[window_state]]
