"""Reverse leetspeak, letter spacing and character repetition with a noisy channel model.

An obfuscated segment such as ``s.7.u.u.u.p.1.d`` forms a lattice: each character can be kept, replaced by a letter it
resembles, or deleted as a repeat or separator. The Viterbi algorithm finds the decoding that minimises the edit cost
plus the cost under a character language model. The model is fitted on the whole corpus, so it covers the languages
that appear there. Costs are in nats, and texts are processed as lowercased UTF-8 bytes.
"""

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import chunked, iter_rows

# Maps digits and punctuation to the letters they can stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
# Characters inserted between letters to break up a word.
SEPARATORS = b" .-_*"

LOOK_ALIKE_COST = 2.0
SYMBOL_INSIDE_WORD_COST = 4.0
REPEAT_COST = 1.0
DOUBLE_LETTER_COST = 7.0
SPACING_COST = 0.5
SPLIT_COST = 4.0
# Upper bound on the language model cost of one symbol in any context.
MAX_SYMBOL_COST = 14.0
# A doubled letter is flagged if the total cost of it and the next two symbols exceeds this.
DOUBLE_LETTER_SURPRISAL_THRESHOLD = 16.0
# Hypotheses whose cost exceeds the current best by more than this are pruned.
BEAM_THRESHOLD = 25.0

# Model alphabet: 0 for word boundaries, the 26 letters, and five buckets for non-ASCII bytes.
SYMBOL_BITS, ORDER = 5, 4
BYTE_TO_SYMBOL = bytes(
    27 + byte % 5 if byte > 127 else string.ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)

CHUNK_BYTES = 2**18

_NUM_CONTEXTS = 2 ** (SYMBOL_BITS * (ORDER - 1))
_SUBSTITUTIONS = {ord(char): letters.encode() for char, letters in LOOK_ALIKES.items()}
_LETTER, _LOOK_ALIKE, _FILLER, _SPACE = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _LETTER * (BYTE_TO_SYMBOL[byte] > 0)
    + _LOOK_ALIKE * (byte in _SUBSTITUTIONS)
    + _FILLER * (byte in SEPARATORS)
    + _SPACE * bytes([byte]).isspace()
    for byte in range(256)
)
_PADDING = b"\n" * ORDER
_SPACED_CHAR_PATTERN = re.compile(
    rb"(?<![^ .\-_*])[^ .\-_*](?=[ .\-_*][^ .\-_*](?![a-z0-9\x80-\xff]))"
)
_SEGMENT_CACHE_SIZE = 2**16


def lowercase_utf8(text: bytes) -> bytes:
    """Lowercase UTF-8 encoded text."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def fit_character_model(texts: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on a binary ``text`` column.

    Returns the cost of each symbol given up to three preceding symbols of the same word. Each task counts into a
    fixed-size table of 32**4 entries, which also bounds the data collected to the driver.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS << SYMBOL_BITS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape([2**SYMBOL_BITS] * ORDER)

    # Witten-Bell interpolation, from the shortest context to the longest.
    probs = np.full(2**SYMBOL_BITS, 2.0**-SYMBOL_BITS)
    for backoff in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff)))
        num_continuations = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_continuations * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    costs = np.minimum(-np.log(probs.ravel()), MAX_SYMBOL_COST).astype(np.float32)
    costs[0] = 0
    return costs


class Decoder:
    """Deobfuscates texts with a character model, caching decoded segments."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._decode = lru_cache(_SEGMENT_CACHE_SIZE)(self._viterbi)

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Lowercase the texts and replace each potentially obfuscated segment with its most likely decoding."""
        texts = [lowercase_utf8(text) for text in texts]
        data = _PADDING.join([b"", *texts, b""])
        segments = iter(
            _find_flagged_segments(
                data, _flag_obfuscation(data) | self._surprising_doubles(data)
            )
        )
        restored = []
        offset = 0
        segment = next(segments, None)
        for text in texts:
            offset, end, pieces = (
                offset + len(_PADDING),
                offset + len(_PADDING) + len(text),
                [],
            )
            while segment and segment[0] < end:
                pieces += [
                    data[offset : segment[0]],
                    self._decode(data[segment[0] : segment[1]]),
                ]
                offset, segment = segment[1], next(segments, None)
            restored.append(b"".join([*pieces, data[offset:end]]))
            offset = end
        return restored

    def _surprising_doubles(self, data: bytes) -> np.ndarray:
        symbols = np.frombuffer(data.translate(BYTE_TO_SYMBOL), np.uint8)
        double_positions = (
            np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] - 1 < 26)) + 1
        )
        windows = symbols[
            np.add.outer(double_positions, np.arange(1 - ORDER, ORDER - 1))
        ]
        surprisal = self._costs[_ngram_indices(windows)].sum(axis=-1)
        flags = np.zeros(len(data), bool)
        flags[double_positions[surprisal > DOUBLE_LETTER_SURPRISAL_THRESHOLD]] = True
        return flags

    def _viterbi(self, segment: bytes) -> bytes:
        """Return the lowest-cost decoding. Each state (the last three symbols) maps to its best cost and reversed path."""
        costs = memoryview(self._costs)
        states = {0: (0.0, None)}
        for candidates in _build_lattice(segment):
            next_states = {}
            beam_cutoff = min(cost for cost, _ in states.values()) + BEAM_THRESHOLD
            for context, (cost, path) in states.items():
                if cost > beam_cutoff:
                    continue
                for byte, edit_cost in candidates:
                    state = context
                    total = cost + edit_cost
                    next_path = path
                    if byte is not None:
                        ngram = context << SYMBOL_BITS | BYTE_TO_SYMBOL[byte]
                        state = ngram % _NUM_CONTEXTS if BYTE_TO_SYMBOL[byte] else 0
                        total = total + costs[ngram]
                        next_path = (byte, path)
                    if state not in next_states or total < next_states[state][0]:
                        next_states[state] = (total, next_path)
            states = next_states
        _, path = states[
            min(
                states,
                key=lambda context: states[context][0] + costs[context << SYMBOL_BITS],
            )
        ]
        decoded = bytearray()
        while path:
            byte, path = path
            decoded.append(byte)
        return bytes(decoded[::-1])


def _build_lattice(segment: bytes) -> Iterator[list[tuple[int | None, float]]]:
    """Yield the candidate (output byte, edit cost) pairs for each input byte. None represents a deletion."""
    last_letter_pos = len(segment.translate(BYTE_TO_SYMBOL).rstrip(b"\0")) - 1
    spacing_positions = {
        match.end() for match in _SPACED_CHAR_PATTERN.finditer(segment)
    }
    for pos, byte in enumerate(segment):
        is_inner_symbol = byte in _SUBSTITUTIONS and pos < last_letter_pos
        candidates = [(byte, SYMBOL_INSIDE_WORD_COST * is_inner_symbol)]
        candidates += [
            (letter, LOOK_ALIKE_COST) for letter in _SUBSTITUTIONS.get(byte, b"")
        ]
        if pos in spacing_positions:
            candidates.append((None, SPACING_COST))
        elif (
            pos
            and byte == segment[pos - 1]
            and byte < 128
            and _BYTE_CLASSES[byte] & (_LETTER | _LOOK_ALIKE)
        ):
            is_long_run = bytes([byte] * 3) in segment[max(pos - 2, 0) : pos + 2]
            candidates.append(
                (None, REPEAT_COST if is_long_run else DOUBLE_LETTER_COST)
            )
        elif (
            _BYTE_CLASSES[byte] & (_FILLER | _SPACE) == _FILLER
            and 0 < pos < last_letter_pos
        ):
            candidates.append((None, SPLIT_COST))
        yield candidates


def _flag_obfuscation(data: bytes) -> np.ndarray:
    """Flag look-alikes next to letters, separators inside words, tripled letters, and three spaced-out characters."""
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    values = np.frombuffer(data, np.uint8)
    letter, look_alike, separator, space = (
        classes & bit > 0 for bit in (_LETTER, _LOOK_ALIKE, _FILLER, _SPACE)
    )
    flags = look_alike & (np.roll(letter, 1) | np.roll(letter, -1))
    flags |= separator & ~space & np.roll(letter, 1) & np.roll(letter, -1)
    flags |= letter & (values == np.roll(values, 1)) & (values == np.roll(values, -1))

    word_char = letter | look_alike & ~separator
    isolated = word_char & ~np.roll(word_char, 1) & ~np.roll(letter, -1)
    gap = separator & np.roll(isolated, 1) & np.roll(isolated, -1)
    run_middle = (
        np.roll(gap, 1)
        & np.roll(gap, -1)
        & (letter | np.roll(letter, 2) | np.roll(letter, -2))
    )
    spaced_run = run_middle | np.roll(run_middle, 2) | np.roll(run_middle, -2)
    return flags | gap & (np.roll(spaced_run, 1) | np.roll(spaced_run, -1))


def _find_flagged_segments(data: bytes, flags: np.ndarray) -> list[tuple[int, int]]:
    """Split on unflagged whitespace and return the start and end of each segment that contains a flagged byte."""
    boundaries = np.flatnonzero(
        (np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8) & _SPACE > 0) & ~flags
    )
    end_indices = np.unique(np.searchsorted(boundaries, np.flatnonzero(flags)))
    return list(
        zip(
            (boundaries[end_indices - 1] + 1).tolist(), boundaries[end_indices].tolist()
        )
    )


def _ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the n-gram index of each symbol from the fourth on, along the last axis. Contexts stop at word boundaries."""
    ngrams = symbols[..., ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        previous = symbols[..., ORDER - 1 - lag : -lag] * in_word
        ngrams |= previous.astype(np.int32) << SYMBOL_BITS * lag
        in_word = previous > 0
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, skipping flagged segments so the model does not learn them as normal spelling."""
    counts = np.zeros(_NUM_CONTEXTS << SYMBOL_BITS, np.int64)
    for texts in chunked(
        (lowercase_utf8(text) for (text,) in iter_rows(batches)), CHUNK_BYTES
    ):
        data = _PADDING.join([b"", *texts, b""])
        symbols = np.frombuffer(bytearray(data.translate(BYTE_TO_SYMBOL)), np.uint8)
        for start, end in _find_flagged_segments(data, _flag_obfuscation(data)):
            symbols[start:end] = 0
        np.add.at(counts, _ngram_indices(symbols), 1)
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})
