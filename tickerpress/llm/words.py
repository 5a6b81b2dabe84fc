"""Tokenization and n-gram hashing for batches of UTF-8 texts. Words are represented by 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerpress.llm.ragged import Ragged, to_ragged_bytes, lengths_to_offsets

LETTER, NUMBER, SPACE, OTHER = range(4)

ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(
        [chr(code_point) for code_point in code_points.tolist()], pa.string()
    )
    is_letter, is_number, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    )
    # Arrow treats the separators U+001C to U+001F as whitespace, unlike Unicode's White_Space property.
    is_space = is_space & ((code_points < 0x1C) | (code_points > 0x1F))
    return np.select(
        [is_letter, is_number, is_space], [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


_LATIN_CLASSES = _classify_code_points(np.arange(256))


def decode_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte width and code point of every non-ASCII character."""
    starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[starts].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        pending_idx = np.flatnonzero(widths > byte_idx)
        code_points[pending_idx] = (
            code_points[pending_idx] << 6 | data[starts[pending_idx] + byte_idx] & 0x3F
        )
    return starts, widths, code_points


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the Unicode class of its character: letter, number, space or other."""
    classes = _LATIN_CLASSES.take(data)
    _, widths, code_points = decode_non_ascii(data)
    unique_code_points, inverse_idx = np.unique(code_points, return_inverse=True)
    classes[data >= 0x80] = np.repeat(
        _classify_code_points(unique_code_points)[inverse_idx], widths
    )
    return classes


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_runs(texts: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask`` within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = lengths_to_offsets(tail_counts)
    span_idx = np.repeat(long_spans, tail_counts)
    byte_pos = 8 * (
        np.arange(1, tail_offsets[-1] + 1) - np.repeat(tail_offsets[:-1], tail_counts)
    )
    tail_hashes = mix64(
        chunks[starts[span_idx] + byte_pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_pos, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + byte_pos.astype(np.uint64)), tail_offsets[:-1]
    )
    return hashes


def hash_values(column: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary column."""
    data, offsets = to_ragged_bytes(column)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of ``width`` words. A shorter, non-empty row yields one hash of all its words."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += words.values[shift:] * (remaining[:-shift] > shift)
    is_ngram_start = remaining >= width
    is_ngram_start[words.offsets[:-1][words.lengths > 0]] = True
    return Ragged(mix64(hashes), words.offsets).where(is_ngram_start)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct word n-gram hashes, splitting on ASCII whitespace and lowercasing only A-Z."""
    text_bytes = to_ragged_bytes(texts)
    starts, ends, offsets = find_runs(text_bytes, ~ASCII_SPACE.take(text_bytes.values))
    return hash_ngrams(
        Ragged(hash_spans(ASCII_LOWER.take(text_bytes.values), starts, ends), offsets),
        width,
    ).distinct()
