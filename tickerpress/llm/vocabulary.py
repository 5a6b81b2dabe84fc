"""A byte-level BPE vocabulary loaded from a tokenizer file, with pre-tokenization and BPE encoding."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerpress.llm.ragged import Ragged, to_ragged_bytes, lengths_to_offsets
from tickerpress.llm.words import SPACE, classify_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Suffixes that the byte-level pre-tokenizer regex attaches to a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[int, int]:
    """Map a tokenizer file's code points from U+0100 onwards back to bytes. Visible Latin-1 bytes are stored as is."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


def _validate_byte_level_bpe(spec: dict, path: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or spec.get("normalizer")
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and merge rules. Memory use depends only on the tokenizer file: about 2 MB for 50,000 tokens."""

    tokens: pa.Array
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` JSON file. Defaults to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
        spec = json.loads(path.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        alphabet = _byte_alphabet()
        vocab = spec["model"]["vocab"]
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        token_to_id = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token.encode() not in specials
        }
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | specials).items()
        }
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
            + [np.iinfo(np.int64).max]
        )
        return cls(
            tokens=pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            specials=specials,
            byte_ids=np.array(
                [token_to_id[bytes([byte])] for byte in range(256)], np.int32
            ),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
        )

    def _special_spans(self, texts: Ragged) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present_specials = sorted(
            (special for special in self.specials if special in data),
            key=len,
            reverse=True,
        )
        if not present_specials:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_specials)))
        bounds = texts.offsets.tolist()
        return [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(data, start, end)
        ]

    def pretoken_cuts(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask marking the first byte of each pre-token and the end of the last text.

        A pre-token is a special token, a contraction, whitespace, or a run of letters, of numbers or of other
        characters with an optional leading space.
        """
        data = texts.values
        classes = classify_bytes(texts.values)
        special_spans = self._special_spans(texts)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = hard_boundaries[
            np.array(special_spans, np.int64).ravel()
        ] = True
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        # Split before the last character of a whitespace run when more text follows it.
        last_space = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~hard_boundaries[1:-1]
        )
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        split_mask[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return split_mask

    def _ranks(self, ids: np.ndarray, rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return the merge rank of the token pair starting at each position, or ``_NO_MERGE`` if no rule applies."""
        next_pos = np.minimum(pos + 1, len(ids) - 1)
        pair_keys = ids[pos].astype(np.int64) << 32 | ids[next_pos]
        pair_indices = np.searchsorted(self.pairs, pair_keys)
        can_merge = (
            (self.pairs[pair_indices] == pair_keys)
            & (rows[pos] == rows[next_pos])
            & (next_pos > pos)
        )
        return np.where(can_merge, self.pair_ranks[pair_indices], _NO_MERGE)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode non-empty byte strings to token ids independently. Each pass applies every piece's best-ranked merge."""
        piece_bytes = to_ragged_bytes(pieces)
        ids = self.byte_ids[piece_bytes.values]
        rows = piece_bytes.owners()
        ranks = self._ranks(ids, rows, np.arange(len(ids)))
        done_ids, done_rows = [ids[:0]], [rows[:0]]
        while len(ids):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = min_ranks != _NO_MERGE
            done_ids.append(ids[~active])
            done_rows.append(rows[~active])

            # When matches overlap, as in "aaa", merge every other position, starting from the left.
            pos = np.flatnonzero(active & (ranks == min_ranks))
            pos = pos[
                (
                    pos
                    - np.maximum.accumulate(
                        np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
                    )
                )
                % 2
                == 0
            ]
            ids[pos], active[pos + 1] = self.merged_ids[ranks[pos]], False
            ranks[pos] = ranks[np.maximum(pos - 1, 0)] = -1
            ids = ids[active]
            rows = rows[active]
            ranks = ranks[active]
            stale_pos = np.flatnonzero(ranks < 0)
            ranks[stale_pos] = self._ranks(ids, rows, stale_pos)

        rows = np.concatenate(done_rows)
        ordered_ids = np.concatenate(done_ids)[np.argsort(rows, kind="stable")]
        encoded = Ragged(
            ordered_ids,
            lengths_to_offsets(np.bincount(rows, minlength=piece_bytes.rows)),
        ).to_lists()
        special_indices = pc.index_in(
            pieces, pa.array(list(self.specials), pieces.type)
        )
        if special_indices.null_count == len(special_indices):
            return encoded
        return pc.coalesce(
            pa.array([[i] for i in self.specials.values()], encoded.type).take(
                special_indices
            ),
            encoded,
        )


def split_into_pieces(texts: Ragged, split_mask: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Split texts at ``split_mask``, returning the distinct pieces and each text as a sequence of indices into them."""
    bounds = np.flatnonzero(split_mask)
    pieces = Ragged(texts.values, bounds).to_binary().dictionary_encode()
    return pieces.dictionary, Ragged(
        pieces.indices.to_numpy(), np.searchsorted(bounds, texts.offsets)
    )
