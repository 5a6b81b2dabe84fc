"""Byte-level BPE encoding (using forced-boundary splitting) and decoding. Both are map-only, with no shuffle.

If a byte pair does not occur in any vocabulary token, no merge can join the two bytes, so a text can be split
between them without changing its tokens. Splitting there and at pre-token boundaries yields short, recurring
fragments. Each distinct fragment in a batch is encoded once, independently, and the results are concatenated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickerpress.functions.columns import named
from tickerpress.llm.ragged import Ragged, to_ragged_bytes, elements_of
from tickerpress.llm.tables import sanitize_text
from tickerpress.llm.tasks import share, stream_slices, expand_struct
from tickerpress.llm.vocabulary import Vocabulary, split_into_pieces

PACKED_ID_DTYPE = np.dtype("<u4")

# Use larger slices than elsewhere to reduce repeated work: each distinct fragment is encoded once per slice.
_SLICE_BYTES = 1 << 21


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def find_forced_boundaries(vocabulary: Vocabulary) -> np.ndarray:
    """Return a boolean mask of the byte pairs not found in any token, indexed by ``256 * first + second``."""
    tokens = to_ragged_bytes(vocabulary.tokens)
    forced_boundaries = np.ones(1 << 16, bool)
    forced_boundaries[_byte_pairs(tokens.values)[np.diff(tokens.owners()) == 0]] = False
    return forced_boundaries


def _encode(
    column: pa.Array, vocabulary: Vocabulary, forced_boundaries: np.ndarray
) -> Ragged:
    texts = to_ragged_bytes(column)
    split_mask = vocabulary.pretoken_cuts(texts)
    split_mask[1:-1] |= forced_boundaries[_byte_pairs(texts.values)]
    fragments, fragment_indices = split_into_pieces(texts, split_mask)
    ids = elements_of(vocabulary.encode_pieces(fragments).take(fragment_indices.values))
    return Ragged(ids.values, ids.offsets[fragment_indices.offsets])


def _unpack_token_ids(column: pa.Array) -> Ragged:
    data, offsets = to_ragged_bytes(column)
    if np.any(offsets % PACKED_ID_DTYPE.itemsize):
        raise ValueError(
            f"Packed token ids take {PACKED_ID_DTYPE.itemsize} bytes each."
        )
    return Ragged(data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize)


def _decode(ids: Ragged, tokens: pa.Array) -> pa.Array:
    valid_ids = ids.where((ids.values >= 0) & (ids.values < len(tokens)))
    token_bytes = to_ragged_bytes(tokens.take(valid_ids.values))
    texts = Ragged(
        token_bytes.values, token_bytes.offsets[valid_ids.offsets]
    ).to_binary()
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add the token IDs of each full text, as an array or, if ``packed``, as little-endian uint32 bytes.

    The IDs match the tokenizers library with no added tokens, truncation or padding. Special token strings in the
    text are encoded as those tokens. Null and empty texts produce no IDs. All rows, including duplicates, and all
    columns are preserved, except that an existing ``ids_col`` is overwritten.
    """
    shared_tokenizer = share(
        docs_df.sparkSession, (vocabulary, find_forced_boundaries(vocabulary))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, *shared_tokenizer.value)
        return (
            Ragged(ids.values.astype(PACKED_ID_DTYPE), ids.offsets).to_binary()
            if packed
            else ids.to_lists()
        )

    ids_type = "binary" if packed else "array<int>"
    return docs_df.withColumn(
        ids_col,
        stream_slices(encode_batch, sanitize_text(text_col), ids_type, _SLICE_BYTES),
    )


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode array or packed token IDs from :func:`encode` into a text column, including special tokens.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD. All
    rows and columns are preserved, except that an existing ``text_col`` is overwritten.
    """
    shared_tokens = share(docs_df.sparkSession, vocabulary.tokens)
    if isinstance(docs_df.schema[ids_col].dataType, BinaryType):
        read_ids, ids = _unpack_token_ids, F.coalesce(named(ids_col), F.lit(b""))
    else:
        read_ids, ids = elements_of, F.coalesce(
            F.array_compact(named(ids_col)), F.array()
        )
    return docs_df.withColumn(
        text_col,
        stream_slices(
            lambda column: _decode(read_ids(column), shared_tokens.value), ids, "string"
        ),
    )


def encode_and_verify(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """In one pass, add ``token_ids`` as in :func:`encode` and a ``lossless`` flag for whether the text round-trips."""
    shared_tokenizer = share(
        docs_df.sparkSession, (vocabulary, find_forced_boundaries(vocabulary))
    )

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        local_vocabulary, forced_boundaries = shared_tokenizer.value
        ids = _encode(texts, local_vocabulary, forced_boundaries)
        is_lossless = pc.equal(_decode(ids, local_vocabulary.tokens), texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), is_lossless], ["token_ids", "lossless"]
        )

    output_schema = "token_ids array<int>, lossless boolean"
    return expand_struct(
        docs_df,
        stream_slices(
            encode_and_verify_batch,
            sanitize_text(text_col),
            output_schema,
            _SLICE_BYTES,
        ),
    )
