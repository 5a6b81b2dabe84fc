"""Text models for inference jobs: an adapter for exported transformers and two stub models.

The package ships no trained weights. The stubs let every job run and be tested without them; they are simple
deterministic functions of the input words and do not reproduce the output of a language model.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

MAX_TOKENS = 512

Predict = Callable[[Sequence[str]], np.ndarray]


class TextModel(Protocol):
    """A lightweight, picklable specification of a model that outputs ``width`` values per text.

    An encoder outputs an embedding. A sentiment classifier outputs positive, negative and neutral logits.
    """

    width: int

    def load(self, max_tokens: int) -> Predict:
        """Load the model, once per task. The returned function takes full texts and truncates to the token limit."""


@dataclass(frozen=True)
class OnnxTransformer:
    """A BERT-style model exported to ONNX, with its ``tokenizer.json``. Both paths must be valid on the executors.

    If the first output has a vector per token, that of the first token is taken; otherwise the output itself.
    """

    model_path: str
    tokenizer_path: str
    width: int = 768

    def load(self, max_tokens: int) -> Predict:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "OnnxTransformer needs the packages onnxruntime and tokenizers."
            ) from error

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(
            **{**(tokenizer.padding or {}), "length": None, "direction": "right"}
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.model_path, options)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }

        def predict(texts: Sequence[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(list(texts))
            inputs = {
                spec.name: np.array(
                    [
                        getattr(encoding, encoding_attrs[spec.name])
                        for encoding in encodings
                    ],
                    np.int64,
                )
                for spec in session.get_inputs()
            }
            output = session.run(None, inputs)[0]
            return output[:, 0] if output.ndim == 3 else output

        return predict


@dataclass(frozen=True)
class HashedWords:
    """A stub model that applies signed feature hashing to words, normalised by the square root of the word count."""

    width: int

    def load(self, max_tokens: int) -> Predict:
        def vectorize(text: str) -> np.ndarray:
            words = text.encode().split(None, max_tokens)[:max_tokens]
            hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
            return np.bincount(
                (hashes >> 1) % self.width, 1 - 2 * (hashes & 1), self.width
            ) / np.sqrt(max(len(words), 1))

        return lambda texts: np.array([vectorize(text) for text in texts])


STAND_IN_ENCODER = HashedWords(width=96)
STAND_IN_CLASSIFIER = HashedWords(width=3)
