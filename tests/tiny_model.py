"""A minimal hand-built ONNX model and tokenizer for tests."""

from pathlib import Path

import pytest


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protocol buffer message from (field number, value) pairs."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_tiny_onnx_model(width: int) -> bytes:
    """Build a model whose hidden state is the reverse cumulative sum of unmasked token IDs, repeated ``width`` times."""

    def make_node(
        op_type: str, inputs: list[str], output: str, **attributes: int
    ) -> tuple:
        attribute_fields = (
            (5, encode_protobuf_message((1, name), (3, value), (20, 2)))
            for name, value in attributes.items()
        )
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *attribute_fields,
        )

    def make_int64_value_info(name: str) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, 7))))),
        )

    graph = encode_protobuf_message(
        make_node("Constant", [], "tokens", value_int=1),
        make_node("Constant", [], "last", value_int=2),
        make_node("Mul", ["input_ids", "attention_mask"], "masked"),
        make_node("CumSum", ["masked", "tokens"], "sums", reverse=1),
        make_node("Unsqueeze", ["sums", "last"], "column"),
        make_node("Concat", ["column"] * width, "state", axis=2),
        (2, "tiny"),
        (11, make_int64_value_info("input_ids")),
        (11, make_int64_value_info("attention_mask")),
        (12, make_int64_value_info("state")),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 14)))
    )


def write_tiny_model(model_dir: Path, width: int) -> dict:
    """Save the model and a tokenizer for the words "one" and "two", and return the model config."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "one": 1, "two": 2, "[PAD]": 3}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_padding(pad_id=3)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / f"{width}.onnx").write_bytes(build_tiny_onnx_model(width))
    return {
        "model_path": f"{model_dir}/{width}.onnx",
        "tokenizer_path": f"{model_dir}/tokenizer.json",
        "width": width,
    }
