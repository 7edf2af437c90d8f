"""Stub ONNX transformer: each token's hidden state is its embedding plus the sum of all unmasked token embeddings.

The ONNX file is built directly from protobuf fields so that the tests do not depend on an exporter.
"""

import numpy as np

FLOAT, INT64 = 1, 7


def field(field_number, value):
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def node(op_type, inputs, output, attribute=b""):
    return field(
        1,
        b"".join(field(1, name) for name in inputs)
        + field(2, output)
        + field(4, op_type)
        + attribute,
    )


def constant(name, array, element_type):
    dimensions = b"".join(field(1, size) for size in array.shape)
    return field(
        5,
        dimensions
        + field(2, element_type)
        + field(8, name)
        + field(9, array.tobytes()),
    )


def encode_value_info(field_number, name, element_type):
    return field(
        field_number, field(1, name) + field(2, field(1, field(1, element_type)))
    )


def write_model(model_dir, words, weights):
    """Write ``model.onnx`` and ``tokenizer.json``. Token 0 is unknown words, token 1 leads every text."""
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    tokenizer = Tokenizer(
        models.WordLevel(
            {word: i for i, word in enumerate(["[UNK]", "[CLS]", *words])}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))

    graph = [
        node("Gather", ["weights", "input_ids"], "vectors"),
        node(
            "Cast",
            ["attention_mask"],
            "mask",
            field(5, field(1, "to") + field(3, FLOAT) + field(20, 2)),
        ),
        node("Unsqueeze", ["mask", "axis"], "attention"),
        node("MatMul", ["attention", "vectors"], "context"),
        node("Add", ["vectors", "context"], "last_hidden_state"),
        field(2, "tiny"),
        constant("weights", weights.astype(np.float32), FLOAT),
        constant("axis", np.array([1]), INT64),
        encode_value_info(11, "input_ids", INT64),
        encode_value_info(11, "attention_mask", INT64),
        encode_value_info(12, "last_hidden_state", FLOAT),
    ]
    (model_dir / "model.onnx").write_bytes(
        field(1, 8) + field(7, b"".join(graph)) + field(8, field(2, 13))
    )
