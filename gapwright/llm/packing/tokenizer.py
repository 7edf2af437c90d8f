"""Tokenize a shard of texts with a byte-level BPE vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gapwright.operators.arrays import to_lists

# The pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token ids for byte strings, in merge order, and for special tokens."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a plain byte-level BPE tokenizer from its JSON file. Other tokenizer types raise an error."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pretok = tokenizer["pre_tokenizer"] or {}
        merge_ids = [
            model["vocab"].get("".join(merge).replace(" ", ""))
            for merge in model.get("merges", [])
        ]
        is_plain = (
            pretok.get("type") == "ByteLevel"
            and pretok.get("use_regex", True)
            and not pretok["add_prefix_space"]
        )
        if (
            not is_plain
            or tokenizer["normalizer"]
            or not merge_ids
            or merge_ids != sorted(merge_ids)
        ):
            raise ValueError(
                f"{path} isn't a byte-level BPE tokenizer whose ids follow its merges."
            )
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        ordinary = (
            (text, rank) for text, rank in model["vocab"].items() if text not in special
        )
        return cls(
            {
                text.translate(byte_decoder).encode("latin-1"): rank
                for text, rank in ordinary
            },
            special,
        )


class Encoder:
    """BPE encoder that produces the same ids as the ``tokenizers`` library for the same file, several times faster."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        special = vocabulary.special
        self._encoding = tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._widths = np.zeros(self._encoding.n_vocab, np.int64)
        self._widths[[*ranks.values(), *special.values()]] = [
            *map(len, ranks),
            *(len(x.encode()) for x in special),
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with ``end_id`` after each text, and the text offsets.

        No token spans the end of a word and the following whitespace, so texts are split into chunks there. A chunk
        between two such boundaries encodes the same in any context, so all distinct ones can be encoded in one call.
        """
        chunks, chunk_ends = _pre_tokenize(texts)
        encoded = self._encode_distinct(chunks.dictionary).take(chunks.indices)
        ends = encoded.offsets.to_numpy()[chunk_ends]
        return np.insert(encoded.values.to_numpy(), ends, end_id), np.append(
            0, ends + np.arange(1, len(ends) + 1)
        )

    def _encode_distinct(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        is_inner = pc.match_substring_regex(
            chunks, r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"
        ).to_numpy(zero_copy_only=False)
        inner = chunks.filter(is_inner)
        inner_ids = self._ids(
            pc.binary_join(to_lists(inner, [len(inner)]), pa.scalar("", inner.type))[
                0
            ].as_py()
        )
        ends = (
            np.searchsorted(
                self._widths[inner_ids].cumsum(),
                pc.binary_length(inner).to_numpy().cumsum(),
            )
            + 1
        )
        outer_ids = [self._ids(chunk) for chunk in chunks.filter(~is_inner).to_pylist()]
        lengths = np.concatenate(
            [
                np.diff(ends, prepend=0),
                np.array([len(ids) for ids in outer_ids], np.int64),
            ]
        )
        original_order = (
            np.where(is_inner, is_inner.cumsum(), len(inner) + (~is_inner).cumsum()) - 1
        )
        return to_lists(
            pa.array(np.concatenate([inner_ids, *outer_ids])), lengths
        ).take(original_order)

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and the cumulative chunk count at the end of each text."""
    utf8_texts = [
        (text or b"").decode(errors="replace").encode()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = pa.py_buffer(b"".join(utf8_texts))
    text_offsets = np.cumsum([0, *map(len, utf8_texts)])
    is_boundary = _word_ends(np.frombuffer(data, np.uint8))
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
    )
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets[1:])


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that follow visible ASCII or a character from U+00C0 to U+07FF.

    The mask has one extra trailing element for the end offset.
    """
    in_word = (data > 0x20) & (data < 0x7F)
    in_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = in_word[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    return mask
