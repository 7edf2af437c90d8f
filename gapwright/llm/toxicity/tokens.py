"""Tokenisation, feature extraction and token labelling from span annotations or document labels."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from gapwright.llm.text_arrays import (
    Characters,
    Words,
    hash_buckets,
    mix_hashes,
    text_slices,
)
from gapwright.llm.toxicity.crf import FEATURE_BITS, Chains

STEM_LENGTHS = (4, 5, 6)
# A cue must be at least this many times as frequent in toxic documents as in clean ones.
MIN_CUE_RATIO = 12


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens, each with a text index, offsets into that text and hashes of its lowercase forms.

    The first row of ``forms`` holds the full-word hashes, and the remaining rows hold the stem (prefix) hashes.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise a slice of texts."""
        characters = Characters(texts)
        words = Words(characters, _normalise_char)
        stems = (
            words.span_hashes(words.starts, np.minimum(words.starts + n, words.ends))
            for n in STEM_LENGTHS
        )
        offsets = characters.starts[words.owners]
        return cls(
            words.owners,
            words.starts - offsets,
            words.ends - offsets,
            np.array([words.hashes(), *stems]),
        )

    @classmethod
    def of_sample(cls, texts: pa.Array) -> Tokens:
        """Tokenise a full training sample, one slice at a time."""
        batches, text_offset = [cls.of(texts[:0])], 0
        for batch in text_slices(texts):
            batches.append(cls.of(batch))
            batches[-1].owners[:] += text_offset
            text_offset += len(batch)
        return cls(
            *(
                np.concatenate([getattr(batch, f.name) for batch in batches], axis=-1)
                for f in fields(cls)
            )
        )

    def chains(self, selection: np.ndarray | slice = slice(None)) -> Chains:
        """Build hashed features for the selected tokens from their own forms and the previous and next words."""
        is_first = np.diff(self.owners[selection], prepend=-1) != 0
        form_buckets = hash_buckets(self.forms[:, selection], FEATURE_BITS).astype(
            np.int32
        )
        prev_words = np.roll(form_buckets[0], 1) * ~is_first
        next_words = np.roll(form_buckets[0] * ~is_first, -1)
        features = np.vstack([form_buckets, prev_words, next_words])
        # Salt the features by template so that each template maps them to different slots in the shared weight table.
        features ^= hash_buckets(
            mix_hashes(np.arange(len(features), dtype=np.uint64)), FEATURE_BITS
        ).astype(np.int32)[:, None]
        return Chains(features, is_first)

    def tags_from_spans(self, spans: list[list[dict] | None]) -> np.ndarray:
        """Return a mask of the tokens that overlap an annotated span in their text."""
        tags = np.zeros(len(self.owners), bool)
        bounds = np.searchsorted(self.owners, np.arange(len(spans) + 1))
        for first, last, text_spans in zip(bounds[:-1], bounds[1:], spans, strict=True):
            starts = self.starts[first:last]
            ends = self.ends[first:last]
            for span in text_spans or ():
                if span and None not in (span["start"], span["end"]):
                    tags[first:last] |= (starts < span["end"]) & (ends > span["start"])
        return tags

    def tags_from_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens in toxic texts that match a cue: a form significantly overrepresented there.

        Occurrences of a word are deduplicated by context (previous and next word). Otherwise every rare word in a
        heavily duplicated toxic text would look like a cue.
        """
        in_toxic = labels[self.owners]
        words = self.forms[0]
        if in_toxic.all() or not in_toxic.any():
            return np.zeros(len(words), bool)
        context_hashes = (
            mix_hashes(mix_hashes(np.roll(words, 1) + in_toxic) + np.roll(words, -1))
            + words
        )
        unique_idx = np.unique(context_hashes, return_index=True)[1]
        has_cue = [
            np.isin(forms, _select_cues(forms[unique_idx], in_toxic[unique_idx]))
            for forms in self.forms
        ]
        return in_toxic & np.any(has_cue, axis=0)


def _select_cues(forms: np.ndarray, in_toxic: np.ndarray) -> np.ndarray:
    """Select forms by a likelihood-ratio test, with a threshold that gives fewer than one expected false positive."""
    unique_forms, form_idx, totals = np.unique(
        forms, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(form_idx, in_toxic)
    toxic_rate = in_toxic.mean()
    clean_counts = totals - toxic_counts
    log_likelihood_ratio = sum(
        count * np.log(count.clip(min=1) / (totals * expected_rate))
        for count, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    is_overrepresented = toxic_counts / toxic_rate >= MIN_CUE_RATIO * clean_counts / (
        1 - toxic_rate
    )
    # The multiple-testing correction counts only forms frequent enough to reach significance (Tarone, 1990).
    n_tests = (totals * -np.log(toxic_rate) >= np.log(len(unique_forms)) / 2).sum()
    return unique_forms[
        is_overrepresented & (log_likelihood_ratio >= np.log(2 * max(n_tests, 1)))
    ]


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )
