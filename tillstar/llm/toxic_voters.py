"""Cheap, noisy labeling functions for toxicity: curated lexicons, regexes, and lexicons mined from labeled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillstar.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    split_words,
)

# Abusive English words by category. Each lexicon is one labeling function.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin dimwit halfwit stupid dumb brainless",
    "contempt": "loser losers pathetic worthless useless clown clowns freak creep jerk coward lowlife",
    "disgust": "scum scumbag trash garbage filth filthy vermin parasite disgusting repulsive vile subhuman",
    "profanity": "fuck fucking fucker shit shitty bullshit asshole bastard bitch dickhead prick wanker",
}

# Case-insensitive phrase patterns in RE2 syntax. Each pattern is one labeling function.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|fool|stupid|dumb|ugly|pathetic)\b",
    "threat": r"\b(?:kill|hurt|beat|strangle|shoot) (?:you|yourself|your family)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you|i hate you)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

NUM_MINED_LEXICONS = 6
STEM_CHARS = 5

_MIN_PRECISION = 0.75
# An example stops supporting new terms once it is covered by this many selected terms. Otherwise every
# rare word in a heavily duplicated toxic document would be mined as a toxicity indicator.
_TERMS_PER_EXAMPLE = 4


class HashedTerms(NamedTuple):
    """The distinct terms of each text in a batch, as parallel arrays of 64-bit hashes and text indices."""

    hashes: np.ndarray
    texts: np.ndarray
    n_texts: int

    def sizes(self) -> np.ndarray:
        return np.bincount(self.texts, minlength=self.n_texts)

    def only(self, lexicon: np.ndarray) -> HashedTerms:
        in_lexicon = pc.is_in(self.hashes, pa.array(lexicon, pa.int64())).to_numpy(
            False
        )
        return HashedTerms(
            self.hashes[in_lexicon], self.texts[in_lexicon], self.n_texts
        )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, terms.cast(pa.binary()).to_numpy(False)), np.uint64
    ).view(np.int64)


def extract_terms(texts: pa.Array) -> HashedTerms:
    """Extract each text's terms: lowercased letter sequences, plus their prefix stems to match inflected forms."""
    words = split_words(texts)
    tokens = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+")
    forms = tokens.flatten().dictionary_encode()
    stems = pc.utf8_slice_codeunits(forms.dictionary, 0, STEM_CHARS).dictionary_encode()
    forms_by_word = pa.ListArray.from_arrays(tokens.offsets, forms.indices).take(
        words.codes
    )

    def deduplicate_pairs(
        text_idx: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(text_idx << 32 | codes)
        pairs = pairs[run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF

    form_lengths = pc.utf8_length(forms.dictionary).to_numpy()
    text_idx, form_idx = deduplicate_pairs(
        offsets_to_run_ids(forms_by_word.offsets.to_numpy()[words.offsets]),
        forms_by_word.flatten().to_numpy(),
    )
    is_word = form_lengths[form_idx] > 0
    has_stem = form_lengths[form_idx] > STEM_CHARS
    stem_idx = len(form_lengths) + stems.indices.to_numpy()[form_idx[has_stem]]
    text_idx, term_idx = deduplicate_pairs(
        np.concatenate([text_idx[is_word], text_idx[has_stem]]),
        np.concatenate([form_idx[is_word], stem_idx]),
    )
    return HashedTerms(
        np.concatenate([_hash_terms(forms.dictionary), ~_hash_terms(stems.dictionary)])[
            term_idx
        ],
        text_idx,
        len(texts),
    )


def compute_pattern_votes(texts: pa.Array) -> np.ndarray:
    """Return a bitmask of the matching patterns for each text.

    A combined regex acts as a prefilter, so most texts skip the per-pattern searches.
    """

    def matches_pattern(batch: pa.Array, pattern: str) -> np.ndarray:
        return (
            pc.match_substring_regex(batch, pattern, ignore_case=True)
            .fill_null(False)
            .to_numpy(False)
        )

    has_match = matches_pattern(texts, "|".join(PATTERNS.values()))
    pattern_bits = np.zeros(len(texts), np.int64)
    matched_texts = texts.filter(has_match)
    pattern_bits[has_match] = sum(
        matches_pattern(matched_texts, pattern) << bit
        for bit, pattern in enumerate(PATTERNS.values())
    )
    return pattern_bits


def mine_terms(terms: HashedTerms, labels: np.ndarray) -> np.ndarray:
    """Return the terms significantly associated with label 1, in descending order of log-likelihood ratio.

    The significance threshold is adjusted for multiple comparisons. Texts with a NaN label are ignored.
    """
    is_labeled = ~np.isnan(labels)
    if not 0 < labels[is_labeled].sum() < is_labeled.sum():
        return np.zeros(0, np.int64)
    base_rate = labels[is_labeled].mean()
    encoded = pa.array(terms.hashes[is_labeled[terms.texts]]).dictionary_encode()
    term_idx = encoded.indices.to_numpy()
    text_idx = terms.texts[is_labeled[terms.texts]]
    is_toxic = labels[text_idx] == 1
    doc_freq = np.bincount(term_idx, minlength=len(encoded.dictionary))
    toxic_freq = np.bincount(term_idx[is_toxic], minlength=len(doc_freq))
    precision = (toxic_freq / doc_freq).clip(1e-9, 1 - 1e-9)
    llr = toxic_freq * np.log(precision / base_rate) + (doc_freq - toxic_freq) * np.log(
        (1 - precision) / (1 - base_rate)
    )
    freq_rank = len(doc_freq) - np.searchsorted(np.sort(doc_freq), doc_freq)
    is_significant = (precision > max(_MIN_PRECISION, base_rate)) & (
        llr > np.log(freq_rank) + 1
    )

    examples = text_idx[is_toxic][np.argsort(term_idx[is_toxic])]
    offsets = lengths_to_offsets(toxic_freq)
    selected = []
    coverage = np.zeros(terms.n_texts, int)
    for candidate in sorted(np.flatnonzero(is_significant), key=lambda i: -llr[i]):
        term_examples = examples[offsets[candidate] : offsets[candidate + 1]]
        if np.mean(coverage[term_examples] < _TERMS_PER_EXAMPLE) > 0.1:
            selected.append(candidate)
            coverage[term_examples] += 1
    return encoded.dictionary.to_numpy()[selected]


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and pattern, plus one for multiple lexicon hits and one for a high hit rate."""

    lexicons: Sequence[np.ndarray]

    @classmethod
    def learn(cls, terms: HashedTerms, labels: np.ndarray) -> LabelingFunctions:
        """Combine the curated lexicons with lexicons mined from labeled texts that contain no curated term."""
        curated = [_hash_terms(pa.array(words.split())) for words in LEXICONS.values()]
        mined = mine_terms(
            terms, np.where(terms.only(np.concatenate(curated)).sizes(), np.nan, labels)
        )
        return cls(
            [
                *curated,
                *(mined[i::NUM_MINED_LEXICONS] for i in range(NUM_MINED_LEXICONS)),
            ]
        )

    def __len__(self) -> int:
        return len(self.lexicons) + len(PATTERNS) + 2

    def vote(self, terms: HashedTerms, pattern_bits: np.ndarray) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per labeling function."""
        matched_terms = terms.only(np.concatenate(self.lexicons))
        hits = matched_terms.sizes()
        lexicon_votes = [
            matched_terms.only(lexicon).sizes() > 0 for lexicon in self.lexicons
        ]
        pattern_votes = [pattern_bits >> bit & 1 for bit in range(len(PATTERNS))]
        return np.column_stack(
            [*lexicon_votes, *pattern_votes, hits > 1, 200 * hits > terms.sizes()]
        )
