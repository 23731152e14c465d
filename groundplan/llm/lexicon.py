"""Toxicity lexicons: a built-in word list, and a weighted lexicon learnt from labelled texts in any language.

A learnt term is a whole word or a prefix. Its weight, from 0 to 1, measures how strongly it indicates a toxic text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from groundplan.functions.arrow import offsets_to_parent_indices
from groundplan.llm.batches import TokenizedTexts, map_batches, find_run_starts

# English profanity and unambiguous insults. Context-dependent abuse is left to the learnt lexicon.
INSULTS = tuple(
    """arsehole asshole bastard bitch bullshit crap cretin cunt dickhead dumbass fuck fucker fucking idiot imbecile
    moron prick scumbag shit slut twat wanker whore""".split()
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = tuple(
    """you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes
    vosotros tus""".split()
)

# A term counts once per distinct matching word in a text, capped so that no single text can dominate its weight.
_MAX_USES = 3
# A term's toxic rate must exceed the base rate by at least this fraction of the gap between the base rate and 1.
_MIN_TOXICITY_MARGIN = 0.25
# Sigmoid midpoint: the log-likelihood ratio at which confidence in a term is 0.5.
_EVEN_EVIDENCE = 9.0
_COUNT_COLUMNS = ("uses", "toxic_uses", "toxic_texts")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Character substitutions used to evade word filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_STRIP_CHARS = "!\"#%&'()*+,-./:;<=>?[]^_`{|}~«»¿¡‘’“”„…"


def normalize_words(tokens: TokenizedTexts) -> TokenizedTexts:
    """Lowercase words, strip surrounding punctuation and replace leetspeak characters with letters."""
    words = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _STRIP_CHARS)
    has_leetspeak = pc.match_substring_regex(words, f"[{''.join(_LEETSPEAK_MAP)}]")
    replacements = words.filter(has_leetspeak)
    for character, letter in _LEETSPEAK_MAP.items():
        replacements = pc.replace_substring(replacements, character, letter)
    encoded = pc.replace_with_mask(
        words, has_leetspeak, replacements
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[tokens.ids], tokens.offsets
    )


def _extract_terms(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the whole words, marked by a trailing space, and their prefixes per stem length (null if too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in _STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(words, "", " "), *stems]


def _compute_term_frequencies(
    words: TokenizedTexts, word_to_term: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (text, term) pairs, packed into the high and low 32 bits, and their capped frequencies."""
    text_words = np.sort(
        (offsets_to_parent_indices(words.offsets) << 32 | words.ids)[
            word_to_term[words.ids] >= 0
        ]
    )
    text_words = text_words[find_run_starts(text_words)]
    pairs, counts = np.unique(
        text_words >> 32 << 32 | word_to_term[text_words & 0xFFFFFFFF],
        return_counts=True,
    )
    return pairs, np.minimum(counts, _MAX_USES)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = normalize_words(TokenizedTexts.of(batch["text"]))
    count_batches = []
    for terms in _extract_terms(words.vocabulary):
        encoded = terms.dictionary_encode()
        pairs, freqs = _compute_term_frequencies(
            words, encoded.indices.fill_null(-1).to_numpy()
        )
        labels = batch["label"].to_numpy()[pairs >> 32]
        sums = (
            np.bincount(pairs & 0xFFFFFFFF, weights, len(encoded.dictionary))
            for weights in (freqs, freqs * labels, labels)
        )
        count_batches.append(
            pa.record_batch(
                [encoded.dictionary, *map(np.int64, sums)],
                names=["term", *_COUNT_COLUMNS],
            )
        )
    return pa.concat_batches(count_batches)


class LearntLexicon(NamedTuple):
    """Terms, their counts (one row each for ``uses``, ``toxic_uses`` and ``toxic_texts``), and the toxic text rate."""

    terms: pa.StringArray
    counts: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls, examples: DataFrame, base_rate: float, max_terms: int
    ) -> LearntLexicon:
        """Fit on ``text`` and ``label``, keeping the top ``max_terms`` toxicity-associated terms by ``toxic_uses``."""
        schema = ", ".join(
            ["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]
        )
        counts = map_batches(examples.select("text", "label"), _count_terms, schema)
        counts = (
            counts.groupBy("term").sum(*_COUNT_COLUMNS).toDF("term", *_COUNT_COLUMNS)
        )
        min_toxic_rate = base_rate + _MIN_TOXICITY_MARGIN * (1 - base_rate)
        candidates = counts.filter(
            f"toxic_texts > 1 AND toxic_uses >= {min_toxic_rate} * uses"
        )
        top_terms = (
            candidates.orderBy(desc("toxic_uses"), "term").limit(max_terms).toArrow()
        )
        return cls(
            top_terms["term"].combine_chunks(),
            np.stack([top_terms[name].to_numpy() for name in _COUNT_COLUMNS]),
            base_rate,
        )

    def _weigh(
        self, uses: np.ndarray, toxic_uses: np.ndarray, toxic_texts: np.ndarray
    ) -> np.ndarray:
        rate = np.clip(toxic_uses / np.maximum(uses, 1), 1e-9, 1 - 1e-9)
        base_rate = self.base_rate
        log_likelihood_ratio = uses * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
        return (
            (rate > base_rate)
            * (toxic_texts > 1)
            * rate
            / (1 + np.exp(_EVEN_EVIDENCE - log_likelihood_ratio))
        )

    def weights(
        self, words: TokenizedTexts, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the maximum term weight for each word in the texts.

        Pass ``labels`` when scoring training texts. Each text's own counts are then excluded (leave-one-out), so it is
        scored like an unseen text.
        """
        term_indices = (
            pc.index_in(pa.concat_arrays(_extract_terms(words.vocabulary)), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_indices = term_indices.reshape(1 + len(_STEM_LENGTHS), -1)
        if labels is None:
            return np.append(self._weigh(*self.counts), 0)[term_indices].max(axis=0)[
                words.ids
            ]
        weights = np.zeros(len(words.ids))
        token_to_text = offsets_to_parent_indices(words.offsets)
        for word_to_term in term_indices:
            matches = np.flatnonzero(word_to_term[words.ids] >= 0)
            (pairs, freqs), term_ids, text_ids = (
                _compute_term_frequencies(words, word_to_term),
                word_to_term[words.ids[matches]],
                token_to_text[matches],
            )
            text_freqs = freqs[np.searchsorted(pairs, text_ids << 32 | term_ids)]
            text_labels = labels[text_ids]
            leave_one_out_counts = self.counts[:, term_ids] - np.stack(
                [text_freqs, text_freqs * text_labels, text_labels]
            )
            weights[matches] = np.maximum(
                weights[matches], self._weigh(*leave_one_out_counts)
            )
        return weights
