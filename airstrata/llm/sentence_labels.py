"""Labels for sentences, from the labels of the texts that hold them.

All sentences of a clean text are clean, and a toxic text of one sentence is that sentence. In a
longer toxic text, the toxic sentences are taken to be those with a cue: a word, or the beginning of
one, that clearly more toxic texts have than clean ones. Its other sentences get no label.
"""

from collections import Counter
from itertools import pairwise
from statistics import median_low

import numpy as np
import pyarrow.compute as pc

from airstrata.llm.batches import owners_of, run_sums
from airstrata.llm.sentences import Sentences, sorted_distinct

STEM_LENGTHS = (4, 5, 6, 7, 8)

# Clean texts are weighted up if there are fewer than so many for each toxic one.
MIN_CLEAN_RATIO = 4

# A cue with so many times the lead of another explains the texts that hold both.
FAR_STRONGER = 5

# A stem that owes more than this to one word says nothing about its other words.
MAX_SHARE_OF_STEM = 0.7


def label_sentences(sentences: Sentences, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which sentences are toxic and which clean, and the words that tell them apart, best first."""
    text = owners_of(sentences.text_bounds)
    clean = labels[text] == 0
    counts = sentences.word_counts
    has_cue = _cue_words(sentences, labels) & (counts(~clean) > counts(clean))
    cued = ~clean & (run_sums(has_cue[sentences.words], sentences.bounds) > 0)
    alone = ~clean & ~cued & (np.diff(sentences.text_bounds)[text] == 1)

    excess = counts(cued) * has_cue + counts(alone) - counts(clean)
    return cued | alone, clean, highest(np.flatnonzero(excess > 0), excess, len(excess))


def highest(candidates: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The `count` candidates, which index `values`, with the highest values; ties keep order."""
    return candidates[np.argsort(-values[candidates], kind="stable")[:count]]


def _cue_words(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Which words are cues or begin with one.

    A text vouches for a stem with at most two words. The stem's lead in toxic texts must be one
    that chance would give to none of the recurring stems, even without the texts that hold a far
    stronger cue.
    """
    size = len(sentences.vocabulary)
    limits = pairwise(sentences.bounds[sentences.text_bounds])
    by_text = [
        sorted_distinct(sentences.words[first:end].copy()) for first, end in limits
    ]
    clean, toxic = (
        [by_text[i] for i in np.flatnonzero(labels == label)] for label in (0, 1)
    )
    clean_weight = max(1, MIN_CLEAN_RATIO * len(toxic) / len(clean))
    against = np.bincount(np.concatenate(clean), minlength=size) * clean_weight

    weights = _text_weights(sentences, np.flatnonzero(labels))
    words = np.concatenate(toxic)
    owners = np.repeat(np.arange(len(toxic)), list(map(len, toxic)))
    prefixes = (
        pc.utf8_slice_codeunits(sentences.vocabulary, 0, n) for n in STEM_LENGTHS
    )
    stems = [prefix.dictionary_encode().indices.to_numpy() for prefix in prefixes]

    def clear_lead(support: np.ndarray, opposition: np.ndarray) -> np.ndarray:
        recurring = np.count_nonzero(support + opposition > 3)
        beyond_chance = max(np.log(recurring + 1) / -np.log(labels.mean()), 2)
        return np.where(support - opposition > beyond_chance, support - opposition, 0)

    def leads(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
        by_word = np.bincount(words, weights[owners], size)
        best = clear_lead(by_word, against)
        for stem in stems:
            pairs, forms = np.unique(owners * size + stem[words], return_counts=True)
            support = np.bincount(
                pairs % size, np.minimum(forms, 2) * weights[pairs // size], size
            )
            support[stem[by_word > MAX_SHARE_OF_STEM * support[stem]]] = 0
            best = np.maximum(
                best, clear_lead(support, np.bincount(stem, against, size))[stem]
            )
        return best

    lead = leads(words, owners)[words]
    strongest = np.zeros(len(toxic))
    np.maximum.at(strongest, owners, lead)
    unexplained = lead * FAR_STRONGER >= strongest[owners]
    return leads(words[unexplained], owners[unexplained]) > 0


def _text_weights(sentences: Sentences, texts: np.ndarray) -> np.ndarray:
    """One over how often each text's typical sentence occurs, so that copies count as one text."""

    def own_sentences(text: int) -> set[bytes]:
        bounds = sentences.bounds[
            sentences.text_bounds[text] : sentences.text_bounds[text + 1] + 1
        ]
        return {
            sentences.words[first:end].tobytes() for first, end in pairwise(bounds)
        } or {b""}

    by_text = list(map(own_sentences, texts))
    occurrences = Counter(sentence for own in by_text for sentence in own)
    return np.array([1 / median_low(map(occurrences.get, own)) for own in by_text])
