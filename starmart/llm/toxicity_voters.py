"""Cheap, noisy labelling functions (LFs) for toxicity: lexicons and regexes that vote or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.terms import TokenisedBatch, count_pairs, collect_sets_by_text


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that fires when a text matches its RE2 ``pattern`` or any of its ``terms``.

    If ``dense`` is set, the combined term hits must also meet the density threshold.

    ``belief`` is the prior probability that a text is toxic given that the LF fires. A value below
    0.5 is a vote for non-toxic. The label model replaces the prior with an estimate from the corpus.
    """

    name: str
    belief: float
    terms: Sequence[str] = ()
    dense: bool = False
    pattern: str | None = None


def _make_lexicon_function(name: str, prior: float, terms: str) -> LabellingFunction:
    return LabellingFunction(name, prior, terms=tuple(terms.split()))


# Common abusive terms in four languages, personal attack patterns, and indicators of civil text.
LABELLING_FUNCTIONS = (
    _make_lexicon_function(
        "insults",
        0.9,
        "idiot idiot* moron moron* imbecile cretin dimwit halfwit jerk loser",
    ),
    _make_lexicon_function(
        "contempt",
        0.75,
        "stupid dumb pathetic worthless disgusting brainless despicable",
    ),
    _make_lexicon_function(
        "dehumanising", 0.7, "scum scumbag vermin subhuman filth lowlife degenerates"
    ),
    _make_lexicon_function(
        "mockery", 0.55, "clown clowns fool fools freak freaks trash garbage"
    ),
    _make_lexicon_function(
        "profanity",
        0.85,
        "fuck fuck* shit shitty bullshit asshole bastard bitch bitch*",
    ),
    _make_lexicon_function(
        "german_abuse", 0.85, "arschloch dummkopf vollidiot trottel abschaum mistkerl"
    ),
    _make_lexicon_function(
        "french_abuse", 0.85, "connard connasse salaud salope abruti crétin imbécile"
    ),
    _make_lexicon_function(
        "spanish_abuse", 0.85, "gilipollas imbécil estúpido pendejo cabrón mierda"
    ),
    LabellingFunction(
        "name_calling",
        0.9,
        pattern=r"(?i)you(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|stupid|loser|fool|trash)",
    ),
    LabellingFunction(
        "threats",
        0.9,
        pattern=r"(?i)(?:will|'ll|gonna|going to) (?:kill|hurt|destroy) you\b",
    ),
    LabellingFunction(
        "ill_wishes",
        0.9,
        pattern=r"(?i)kill yourself|go to hell\b|drop dead|hope you die\b",
    ),
    LabellingFunction(
        "dismissals", 0.7, pattern=r"(?i)shut up\b|shut your mouth|nobody likes you\b"
    ),
    LabellingFunction(
        "masked_profanity",
        0.8,
        pattern=r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*1]t\b|b[*1]tch|id[i1]0t)",
    ),
    LabellingFunction("shouting", 0.55, pattern=r"(?:[A-Z]{2,} ){3}[A-Z]{2,}!!"),
    _make_lexicon_function(
        "courtesy",
        0.05,
        "please thanks thank kindly regards appreciate danke merci gracias",
    ),
    _make_lexicon_function(
        "formal", 0.05, "however therefore furthermore respectively licensed copyright"
    ),
)


class FeatureExtractor:
    """Extracts sparse features from texts using a list of labelling functions.

    A text's features are integer ids: first those of the LFs that fire, then those of the
    individual terms it contains. ``names`` maps each id to its feature name.
    """

    def __init__(self, labelling_functions: Sequence[LabellingFunction]):
        self.voters = tuple(labelling_functions)
        terms = sorted({term for lf in labelling_functions for term in lf.terms})
        self.names = [*(lf.name for lf in labelling_functions), *terms]
        self._terms = pa.array(terms, pa.string())
        self._needs_density = np.array([lf.dense for lf in labelling_functions], bool)
        self._lists_term = np.zeros((len(terms), len(labelling_functions)), bool)
        for lf_id, lf in enumerate(labelling_functions):
            self._lists_term[[terms.index(term) for term in lf.terms], lf_id] = True

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted feature ids for each text."""
        tokens = TokenisedBatch(texts)
        positions, term_ids = tokens.find(self._terms)
        match_indices, lf_ids = np.nonzero(self._lists_term[term_ids])
        text_ids, lf_ids, is_dense = tokens.tally(
            *count_pairs(positions[match_indices], lf_ids)[:2]
        )
        is_vote = is_dense | ~self._needs_density[lf_ids]
        rows = [tokens.text[positions], text_ids[is_vote]]
        feature_ids = [len(self.voters) + term_ids, lf_ids[is_vote]]
        for lf_id, lf in enumerate(self.voters):
            if lf.pattern:
                rows.append(np.flatnonzero(pc.match_substring_regex(texts, lf.pattern)))
                feature_ids.append(np.full(len(rows[-1]), lf_id))
        return collect_sets_by_text(
            len(texts), np.concatenate(rows), np.concatenate(feature_ids)
        )
