"""Matching text passages against licence templates by TF-IDF cosine similarity."""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from math import hypot, log
from typing import NamedTuple

import numpy as np

_WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?")
_PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n")
_SENTENCE_END = re.compile(r"[.!?]\s+(?![a-z0-9])")
# Generic boilerplate that follows the licence name in a header, typically a reference to the full text.
_REFERENCE_PHRASE = re.compile(
    r" (?:that can be found|found in|see|which accompanies|which is available|you may not use)\b"
)
_TITLE_SIMILARITY = 0.9
_DIGITS = 9


class Match(NamedTuple):
    """A template match. `evidence` is a ranking score that increases with similarity and template length."""

    license: str
    similarity: float
    evidence: float


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licence", "license"))


def _extract_terms(tokens: list[str]) -> Iterator[str | tuple[str, str]]:
    """Return the unigrams (words and version numbers) and bigrams."""
    return chain(tokens, pairwise(tokens))


def _extract_passages(text: str, is_license_file: bool) -> Iterator[str]:
    """Yield each paragraph, line, sentence and prefix before a reference phrase, plus a licence file's full text."""
    for paragraph in _PARAGRAPH_END.split(text):
        yield paragraph
        yield from paragraph.splitlines()
        for sentence in _SENTENCE_END.split(paragraph):
            yield sentence
            if reference_match := _REFERENCE_PHRASE.search(sentence):
                yield sentence[: reference_match.start()]
    if is_license_file:
        yield text


class TemplateIndex:
    """An inverted index of L2-normalised template vectors. IDF is based on the number of licences using a term."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_similarity: float,
        variants: Mapping[str, Collection[str]] | None = None,
        extensions: Mapping[str, str] | None = None,
    ):
        self.min_similarity = min_similarity
        self.variants = variants or {}
        self.extensions = extensions or {}
        term_counts = [
            (name, Counter(_extract_terms(_tokenize(text))))
            for name, text in sorted(templates)
        ]
        self.licenses = [name for name, _ in term_counts]
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term) for name, counts in term_counts for term in counts
            }
        )
        self.unknown_idf = 1 + log(1 + len(set(self.licenses)))
        self.idf = {
            term: self.unknown_idf - log(1 + count) for term, count in doc_freqs.items()
        }
        self.norms = []
        postings = {term: {} for term in doc_freqs}
        for template_id, (_, counts) in enumerate(term_counts):
            weights = self._weights(counts)
            self.norms.append(hypot(*weights))
            for term, weight in zip(counts, weights):
                postings[term][template_id] = weight / self.norms[-1]
        self.postings = {
            term: np.array(list(entries.items())) for term, entries in postings.items()
        }

    def _weights(self, counts: Counter) -> list[float]:
        return [
            (1 + log(count)) * self.idf.get(term, self.unknown_idf)
            for term, count in counts.items()
        ]

    def match(self, passage: str) -> Match | None:
        """Return the best template match, or None if below `min_similarity`. Ties go to the smaller identifier."""
        tokens = _tokenize(passage)
        known_terms = Counter(filter(self.idf.__contains__, _extract_terms(tokens)))
        if not known_terms:
            return None
        # Cosine similarity is at most the known terms' norm divided by the passage's norm (Cauchy-Schwarz). Each
        # out-of-vocabulary (OOV) token adds an OOV unigram and, unless it is the last token, an OOV bigram.
        weights = self._weights(known_terms)
        known_norm = hypot(*weights)
        min_oov_norm = max(2 * len(set(tokens).difference(self.idf)) - 1, 0) ** 0.5
        if (
            known_norm / hypot(known_norm, min_oov_norm * self.unknown_idf)
            < self.min_similarity - 10**-_DIGITS
        ):
            return None
        postings = [self.postings[term] for term in known_terms]
        template_ids, values = np.concatenate(postings).T
        dot_products = np.bincount(
            template_ids.astype(int),
            values * np.repeat(weights, list(map(len, postings))),
        )
        similarities = (
            dot_products / hypot(*self._weights(Counter(_extract_terms(tokens))))
        ).round(_DIGITS)
        best_id = similarities.argmax()
        similarity = float(similarities[best_id])
        if similarity < self.min_similarity:
            return None
        return Match(
            self.licenses[best_id], similarity, similarity * self.norms[best_id]
        )

    def strongest(self, text: str, is_license_file: bool) -> Match | None:
        """Return the match with the highest `evidence` across all passages of a file.

        A match for that licence's extension takes precedence, followed by a variant identified by its title.
        """
        matches = list(
            filter(
                None,
                map(
                    self.match, dict.fromkeys(_extract_passages(text, is_license_file))
                ),
            )
        )
        if not matches:
            return None
        best = min(matches, key=lambda match: (-match.evidence, match))
        if extension_matches := [
            match
            for match in matches
            if match.license == self.extensions.get(best.license)
        ]:
            return max(extension_matches, key=lambda match: match.evidence)
        family = {best.license, *self.variants.get(best.license, ())}
        title_matches = (
            match
            for match in matches
            if match.license in family and match.similarity >= _TITLE_SIMILARITY
        )
        title_match = next(title_matches, best)
        return best if title_match.license == best.license else title_match
