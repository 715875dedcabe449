"""Extract candidate PII tokens from documents and build their CRF features and edges.

Lowercase words are assumed not to be PII and are used only as context. The candidates are capitalised words,
alphanumeric codes, long numbers and words in the local part of an email address.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gatehouse.llm.pii_patterns import Span, extract_digits
from gatehouse.llm.skip_chain import CHAIN, SKIP, Graph, Weights

LABELS = ("none", "name", "secret", "card", "phone", "account")

# Cue phrases that immediately precede a token of each label, in English, German, French and Spanish.
CUES = {
    "name": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "dear",
        "name",
        "name is",
        "signed by",
        "written by",
        "regards",
        "sincerely",
        "herr",
        "frau",
        "name ist",
        "ich heiße",
        "monsieur",
        "madame",
        "mme",
        "m appelle",
        "señor",
        "señora",
        "sr",
        "sra",
        "me llamo",
    ),
    "secret": (
        "password",
        "password is",
        "passwd",
        "token",
        "token is",
        "secret",
        "key",
        "key is",
        "apikey",
        "bearer",
        "passwort",
        "de passe",
        "contraseña",
    ),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "phone number",
        "tel",
        "mobile",
        "fax",
        "call",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "account": (
        "account",
        "account number",
        "iban",
        "ssn",
        "passport",
        "username",
        "konto",
        "compte",
        "cuenta",
    ),
}

# Prior log-odds of each label per feature. Labels not listed for a shape are excluded.
SHAPE_PRIORS = {
    "capitalised": {"name": -4},
    "code": {"secret": -4, "account": -4},
    "number": {"secret": -4, "card": -4, "phone": -4, "account": -4},
}
EXCLUDED_LABEL_PRIOR = -30
CUE_PRIOR = 10
EVIDENCE_PRIORS = {
    "inside sentence": {"name": 1.5},
    "also in lower case": {"name": -4},
    "mailbox pattern": {"name": 3.7},
    "card pattern": {"card": 14},
    "phone pattern": {"phone": 14},
    **{f"after {label} cue": {label: CUE_PRIOR} for label in CUES},
}
AGREEMENT_PRIORS = {CHAIN: {"none": 2.5, "name": 5}, SKIP: dict.fromkeys(LABELS, 8)}

FEATURES = {name: index for index, name in enumerate([*SHAPE_PRIORS, *EVIDENCE_PRIORS])}

# Numbers are considered similar if this many trailing digits match, regardless of separators and country code.
MATCH_SUFFIX_DIGITS = 7

_CONTEXT_CHARS = 32
_CUE_LABELS = {cue: label for label, cues in CUES.items() for cue in cues}
_UPPERCASE_RANGES = "A-ZÀ-ÖØ-ÞĀ-ſΑ-ΩЀ-Я"
_TOKEN_PATTERN = re.compile(
    rf"\b(?:(?P<capitalised>[{_UPPERCASE_RANGES}][^\W\d_]++(?:-[^\W\d_]++)?\b)"
    r"|(?P<number>[0-9](?:[ ().-]{0,2}[0-9]){5,33}+\b)"
    r"|(?P<code>(?=[A-Za-z_]*+[0-9])\w{6,}))"
)
# Applied to the reversed text before a token. Captures the separator and up to two preceding words.
_CONTEXT_PATTERN = re.compile(r"([\W_]*)([^\W_]*)[\W_]*([^\W_]*)")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n|]")
_NAME_PART_PATTERN = re.compile(r"[A-Za-z]{3,}")
_ABBREVIATIONS = {"mr", "mrs", "ms", "dr", "prof", "mme", "sr", "sra", "tel"}


class Token(NamedTuple):
    """A candidate PII mention. Within a document, tokens with the same ``key`` are identical or similar.

    ``cue`` is the label implied by the preceding words. ``pattern`` is the kind of pattern match covering the token.
    """

    start: int
    end: int
    shape: str
    key: str
    inside_sentence: bool = False
    cue: str | None = None
    pattern: str | None = None


def prior_weights() -> Weights:
    """Return the initial CRF weights, built from the priors."""
    shapes = [
        [0, *(odds.get(label, EXCLUDED_LABEL_PRIOR) for label in LABELS[1:])]
        for odds in SHAPE_PRIORS.values()
    ]
    evidence = [
        [odds.get(label, 0) for label in LABELS] for odds in EVIDENCE_PRIORS.values()
    ]
    agreement = [
        [odds.get(label, 0) for label in LABELS] for odds in AGREEMENT_PRIORS.values()
    ]
    return Weights(np.array(shapes + evidence, float), np.array(agreement, float))


class TokenGraph:
    """A graph over the tokens of multiple documents, with no edges between documents.

    Attributes:
        tokens: All tokens, ordered by document and then by position.
        bounds: Start index of each document in ``tokens``, followed by the total token count.
        evident: Weak label for each token, inferred from a pattern, cue or lowercase usage of any similar token.
    """

    def __init__(self):
        self.tokens: list[Token] = []
        self.bounds = [0]
        self.evident: list[str | None] = []
        self._features: list[tuple[int, int, float]] = []
        self._edges: list[tuple[int, int, int, float]] = []

    def add(self, text: str, pattern_spans: Sequence[Span]) -> None:
        """Add a document to the graph, given its pattern matches."""
        doc_start = len(self.tokens)
        self.tokens += _tokenize(text, pattern_spans)
        self.bounds.append(len(self.tokens))
        self.evident += [None] * (len(self.tokens) - doc_start)
        words = set(text.split())
        mentions = defaultdict(list)
        bigrams = defaultdict(list)
        previous = None
        for index, token in enumerate(self.tokens[doc_start:], doc_start):
            mentions[token.key].append(index)
            if previous and are_adjacent_words(text, previous, token):
                bigrams[previous.key, token.key].append(index)
            # A common word capitalised only because it starts a sentence gives no evidence about the next token.
            previous = (
                token if token.inside_sentence or token.key not in words else None
            )
        for indices in bigrams.values():
            self._edges += [
                (index - 1, index, CHAIN, 1 / len(indices)) for index in indices
            ]
        for key, indices in mentions.items():
            self._add_mentions(indices, key in words and key.isalpha())

    def graph(self) -> Graph:
        """Return the accumulated features and edges as an array-backed ``Graph``."""
        tokens, features, values = np.array(self._features).reshape(-1, 3).T
        edges = np.array(self._edges).reshape(-1, 4)
        endpoints = edges[:, :2].astype(int)
        kinds = edges[:, 2].astype(int)
        weights = edges[:, 3]
        return Graph(
            len(self.tokens),
            tokens.astype(int),
            features.astype(int),
            values,
            endpoints,
            kinds,
            weights,
        )

    def _add_mentions(self, indices: list[int], is_common_word: bool) -> None:
        """Add features, skip edges and weak labels for the mentions of one key.

        Each mention is linked to the first, which needs one edge per mention rather than one per pair. Word-level
        features are split evenly across the mentions so that repetition does not outweigh a single cue.
        """
        weight = 1 / len(indices)
        seen_patterns = ()
        weak_label = "none" if is_common_word else None
        inside_sentence = any(self.tokens[index].inside_sentence for index in indices)
        for index in indices:
            token = self.tokens[index]
            self._features.append((index, FEATURES[token.shape], weight))
            if is_common_word:
                self._features.append((index, FEATURES["also in lower case"], weight))
            if inside_sentence:
                self._features.append((index, FEATURES["inside sentence"], weight))
            if token.cue:
                self._features.append((index, FEATURES[f"after {token.cue} cue"], 1))
            if token.pattern and token.pattern not in seen_patterns:
                self._features.append((index, FEATURES[f"{token.pattern} pattern"], 1))
                seen_patterns += (token.pattern,)
            if index != indices[0]:
                self._edges.append((indices[0], index, SKIP, 1))
            weak_label = (
                token.pattern if token.pattern in LABELS else token.cue or weak_label
            )
        if weak_label:
            for index in indices:
                self.evident[index] = weak_label


def are_adjacent_words(text: str, left: Token, right: Token) -> bool:
    """Return whether two tokens are capitalised words separated by a single space, as in a full name."""
    if left.end + 1 != right.start or left.pattern or right.pattern:
        return False
    return text[left.end] == " " and left.shape == right.shape == "capitalised"


def _tokenize(text: str, pattern_spans: Sequence[Span]) -> Iterator[Token]:
    cursor = 0
    for kind, start, end in pattern_spans:
        yield from _tokenize_unmatched_text(text, cursor, start)
        if kind == "email":
            for part in _NAME_PART_PATTERN.finditer(
                text, start, text.index("@", start)
            ):
                yield Token(
                    *part.span(), "capitalised", part[0].lower(), pattern="mailbox"
                )
        elif kind in LABELS:
            yield Token(
                start,
                end,
                "number",
                extract_digits(text[start:end])[-MATCH_SUFFIX_DIGITS:],
                pattern=kind,
            )
        cursor = max(cursor, end)
    yield from _tokenize_unmatched_text(text, cursor, len(text))


def _tokenize_unmatched_text(
    text: str, range_start: int, range_end: int
) -> Iterator[Token]:
    for match in _TOKEN_PATTERN.finditer(text, range_start, range_end):
        (start, end), shape = match.span(), match.lastgroup
        key = (
            extract_digits(match[0])[-MATCH_SUFFIX_DIGITS:]
            if shape == "number"
            else match[0].lower()
        )
        if key in _CUE_LABELS:
            continue
        separator, prev_word, prev2_word = _CONTEXT_PATTERN.match(
            text[max(start - _CONTEXT_CHARS, 0) : start][::-1]
        ).groups()
        prev_word = prev_word[::-1].lower()
        inside_sentence = bool(prev_word) and (
            prev_word in _ABBREVIATIONS or not _SENTENCE_END_PATTERN.search(separator)
        )
        cue = (
            (
                _CUE_LABELS.get(prev_word)
                or _CUE_LABELS.get(f"{prev2_word[::-1].lower()} {prev_word}")
            )
            if inside_sentence
            else None
        )
        yield Token(
            start,
            end,
            shape,
            key,
            inside_sentence,
            cue if cue in SHAPE_PRIORS[shape] else None,
        )
