"""Detect licence notices in text by the TF-IDF cosine similarity between passages and templates.

A candidate passage starts at any template's opening token, even mid-sentence, and is extended one token at a
time. Its norm and its dot products with the templates are updated incrementally, so it is scored in one pass.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from loadweave.llm.license_templates import ALL_RIGHTS_RESERVED

NOTICES_TYPE = "array<struct<license: string, start: bigint, end: bigint, similarity: double, vague: boolean>>"
_ARROW_FIELDS = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())

# A notice or its surrounding sentence must contain one of these cues.
_LICENSE_CUE_PATTERN = re.compile(
    r"(?i)licen[sc]e|rights reserved|permission (?:is|to)|redistribut|public domain|creative commons"
    r"|\bcc[ -]?(?:by|0)\b|\b[al]?gpl"
)
# Words that are common around licence names but do not help identify the licence.
_STOP_WORDS = frozenset(
    """a an and are available by code content distributed file identifier is it later licenced licensed of only or
    project published released software source spdx terms the this under v version work""".split()
)
# Words that negate the licence named right after them; "t" comes from tokenizing "isn't".
_NEGATION_WORDS = frozenset(
    "formerly longer neither never nor not previously t".split()
)
_WORD_PATTERN = re.compile(r"(?i)(?:(?!v\d)[^\W\d_])+|\d+(?:\.\d+)*")
_SENTENCE_END_PATTERN = re.compile(r"\n|[.!?;]\s")
_CLAUSE_END_PATTERN = re.compile(r"[,:()]| but ")
# Maximum number of characters of sentence context to inspect on each side of a passage.
_CONTEXT_CHARS = 120
# Maximum ratio of passage length to template length, in tokens.
_MAX_LENGTH_RATIO = 1.25
# Most files start with the same few notices, so each worker caches the results for recent passages.
_PASSAGE_CACHE_SIZE = 4096


class Notice(NamedTuple):
    """A matched span from ``start`` to ``end``, in code points, with its cosine similarity to a licence template.

    ``vague`` is true if the span omits the template's version, so only the licence family is certain.
    """

    license: str
    start: int
    end: int
    similarity: float
    vague: bool

    @property
    def family(self) -> str:
        """The licence identifier without its version suffix."""
        return self.license.rstrip("-.0123456789")


def _normalise_word(word: str) -> str:
    return word.lower().removesuffix(".0").replace("licence", "license")


def _iter_content_words(text: str, start: int = 0) -> Iterator[re.Match]:
    return (
        word
        for word in _WORD_PATTERN.finditer(text, start)
        if word[0].lower() not in _STOP_WORDS
    )


def tokenize_notice(text: str) -> list[str]:
    """Tokenize text, dropping stop words and normalising so that "v3" equals "3.0" and "licence" equals "license"."""
    return [_normalise_word(word[0]) for word in _iter_content_words(text)]


def _count_terms(tokens: Sequence[str]) -> Counter:
    """Count the unigrams and bigrams in a token sequence."""
    return Counter([*tokens, *pairwise(tokens)])


def _openings(tokens: Sequence[str]) -> set[str]:
    """Return a template's opening tokens: the first and, as a prefix like "GNU" is often changed or omitted, the second."""
    return {
        *tokens[:1],
        *(
            token
            for token in tokens[1:-1][:1]
            if token.isalpha() and token != "license"
        ),
    }


def _is_affirmed_in_context(
    text: str, notice: Notice, previous_end: int | None
) -> bool:
    """Return whether the surrounding sentence is about licensing and does not negate the notice.

    A single word such as "MIT" is ambiguous, so it must be adjacent to a cue or follow another notice.
    """
    before = _SENTENCE_END_PATTERN.split(
        text[max(notice.start - _CONTEXT_CHARS, 0) : notice.start]
    )[-1]
    after = _SENTENCE_END_PATTERN.split(
        text[notice.end : notice.end + _CONTEXT_CHARS], maxsplit=1
    )[0]
    if _NEGATION_WORDS.intersection(
        tokenize_notice(_CLAUSE_END_PATTERN.split(before)[-1])[-2:]
    ):
        return False
    if previous_end is not None and previous_end >= notice.start - len(before):
        return True
    passage = text[notice.start : notice.end]
    if passage.isalpha():
        before = before[
            max((word.start() for word in _iter_content_words(before)), default=0) :
        ]
        after = after[: next((word.end() for word in _iter_content_words(after)), None)]
    return bool(_LICENSE_CUE_PATTERN.search(before + passage + after))


class TemplateMatcher:
    """Match text against sparse, L2-normalised TF-IDF template vectors, indexed by opening token."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self._licenses = [license_id for license_id, _ in templates]
        self._min_similarity = min_similarity
        self._wordings = [tokenize_notice(text) for _, text in templates]
        self._versions = [
            [token for token in tokens if token[0].isdigit()][:1]
            for tokens in self._wordings
        ]
        term_licenses = {
            (term, name)
            for name, tokens in zip(self._licenses, self._wordings)
            for term in _count_terms(tokens)
        }
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: math.log(1 + n_licenses / n)
            for term, n in Counter(term for term, _ in term_licenses).items()
        }
        self._unseen_idf = math.log(1 + n_licenses)
        # For each opening token, store an inverted index of its templates and the maximum passage length in tokens.
        self._postings = defaultdict(lambda: defaultdict(list))
        self._reach = Counter()
        for template_id, tokens in enumerate(self._wordings):
            weights = {
                term: (1 + math.log(n)) * self._idf[term]
                for term, n in _count_terms(tokens).items()
            }
            norm = math.hypot(*weights.values())
            for opening in _openings(tokens):
                self._reach[opening] = max(
                    self._reach[opening], math.ceil(len(tokens) * _MAX_LENGTH_RATIO)
                )
                for term, weight in weights.items():
                    self._postings[opening][term].append((template_id, weight / norm))
        self._openings = re.compile(
            rf"(?i)(?<![^\W_])(?:{'|'.join(map(re.escape, self._reach))})"
        )
        self._remembered = lru_cache(_PASSAGE_CACHE_SIZE)(self._closest)

    def cosines(self, tokens: Sequence[str]) -> Iterator[dict[int, float]]:
        """Yield, for each prefix of ``tokens``, its cosine similarity to the templates with the same opening token.

        Out-of-vocabulary terms get the maximum IDF.
        """
        postings = self._postings[tokens[0]]
        counts = Counter()
        dot_products = defaultdict(float)
        squared_norm = 0.0
        for position, token in enumerate(tokens):
            for term in (token, (tokens[position - 1], token))[: position + 1]:
                counts[term] += 1
                n = counts[term]
                idf = self._idf.get(term, self._unseen_idf)
                old_weight, new_weight = (
                    ((1 + math.log(n - 1)) * idf, (1 + math.log(n)) * idf)
                    if n > 1
                    else (0.0, idf)
                )
                squared_norm += new_weight * new_weight - old_weight * old_weight
                for template_id, weight in postings.get(term, ()):
                    dot_products[template_id] += (new_weight - old_weight) * weight
            norm = math.sqrt(squared_norm)
            yield {
                template_id: dot_product / norm
                for template_id, dot_product in dot_products.items()
            }

    def _closest(self, passage: str) -> Notice | None:
        """Return the best match at the start of a passage, breaking ties by longest span, then by licence identifier.

        A match must end on the template's last token or at a sentence boundary.
        """
        words = list(_iter_content_words(passage))
        matches = []
        tokens = [_normalise_word(word[0]) for word in words]
        next_starts = [word.start() for word in words[1:]] + [len(passage)]
        for position, cosines in enumerate(self.cosines(tokens)):
            end = words[position].end()
            for template_id in (
                template_id
                for template_id, cosine in cosines.items()
                if cosine >= self._min_similarity
            ):
                if tokens[position] == self._wordings[template_id][
                    -1
                ] or _SENTENCE_END_PATTERN.search(passage, end, next_starts[position]):
                    lacks_version = not set(self._versions[template_id]) <= set(
                        tokens[: position + 1]
                    )
                    matches.append(
                        Notice(
                            self._licenses[template_id],
                            0,
                            end,
                            round(cosines[template_id], 9),
                            lacks_version,
                        )
                    )
        return min(
            matches,
            key=lambda match: (
                match.vague,
                -match.similarity,
                -match.end,
                match.license,
            ),
            default=None,
        )

    def _matches(self, text: str) -> Iterator[Notice]:
        for start in (opening.start() for opening in self._openings.finditer(text)):
            if max_tokens := self._reach[
                _normalise_word(_WORD_PATTERN.match(text, start)[0])
            ]:
                next_word = next(
                    islice(_iter_content_words(text, start), max_tokens, None), None
                )
                if match := self._remembered(
                    text[start : next_word.start()]
                    if next_word
                    else text[start:] + "\n"
                ):
                    yield match._replace(start=start, end=start + match.end)

    def notices(self, text: str) -> list[Notice]:
        """Return the first notice of each licence in text order, with "all rights reserved" sorted last.

        A vague notice is kept only if the text has no versioned notice from the same licence family.
        """
        first_notices, previous_end = {}, None
        for notice in _resolve_overlaps(self._matches(text)):
            dedup_key = notice.family if notice.vague else notice.license
            if dedup_key in first_notices or _is_affirmed_in_context(
                text, notice, previous_end
            ):
                first_notices.setdefault(dedup_key, notice)
                previous_end = notice.end
        versioned_families = {
            notice.family for notice in first_notices.values() if not notice.vague
        }
        retained = (
            notice
            for notice in first_notices.values()
            if not (notice.vague and notice.family in versioned_families)
        )
        return sorted(
            retained, key=lambda notice: notice.license == ALL_RIGHTS_RESERVED
        )

    def match(self, texts: pa.StringArray) -> pa.ListArray:
        """Apply ``notices`` to an Arrow batch. Only texts containing a cue are converted to Python strings."""
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _LICENSE_CUE_PATTERN.pattern), texts, ""
        )
        notices_per_text = [
            self.notices(text) if text else [] for text in candidates.to_pylist()
        ]
        return pa.array(
            notices_per_text, pa.list_(pa.struct(zip(Notice._fields, _ARROW_FIELDS)))
        )


def _resolve_overlaps(matches: Iterable[Notice]) -> Iterator[Notice]:
    """Keep the best of overlapping matches, preferring non-vague ones, then the largest similarity-weighted span."""

    def score_match(match: Notice) -> tuple[bool, float]:
        return not match.vague, match.similarity**2 * (match.end - match.start)

    best = None
    for match in matches:
        if best and match.start >= best.end:
            yield best
        if (
            not best
            or match.start >= best.end
            or score_match(match) > score_match(best)
        ):
            best = match
    if best:
        yield best
