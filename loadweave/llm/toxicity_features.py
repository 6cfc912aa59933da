"""Dense toxicity features, vectorized over a batch of texts."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadweave.llm.batches import (
    expand_group_indices,
    to_list_array,
    from_utf8_buffers,
    to_struct_array,
    to_utf8_buffers,
)
from loadweave.llm.words import Words

# Common abusive terms in English. Other languages and slang are learned from labelled text.
LEXICONS = {
    "insult": """clown coward creep cretin disgusting dumb fool freak garbage idiot idiotic ignorant imbecile jerk liar
        loser moron pathetic scum scumbag stupid trash ugly useless vermin worthless""".split(),
    "profanity": """arse ass asshole bastard bitch bollocks bullshit crap damn dick fuck fucker fucking piss prick shit
        shitty slut twat wanker whore""".split(),
    "threat": "beat choke destroy hang hate hurt kill murder punch shoot stab strangle suffer".split(),
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur tu toi vous votre du dich dir dein deine euch tú usted vosotros".split()

FEATURES = (
    "n_words",
    *(f"{name}_density" for name in LEXICONS),
    "n_lexicon_words",
    "learned_density",
    "learned_weight_density",
    "n_learned_words",
    "strongest_learned_weight",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_rate",
    "spelled_out_rate",
)

STEM_LENGTHS = (3, 4, 5, 7)
STEM_COUNTS_TYPE = "array<struct<stem: string, n_words: bigint>>"

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$*", b"oieastasu")
_ELONGATED_VOWEL_PATTERN = r"(a)aa+|(e)ee+|(i)ii+|(o)oo+|(u)uu+|(y)yy+"
_OBFUSCATED_PATTERN = rf"\pL[0-9@$*]+\pL|{_ELONGATED_VOWEL_PATTERN}"
_SPELLED_OUT_LETTERS = 4


def extract_stems(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the words with a trailing space as end marker, then their prefixes of each length (null if too short)."""
    lengths = pc.utf8_length(words)
    candidates = (
        (pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n))
        for n in STEM_LENGTHS
    )
    prefixes = [
        pc.if_else(is_long_enough, prefix, None)
        for is_long_enough, prefix in candidates
    ]
    return [pc.binary_join_element_wise(words, "", " "), *prefixes]


@dataclass(frozen=True)
class _Vocabulary:
    """The dictionary-encoded tokens of a batch.

    ``plain`` holds the normalized spelling of each distinct word. ``text`` and ``entry`` hold each token's
    text index and vocabulary index.
    """

    words: Words
    text: np.ndarray
    entry: np.ndarray
    plain: pa.StringArray
    is_disguised: pa.BooleanArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Vocabulary":
        words = Words.split_loosely(texts, keep="@$*")
        encoded = words.strings().dictionary_encode()
        trimmed = pc.ascii_trim(encoded.dictionary, "@$*")
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN)
        data, offsets = to_utf8_buffers(
            pc.replace_substring_regex(
                trimmed.filter(is_obfuscated), _ELONGATED_VOWEL_PATTERN, r"\1\2\3\4\5\6"
            )
        )
        deobfuscated = from_utf8_buffers(
            np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), offsets
        )
        normalized = pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated)
        return cls(
            words,
            expand_group_indices(words.counts)[0],
            encoded.indices.to_numpy(),
            normalized,
            is_obfuscated,
        )

    def places(self, entry_mask: pa.BooleanArray | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens whose vocabulary entry is selected by the mask."""
        return np.flatnonzero(np.asarray(entry_mask)[self.entry])

    def places_of(self, lexicon: list[str]) -> np.ndarray:
        """Return the positions of the tokens that appear in the lexicon."""
        return self.places(pc.is_in(self.plain, pa.array(lexicon)))

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given tokens per text, or sum their weights if provided."""
        return np.bincount(self.text[positions], weights, len(self.words.counts))

    def highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum value of the given tokens per text, or 0 for a text with none."""
        max_values = np.zeros(len(self.words.counts))
        np.maximum.at(max_values, self.text[positions], values)
        return max_values

    def closeness(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the inverse of the minimum distance between the two sets of tokens, per text."""
        merged = np.concatenate([positions, other_positions])
        order = np.argsort(merged, kind="stable")
        left = merged[order[:-1]]
        right = merged[order[1:]]
        is_cross_pair = (
            np.diff(order < len(positions))
            & (self.text[left] == self.text[right])
            & (left < right)
        )
        return self.highest(left[is_cross_pair], 1 / (right - left)[is_cross_pair])


def stem_counts(texts: pa.StringArray) -> pa.ListArray:
    """Count the distinct words per stem in each text. The empty stem holds the text's total distinct word count."""
    vocabulary = _Vocabulary.of(texts)
    text_entries = pa.table({"text": vocabulary.text, "entry": vocabulary.entry})
    text_entries = text_entries.group_by(
        ["text", "entry"], use_threads=False
    ).aggregate([])
    stem_arrays = [
        pa.repeat("", len(vocabulary.plain)),
        *extract_stems(vocabulary.plain),
    ]
    stems = pa.concat_tables(
        pa.table(
            {
                "text": text_entries["text"],
                "stem": stem_array.take(text_entries["entry"]),
            }
        )
        for stem_array in stem_arrays
    )
    groups = stems.drop_null().group_by(["text", "stem"], use_threads=False)
    counts = groups.aggregate([([], "count_all")]).sort_by("text")
    entries = to_struct_array(
        stem=counts["stem"].combine_chunks(),
        n_words=counts["count_all"].combine_chunks(),
    )
    return to_list_array(
        entries, np.searchsorted(counts["text"].to_numpy(), np.arange(len(texts) + 1))
    )


def features(texts: pa.StringArray, learned: Mapping[str, float]) -> pa.ListArray:
    """Compute the ``FEATURES`` of each text. A word's weight is the maximum weight of its ``learned`` stems."""
    vocabulary = _Vocabulary.of(texts)
    n_words = np.maximum(vocabulary.words.counts, 1)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)

    def density(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return vocabulary.total(positions, weights) / n_words

    def match_rate(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy() / n_chars

    stems = pa.array(list(learned), pa.string())
    stem_weights = np.array([*learned.values(), 0.0])
    stem_indices = [
        pc.index_in(stem_array, stems).fill_null(len(stems)).to_numpy()
        for stem_array in extract_stems(vocabulary.plain)
    ]
    weights = stem_weights[np.array(stem_indices)].max(axis=0)
    learned_hits = vocabulary.places(weights > 0)
    hit_weights = weights[vocabulary.entry[learned_hits]]
    lexicon_hits = [
        vocabulary.places_of(lexicon + [f"{word}s" for word in lexicon])
        for lexicon in LEXICONS.values()
    ]
    pronoun_hits = vocabulary.places_of(SECOND_PERSON_PRONOUNS)
    single_letters = np.flatnonzero(vocabulary.words.lengths == 1)
    first = single_letters[: 1 - _SPELLED_OUT_LETTERS]
    last = single_letters[_SPELLED_OUT_LETTERS - 1 :]
    spelled_out = first[
        (last - first < _SPELLED_OUT_LETTERS)
        & (vocabulary.text[first] == vocabulary.text[last])
    ]
    columns = {
        "n_words": vocabulary.words.counts,
        **{
            f"{name}_density": density(positions)
            for name, positions in zip(LEXICONS, lexicon_hits)
        },
        "n_lexicon_words": vocabulary.total(np.concatenate(lexicon_hits)),
        "learned_density": density(learned_hits),
        "learned_weight_density": density(learned_hits, hit_weights),
        "n_learned_words": vocabulary.total(learned_hits),
        "strongest_learned_weight": vocabulary.highest(learned_hits, hit_weights),
        "second_person_density": density(pronoun_hits),
        "second_person_proximity": vocabulary.closeness(
            np.concatenate([*lexicon_hits, learned_hits]), pronoun_hits
        ),
        "capital_rate": match_rate(r"\p{Lu}"),
        "punctuation_rate": match_rate(r"\pP+"),
        "exclamation_rate": match_rate("[!?]"),
        "disguised_rate": density(vocabulary.places(vocabulary.is_disguised)),
        "spelled_out_rate": density(spelled_out),
    }
    values = np.column_stack([columns[name] for name in FEATURES]).ravel()
    return to_list_array(values, np.arange(len(texts) + 1) * len(FEATURES))
