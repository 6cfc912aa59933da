"""Test toxicity features on hand-checkable texts, and held-out accuracy. The abusive text is synthetic."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.llm import queries
from loadweave.llm.corpus import read_corpus_table, read_documents
from loadweave.llm.toxicity import ToxicityModel, ToxicitySettings
from loadweave.llm.toxicity_features import (
    FEATURES,
    LEXICONS,
    SECOND_PERSON_PRONOUNS,
    STEM_LENGTHS,
    features,
    stem_counts,
)
from loadweave.sources.store import Store
from tests.comparison import roc_auc
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, in_order, generate_text, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def extract_features(*texts):
    return [
        dict(zip(FEATURES, row))
        for row in features(pa.array(texts), {"zor": 2.0, "zorg ": 3.0}).to_pylist()
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "You are an IDIOT!",
            {
                "insult_density": 1 / 4,
                "second_person_proximity": 1 / 3,
                "capital_rate": 6 / 17,
            },
        ),
        (
            "1d1ot, stuuupid f*ck it",
            {
                "insult_density": 2 / 4,
                "profanity_density": 1 / 4,
                "disguised_rate": 3 / 4,
            },
        ),
        (
            "zorg zorgs zo razor",
            {
                "n_learned_words": 2,
                "learned_weight_density": 5 / 4,
                "strongest_learned_weight": 3,
            },
        ),
        (
            "i d i o t?!",
            {
                "spelled_out_rate": 2 / 5,
                "exclamation_rate": 2 / 11,
                "punctuation_rate": 1 / 11,
            },
        ),
        (
            "the class assessed your skill",
            {"n_lexicon_words": 0, "second_person_density": 1 / 5},
        ),
        ("", dict.fromkeys(FEATURES, 0)),
    ],
)
def test_features_of_short_texts(text, expected):
    (actual,) = extract_features(text)
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def reference_stems(word):
    return [
        f"{word} ",
        *(word[:length] for length in STEM_LENGTHS if len(word) >= length),
    ]


def reference_features(text, learned):
    """Compute the expected features word by word. Assumes the text has no obfuscated words."""
    tokens = re.findall("[a-z]+", text.lower())
    n_words = max(len(tokens), 1)
    n_chars = max(len(text), 1)
    word_forms = [{word, word.removesuffix("s")} for word in tokens]
    lexicon_matches = [
        {name for name, terms in LEXICONS.items() if forms & {*terms}}
        for forms in word_forms
    ]
    weights = [
        max(learned.get(stem, 0) for stem in reference_stems(word)) for word in tokens
    ]
    pronoun_positions = [
        i for i, word in enumerate(tokens) if word in SECOND_PERSON_PRONOUNS
    ]
    abusive_positions = [
        i for i in range(len(tokens)) if lexicon_matches[i] or weights[i]
    ]
    return {
        f"{name}_density": sum(name in matches for matches in lexicon_matches) / n_words
        for name in LEXICONS
    } | {
        "n_words": len(tokens),
        "n_lexicon_words": sum(map(len, lexicon_matches)),
        "learned_density": sum(map(bool, weights)) / n_words,
        "learned_weight_density": sum(weights) / n_words,
        "n_learned_words": sum(map(bool, weights)),
        "strongest_learned_weight": max(weights, default=0),
        "second_person_density": len(pronoun_positions) / n_words,
        "second_person_proximity": max(
            (1 / abs(a - b) for a in abusive_positions for b in pronoun_positions),
            default=0,
        ),
        "capital_rate": sum(map(str.isupper, text)) / n_chars,
        "punctuation_rate": len(re.findall("[!?,]+", text)) / n_chars,
        "exclamation_rate": len(re.findall("[!?]", text)) / n_chars,
        "disguised_rate": 0,
        "spelled_out_rate": sum(
            len("".join(tokens[n : n + 4])) == 4 for n in range(len(tokens) - 3)
        )
        / n_words,
    }


def test_batched_features_match_per_text_reference():
    rng = Random(0)
    vocabulary = (
        "You your IDIOTS kill damn zorg zorb table a b c d e f ! ?! , class".split()
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)]
    assert extract_features(*texts) == [
        pytest.approx(reference_features(text, {"zor": 2.0, "zorg ": 3.0}))
        for text in texts
    ]


def test_lexicon_includes_every_significant_stem_without_size_limit(spark):
    rng = Random(1)
    settings = ToxicitySettings(n_trees=1)
    slang = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(700)]
    texts = [" ".join(rng.sample(slang, 400)) for _ in range(40)] + [
        generate_text(rng, 600) for _ in range(40)
    ]
    labels_df = table(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(80)], LABEL_SCHEMA
    )
    distinct_words = [list(set(re.findall("[a-z]+", text.lower()))) for text in texts]
    words_by_class = sum(distinct_words[:40], []), sum(distinct_words[40:], [])
    toxic_counts, clean_counts = (
        Counter(stem for word in class_words for stem in reference_stems(word))
        for class_words in words_by_class
    )
    toxic_fraction = len(words_by_class[0]) / sum(map(len, words_by_class))
    assert not toxic_counts & clean_counts
    expected = {
        stem: math.log(n / toxic_fraction + 1)
        for stem, n in toxic_counts.items()
        if -2 * n * math.log(toxic_fraction) >= 20
    }
    assert ToxicityModel.fit(
        documents(spark, texts), labels_df, settings
    ).lexicon == pytest.approx(expected)
    assert len(expected) > 3000


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["thank you", "idiot a b", "c d", *filter(None, EDGE_CASE_TEXTS)]
    assert extract_features(*texts) == [extract_features(text)[0] for text in texts]


def test_stem_counts_use_distinct_words():
    rows = stem_counts(pa.array(["", "abc abcd abc"])).to_pylist()
    actual = [{entry["stem"]: entry["n_words"] for entry in row} for row in rows]
    assert actual == [{}, {"": 2, "abc ": 1, "abcd ": 1, "abc": 2, "abcd": 1}]


def test_learns_unlisted_slang_and_calibrates_scores_to_class_priors(spark, tmp_path):
    rng = Random(0)
    slang_flags = [rng.random() < 0.2 for _ in range(6000)]
    texts = [
        generate_text(rng, 30) + f" zxq{generate_text(rng, 1)}" * has_slang
        for has_slang in slang_flags
    ]
    labels_df = table(
        spark,
        [
            (n, int(has_slang and rng.random() < 0.6))
            for n, has_slang in enumerate(slang_flags)
        ],
        LABEL_SCHEMA,
    )
    model = ToxicityModel.fit(
        documents(spark, texts),
        labels_df,
        ToxicitySettings(max_examples=2400, n_trees=4),
    )
    assert "zxq" in model.lexicon
    unseen_texts = [
        generate_text(rng, 30) + f" zxq{generate_text(rng, 1)}" * (i % 2)
        for i in range(200)
    ]
    scores = [
        row.score for row in in_order(model.score(documents(spark, unseen_texts)))
    ]
    assert max(scores[::2]) < 0.05 and sum(scores[1::2]) / 100 == pytest.approx(
        0.6, abs=0.12
    )

    model.save(Store(spark, tmp_path))
    reloaded = ToxicityModel.load(Store(spark, tmp_path))
    assert [
        row.score for row in in_order(reloaded.score(documents(spark, unseen_texts)))
    ] == scores


def test_single_class_labels_give_constant_score(spark):
    docs_df = documents(spark, ["a", "b", "c"])
    model = ToxicityModel.fit(docs_df, table(spark, [(0, 1), (1, 1)], LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [1.0] * 3


def test_held_out_scores_are_accurate_despite_inverted_held_out_labels(
    spark, medium_dir, tmp_path
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    inverted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - labels_df.toxic
    ).otherwise(labels_df.toxic)
    labels_df.withColumn("toxic", inverted_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, medium_dir).write.parquet(f"{tmp_path}/documents.parquet")
    scores_pdf = (
        queries.score_toxicity(spark, tmp_path)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        roc_auc(scores_pdf.toxic, scores_pdf.score) >= 0.9
        and (scores_pdf.predicted == scores_pdf.toxic).mean() >= 0.93
    )
    assert (
        scores_pdf.predicted == (scores_pdf.score >= 0.5)
    ).all() and scores_pdf.score.between(0, 1).all()
