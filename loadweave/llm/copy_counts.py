"""About how many copies a document has, exact or near, from a sample of its shingles and in built-in functions.

The sample is the shingles with the smallest hashes, so copies draw mostly the same ones. Nearly all of a
copy's sample is then held by its whole group, whereas a page that shares only a frame has many of its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.llm.corpus import WORD_PATTERN, document_key, sanitized_text
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged

SHINGLE_WORDS = 5
SAMPLE_SHINGLES = 64
# With a larger share of shingles to itself, a text is no copy. One at a similarity of 0.8 has a ninth.
UNIQUE_SHINGLE_FRACTION = 0.25


def _sample_shingles(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_key`` and ``sample``. A text with fewer words than a shingle is one shingle."""
    words = F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get("words", start + n) for n in range(SHINGLE_WORDS))
        ),
    )
    sample = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLE_SHINGLES)
    return docs.select(document_key(), words.alias("words")).select(
        "doc_key", sample.alias("sample")
    )


def estimate_copy_counts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each ``doc_key`` of ``chosen``, with the ``n_copies`` of its text among those documents, itself included.

    That is the number of holders that three quarters of its sampled shingles reach.
    """
    samples = (
        _sample_shingles(docs)
        .join(chosen.select("doc_key").distinct().hint("merge"), "doc_key")
        .distinct()
    )
    held = staged(samples).select("doc_key", F.explode("sample").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n_holders"))
    shared = Lookup(staged(counts.filter("n_holders > 1")), "shingle", stored=True)
    ascending = F.sort_array(F.collect_list(F.coalesce("n_holders", F.lit(1)))).alias(
        "holders"
    )
    per_document = shared.attach(held, how="left").groupBy("doc_key").agg(ascending)
    n_copies = F.get(
        "holders", (F.size("holders") * UNIQUE_SHINGLE_FRACTION).cast("int")
    )
    return per_document.select("doc_key", n_copies.alias("n_copies"))
