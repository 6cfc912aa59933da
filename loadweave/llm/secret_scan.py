"""Secret scanning: find candidate credentials by regex and classify them by their frequency in the corpus.

A key shared by many unrelated owners was copied from documentation. A key used by a single owner, in
any number of repositories, is probably real. Values are hashed at extraction, so no credential
is shuffled, stored or returned. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.llm.corpus import document_key, join_by_document, sanitized_text
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. Its leftmost non-overlapping matches count if the value has at least ``min_length`` characters."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Always reported, regardless of verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
# Reported only when classified as live, because they are common in documentation.
EXTENDED_PATTERNS = (
    SecretPattern(
        "prefixed",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    SecretPattern("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=-]{20,})", 1),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)@", 1),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})",
        1,
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS

# Common placeholders used instead of a real credential.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|password|redacted|x{6}|0{12}|[<{$]"


@dataclass(frozen=True)
class ExampleFilterConfig:
    """Thresholds for classifying a widely copied value as an example."""

    min_owners: int = 3
    # Repository threshold for values with at least two owners. A single-owner value is never an example.
    min_repositories: int = 20


def _matches(pattern_index: int, text: Column) -> Column:
    """Return one pattern's matches in order, each with the length of the preceding ``gap``.

    Matches whose value is too short get a null hash. They are kept to compute the offsets of later matches.
    """
    secret_pattern = SECRET_PATTERNS[pattern_index]

    def to_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(
            match, secret_pattern.pattern, secret_pattern.value_group
        )
        return F.struct(
            F.lit(pattern_index).alias("kind_no"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(
                F.length(value) >= secret_pattern.min_length, F.sha2(value, 256)
            ).alias("secret_hash"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(secret_pattern.pattern), 0),
        F.split(text, secret_pattern.pattern),
        to_match_struct,
    )
    return F.when(
        text.rlike(secret_pattern.pattern),
        F.filter(matches, lambda m: m["length"].isNotNull()),
    ).otherwise(F.array())


def _candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Return the distinct matches of all patterns with their ``start`` and ``end`` offsets."""
    key_cols = ["doc_key", "repository", "owner"]
    texts = docs.select(document_key(), repository, owner, sanitized_text()).toDF(
        *key_cols, "text"
    )
    matches = F.concat(
        *(
            _matches(pattern_index, F.col("text"))
            for pattern_index in range(len(SECRET_PATTERNS))
        )
    )
    exploded = texts.select(
        *key_cols, F.posexplode(matches).alias("match_no", "match")
    ).distinct()
    match_window = Window.partitionBy(*key_cols, "kind_no").orderBy("match_no")
    with_end = exploded.select("*", "match.*").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
    )
    start = (F.col("end") - F.col("length")).alias("start")
    return with_end.select(
        *key_cols, "kind_no", start, "end", "secret_hash", "is_placeholder"
    ).dropna(subset="secret_hash")


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    rules: ExampleFilterConfig = ExampleFilterConfig(),
) -> DataFrame:
    """Return one row per ``doc_key`` and match, with its ``kind``, ``start``, ``end`` and ``verdict``.

    The span covers the whole match, in zero-based code points with an exclusive end. ``secret_hash``
    is the SHA-256 of the value. ``n_repositories`` and ``n_owners`` count the distinct non-null
    repositories and owners that contain it. The verdict is ``placeholder``, ``example`` or ``live``.
    """
    candidates = staged(_candidates(docs, repository, owner))
    ownership_counts = candidates.groupBy("secret_hash").agg(
        F.count_distinct(
            F.when(F.col("repository").isNotNull(), F.struct("owner", "repository"))
        ),
        F.count_distinct("owner"),
    )
    counts_lookup = Lookup(
        ownership_counts.toDF("secret_hash", "n_repositories", "n_owners"),
        "secret_hash",
    )
    is_widespread = (F.col("n_owners") > 1) & (
        F.col("n_repositories") >= rules.min_repositories
    )
    is_example = (F.col("n_owners") >= rules.min_owners) | is_widespread
    verdict = (
        F.when(F.col("is_placeholder"), "placeholder")
        .when(is_example, "example")
        .otherwise("live")
    )
    return counts_lookup.attach(
        candidates.drop("repository", "owner").distinct()
    ).select(
        "doc_key",
        F.lit([pattern.name for pattern in SECRET_PATTERNS])[F.col("kind_no")].alias(
            "kind"
        ),
        *("start", "end", "secret_hash", "n_repositories", "n_owners"),
        verdict.alias("verdict"),
    )


def secret_spans(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    rules: ExampleFilterConfig = ExampleFilterConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: all base pattern matches, plus live extended pattern matches.

    Each span has the ``kind``, ``start``, ``end`` and ``verdict`` from ``find_secrets``. Spans are sorted
    by start offset, then by position in ``SECRET_PATTERNS``. A document with no spans gets an empty array.
    """
    pattern_position = F.array_position(
        F.lit([pattern.name for pattern in SECRET_PATTERNS]), F.col("kind")
    )
    is_reported = (pattern_position <= len(BASE_PATTERNS)) | (
        F.col("verdict") == "live"
    )
    sortable_span = F.struct(
        "start",
        pattern_position,
        F.struct("kind", "start", "end", "verdict").alias("span"),
    )
    reported = find_secrets(docs, repository, owner, rules).filter(is_reported)
    spans_by_doc = reported.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )
    joined = join_by_document(docs.select("doc_id", "text"), spans_by_doc, "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
