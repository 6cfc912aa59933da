"""Detect each file's licence from its own notices, falling back to the nearest licence file up the directory tree."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.llm.batches import apply_in_batches, broadcast_factory
from loadweave.llm.corpus import sanitized_text
from loadweave.llm.license_notices import NOTICES_TYPE, TemplateMatcher
from loadweave.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged

# SPDX value for a licence file that matches no template.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)\A(?:(?:un)?licen[sc]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser|lib))?\z"
)


def _nearest_license_files(scanned_df: DataFrame) -> DataFrame:
    """Return each ``directory`` at or below a licence file, with the nearest such file's match as ``inherited``."""
    finding = F.struct(
        (-F.col("similarity")).alias("rank"), "path", "license", "similarity"
    )
    license_files_by_dir = scanned_df.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    ancestor_keys = F.transform(
        "folders", lambda _, depth: F.to_json(F.slice("folders", 1, depth + 1))
    )
    directories_df = scanned_df.select("directory", "folders").distinct()
    ancestors_df = directories_df.select(
        "directory", F.posexplode(ancestor_keys).alias("depth", "ancestor")
    )
    candidates_df = Lookup(
        license_files_by_dir.agg(F.min(finding).alias("finding")), "ancestor"
    ).attach(ancestors_df)
    return candidates_df.groupBy("directory").agg(
        F.max_by("finding", "depth").alias("inherited")
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect the ``license`` of each file, given the columns ``doc_id``, ``repository``, ``path`` and ``text``.

    ``notices`` lists the first occurrence of every licence named anywhere in the text. The first grant is the
    primary licence, since third-party notices follow a project's own. ``license_path`` and ``similarity``
    describe the source of the licence, and ``origin`` is one of:

    - ``header``: a notice in the file itself. ``conflict`` is true if any grant differs from the inherited licence.
    - ``license_file``: the file is a licence file such as LICENSE or COPYING. If it matches no template, it gets
      NOASSERTION and still overrides licences from parent directories.
    - ``inherited``: the nearest enclosing directory with licence files; the best match is used if it has several.
    - ``none``: no licence was found, and ``license`` is null.

    Rows with a null repository or path neither inherit nor propagate a licence.
    """
    templates = standard_templates() if templates is None else templates
    get_matcher = broadcast_factory(
        files_df.sparkSession, partial(TemplateMatcher, templates, min_similarity)
    )
    notices_col = apply_in_batches(
        sanitized_text(), lambda texts: get_matcher().match(texts), NOTICES_TYPE
    )
    matched_df = staged(
        files_df.select("doc_id", "repository", "path", notices_col.alias("notices"))
    )

    segments = F.filter(
        F.split("path", r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    has_location = F.col("repository").isNotNull() & (F.size(segments) > 0)
    folders = F.when(
        has_location,
        F.slice(
            F.array_prepend(segments, F.col("repository").cast("string")),
            1,
            F.size(segments),
        ),
    )
    is_license_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned_df = matched_df.withColumns(
        {
            "folders": folders,
            "directory": F.to_json(folders),
            "is_license_file": is_license_file,
            "license": F.coalesce(
                F.get("notices", 0)["license"], F.when(is_license_file, UNKNOWN)
            ),
            "similarity": F.coalesce(F.get("notices", 0)["similarity"], F.lit(0.0)),
        }
    )
    joined_df = Lookup(_nearest_license_files(scanned_df), "directory").attach(
        scanned_df, how="left"
    )
    has_own = F.col("license").isNotNull()
    has_inherited = F.col("inherited").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own, "header")
        .when(has_inherited, "inherited")
    )
    own_licenses = F.array_prepend(
        F.array_remove("notices.license", ALL_RIGHTS_RESERVED), F.col("license")
    )
    return joined_df.select(
        *("doc_id", "repository", "path"),
        F.coalesce("license", "inherited.license").alias("license"),
        origin.otherwise("none").alias("origin"),
        F.when(has_own, F.col("path"))
        .otherwise(F.col("inherited.path"))
        .alias("license_path"),
        F.when(~has_own & has_inherited, F.col("inherited.similarity"))
        .otherwise(F.col("similarity"))
        .alias("similarity"),
        F.exists(
            own_licenses, lambda license_id: license_id != F.col("inherited.license")
        )
        .eqNullSafe(True)
        .alias("conflict"),
        "notices",
    )
