"""Resolve each file's license from its own notice, falling back to the nearest license file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.licenses.matching import match_licenses
from wardline.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wardline.operators.joins import join_null_safe
from wardline.sources.scratch import stage

# SPDX value for license terms that are present but not recognized.
UNRECOGNIZED = "NOASSERTION"
MIN_COSINE = 0.75

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Resolve the license of each row in ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    A license file applies to its folder and all subfolders within the same ``repo``; rows with a
    null ``repo`` form one repository. A license file that matches no template still overrides those
    in ancestor folders. If a folder has several, the best match is used, with ties broken by path.

    A null path is treated as a file in the repository root, and a null text has no notice. A file
    that only says "all rights reserved" also inherits, since most licensed headers say that too.

    Args:
        templates: Pairs of license identifier and template text.

    Returns:
        ``doc_id``, ``repo``, ``path``, the ``license`` and its ``cosine``, ``stated_in`` (the path
        of the declaring file), the ``inherited`` flag, and ``own_licenses`` (all licenses in the
        file's own text). The license is null if no notice or license file applies.
    """
    parts = F.array_remove(
        F.array_remove(F.split(F.coalesce("path", F.lit("")), "/"), ""), "."
    )
    input_df = files.select(
        "doc_id", *(F.col(c).cast("string") for c in ("repo", "path", "text"))
    )
    scanned = stage(
        match_licenses(input_df, templates, min_cosine)
        .withColumn(
            "folder", F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
        )
        .withColumn(
            "governs", F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN)
        )
    )
    own_license = F.expr(f"""if(size(found) > 0 OR governs, struct(
            -zeroifnull(get(found, 0).cosine) AS rank, path,
            nvl(get(found, 0).license, '{UNRECOGNIZED}') AS license, get(found, 0).cosine AS cosine
        ), NULL)""")
    detections = scanned.withColumn("own", own_license)
    is_inherited = F.expr(
        f"above IS NOT NULL AND NOT nvl(governs OR own.license != '{ALL_RIGHTS_RESERVED}', false)"
    )
    return (
        join_null_safe(
            detections, _nearest_license_files(detections), ["repo", "folder"], "left"
        )
        .withColumn(
            "terms", F.when(is_inherited, F.col("above")).otherwise(F.col("own"))
        )
        .select(
            "doc_id",
            "repo",
            "path",
            "terms.license",
            "terms.cosine",
            F.col("terms.path").alias("stated_in"),
            is_inherited.alias("inherited"),
            F.col("found.license").alias("own_licenses"),
        )
    )


def _nearest_license_files(detections: DataFrame) -> DataFrame:
    """Return the nearest enclosing license file's terms as ``above``, per ``repo`` and ``folder``.

    The join uses distinct folders instead of files, so even a large folder adds only one row per
    directory level.
    """
    folder_licenses = (
        detections.where("governs")
        .groupBy("repo", F.col("folder").alias("ancestor"))
        .agg(F.min("own").alias("terms"))
    )
    ancestors = F.expr(
        "explode(transform(sequence(0, size(folder)), n -> slice(folder, 1, n)))"
    )
    hierarchy = (
        detections.select("repo", "folder").distinct().withColumn("ancestor", ancestors)
    )
    return (
        join_null_safe(hierarchy, folder_licenses, ["repo", "ancestor"])
        .groupBy("repo", "folder")
        .agg(F.max_by("terms", F.size("ancestor")).alias("above"))
    )
