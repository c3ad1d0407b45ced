"""Scans every paragraph of every document for licence notices, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    max_by,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from batchmine.llm.corpus import ROW_KEY, alias_columns, row_key
from batchmine.llm.license_model import (
    NONE,
    UNKNOWN,
    LicenseModel,
    extract_paragraph_features,
)
from batchmine.plans.lineage import snapshot
from batchmine.plans.lookups import lookup

MIN_SIMILARITY = 0.8
PROSE_PARAGRAPHS = 5000

_PROSE_BYTES = 4000
_OVERSAMPLE_MARGIN = 100
# Holds after the break of a line of 40 to 100 characters that stops in mid-sentence, unless a blank line follows.
_WRAPPED_LINE_PATTERN = (
    r"(?<=[^\n]{39}[^.!?\s]\r?\n)(?<![^\n]{100}[^\r\n]\r?\n)[^\S\n]*\S"
)
_PARAGRAPH_END_PATTERN = rf"\n(?!{_WRAPPED_LINE_PATTERN})"


def sample_prose(docs: DataFrame, limit: int = PROSE_PARAGRAPHS) -> DataFrame:
    """At most ``limit`` paragraphs of ordinary length, chosen by hash, to show a classifier what the corpus is like."""
    ordinary = _split_paragraphs(docs).where(
        octet_length("paragraph").between(1, _PROSE_BYTES)
    )
    draw = xxhash64(*ROW_KEY, "paragraph_no") / 2.0**64 + 0.5
    # Without a threshold, every partition would send ``limit`` paragraphs to the one task that picks the lowest draws.
    threshold = (2 * limit + _OVERSAMPLE_MARGIN) / max(ordinary.count(), 1)
    return (
        ordinary.where(draw <= threshold).orderBy(draw).limit(limit).select("paragraph")
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Per row: ``doc_id``, its ``license``, all its ``families`` in order, and its ``notices``.

    Paragraphs end at ``\\n`` and are numbered from 0. File headers wrap their notices, so a line of 40
    to 100 characters that stops in mid-sentence goes on in the next one, unless that is blank.

    A paragraph is a notice if the model finds that more likely than not. It gets the likeliest family
    if the ``probability`` reaches the model's floor and its ``similarity`` to a template of the family
    reaches ``min_similarity``; otherwise it is ``unknown``.

    ``license`` is the family of the most probable confirmed notice, the earlier one in a tie; or
    ``unknown`` if no notice is confirmed; or ``none`` without a notice, as for a null or empty
    text. Repeated rows get the same result.
    """
    described = extract_paragraph_features(_split_paragraphs(docs), model.grams)
    scored = snapshot(
        described.withColumn("probabilities", model.probabilities(col("features")))
    ).rows
    of_notices = F.slice("probabilities", 2, len(model.classes) - 1)
    highest = array_max(of_notices)
    likeliest = scored.where(
        col("probabilities")[model.classes.index(NONE)] < 0.5
    ).withColumns(
        {
            "probability": highest,
            "label": array_position(of_notices, highest).cast("int"),
        }
    )
    compared = likeliest.withColumn(
        "similarity", model.similarity(col("features"), col("label"))
    )
    is_confirmed = (col("probability") >= model.min_probability) & (
        col("similarity") >= min_similarity
    )
    family = when(is_confirmed, lit(model.classes)[col("label")]).otherwise(UNKNOWN)
    notices = compared.withColumn("family", family)

    strength = struct(col("family") != UNKNOWN, "probability", -col("paragraph_no"))
    found = notices.groupBy(*ROW_KEY).agg(
        max_by("family", strength).alias("license"),
        sort_array(collect_set("family")).alias("families"),
        sort_array(
            collect_list(struct("paragraph_no", "family", "probability", "similarity"))
        ).alias("notices"),
    )
    return lookup(
        docs.select("doc_id", *alias_columns(row_key())),
        snapshot(found),
        ROW_KEY,
        "left",
    ).select(
        "doc_id",
        coalesce("license", lit(NONE)).alias("license"),
        coalesce("families", array()).alias("families"),
        coalesce("notices", array()).alias("notices"),
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    keyed = docs.select(*alias_columns(row_key()), "text")
    return keyed.select(
        *ROW_KEY,
        posexplode(split("text", _PARAGRAPH_END_PATTERN)).alias(
            "paragraph_no", "paragraph"
        ),
    )
