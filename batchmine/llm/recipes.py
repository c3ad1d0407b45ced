"""Production settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, crc32, lit, xxhash64

from batchmine.llm.mixing import MixPlan, cyclic_weights, plan_mix
from batchmine.llm.packing import pack_documents
from batchmine.llm.toxicity import ToxicityModel, Training, train_toxicity
from batchmine.plans.lineage import snapshot
from batchmine.plans.lookups import lookup

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER_FILE = "byte_bpe_50k.json"


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def is_toxicity_holdout() -> Column:
    """Flag the one-fifth of documents whose labels are excluded from training."""
    return in_fold(0, 5)


def is_language_model_holdout() -> Column:
    """Flag the one-seventh of documents excluded from language model training."""
    return in_fold(2, 7)


def build_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Train on the documents labelled toxic outside the holdout fold, using all of ``docs`` as unlabelled text.

    Documents labelled clean are only used to estimate the class prior. Null labels are ignored,
    and a document with conflicting labels counts as toxic. The cap on positive examples is applied
    to their ids, so the join to the texts can be a broadcast join regardless of the number of labels.
    """
    train_labels = labels.where(
        ~is_toxicity_holdout() & col("doc_id").isNotNull() & col("toxic").isNotNull()
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic")
    )
    labelled = snapshot(doc_labels, is_toxic=count_if("is_toxic"))
    # Smooth with pseudocounts (0.5 toxic, 2 clean) to get a usable, low prior even when there are no labels.
    prior = (labelled.metrics["is_toxic"] + 0.5) / (labelled.count + 2.5)
    texts = docs.select("doc_id", "text")
    toxic_ids = labelled.where("is_toxic")
    if toxic_ids.count > training.max_confirmed:
        matched_ids = lookup(
            docs.select("doc_id"), toxic_ids, ["doc_id"], "left_semi"
        ).distinct()
        toxic_ids = snapshot(
            matched_ids.orderBy(xxhash64("doc_id")).limit(training.max_confirmed)
        )
    return train_toxicity(
        lookup(texts, toxic_ids, ["doc_id"], "left_semi"), texts, prior, training
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` and add ``ids_crc32`` to each chunk. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
