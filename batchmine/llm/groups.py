"""Groups of duplicate documents, used to flag or remove duplicates in a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from batchmine.llm.corpus import ROW_KEY, left_join_lookup, row_key
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import lookup


@dataclass(frozen=True)
class DuplicateGroups:
    """Duplicate documents with their row key, ``group``, ``group_size`` and the surviving id, ``keep_id``."""

    members: MeasuredFrame

    @classmethod
    def of(cls, members: DataFrame) -> DuplicateGroups:
        """Snapshot ``members``, which has one row per distinct document with its ``doc_id`` and ``rows`` count."""
        has_keep_id = col("doc_id").eqNullSafe(col("keep_id")).alias("leads")
        return cls(
            snapshot(
                members.select(
                    *ROW_KEY, "group", "group_size", "keep_id", "rows", has_keep_id
                )
            )
        )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Identical rows get the same values."""
        joined = left_join_lookup(docs, self.members, row_key())
        keep_id = coalesce(joined["keep_id"], "doc_id")
        group_size = coalesce(joined["group_size"], lit(1))
        return joined.with_columns(
            keep_id=keep_id,
            group_size=group_size,
            kept=keep_id.eqNullSafe(col("doc_id")),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the rows the groups were built from, keeping one row per group and all ungrouped rows.

        The texts are joined once, against the rows to drop. Only when several rows in a group have
        its ``keep_id`` are those rows fetched separately to break the tie.
        """
        keep_id_counts = (
            self.members.rows.where("leads")
            .groupBy("group")
            .agg(F.sum("rows").alias("leaders"))
        )
        tied_groups = snapshot(keep_id_counts.where("leaders > 1"))
        dropped_or_tied = lookup(
            self.members.rows, tied_groups, ["group"], "left"
        ).where("NOT leads OR leaders > 1")
        excluded = snapshot(
            dropped_or_tied.select(*ROW_KEY, "group", "leads"), leads=count_if("leads")
        )
        joined = left_join_lookup(docs, excluded.select(*ROW_KEY, "leads"), row_key())
        retained_docs = joined.where(joined["leads"].isNull()).with_columns()
        if not tied_groups.count:
            return retained_docs
        joined_ties = left_join_lookup(docs, excluded.where("leads"), row_key())
        return retained_docs.union(
            joined_ties.where(joined_ties["leads"]).one_per("group").with_columns()
        )
