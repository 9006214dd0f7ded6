"""Exact deduplication against a persistent index of text digests.

The index is a catalog table of SHA-256 digests, bucketed and sorted by
digest.  New documents are reduced to one per digest, compared with the index
by a sort-merge anti join that shuffles only the new side, and appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COLUMNS = "digest string, keep_id bigint, group_size bigint"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the unchanged text in UTF-8, lowercase hex; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


class DigestIndex:
    """Digests of every text taken so far, with the document that stands for each."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = 0):
        """Open the index in catalog table ``table``, and create it if it is missing.

        ``buckets`` (default: the session's shuffle partitions) is fixed at creation.
        """
        self._spark, self._table = spark, table
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(table):
            self._save(spark.createDataFrame([], _COLUMNS))

    def _save(self, rows: DataFrame) -> None:
        rows.write.format("parquet").bucketBy(self._buckets, "digest").sortBy("digest").mode("append").saveAsTable(self._table)

    def read(self) -> DataFrame:
        """``digest``, ``keep_id`` (the document that stays) and ``group_size`` (its copies when added, itself included)."""
        return self._spark.table(self._table)

    def _missing(self, rows: DataFrame) -> DataFrame:
        """Rows whose ``digest`` the index lacks.

        This is an anti join, written as an outer join with a filter: Spark
        would move a ``left_anti`` join below the aggregation that reduces
        copies, and then shuffle every copy of a common text to one task.
        """
        known = self.read().select("digest", F.lit(True).alias("_known")).hint("merge")
        return rows.join(known, "digest", "left").where("_known is null").drop("_known")

    def add(self, docs: DataFrame) -> None:
        """Append the digests of ``docs`` that the index lacks.

        Of equal new texts the largest ``doc_id`` stays (NULL only if none
        has an id).  Copies of a text are counted where they lie, before any
        shuffle, so a text that fills a third of the table costs no more than another.  Repeating
        the call with the same documents changes nothing.
        """
        groups = docs.groupBy(text_digest().alias("digest")).agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        self._save(self._missing(groups))

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` with the index entry of its text.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
        ``text_sha256``.  Rows without a ``doc_id`` are kept only if no copy
        has one.
        """
        # Joined on the binary digest: Spark then shuffles both sides and can split a very common text.
        entries = self.read().select(F.unhex("digest").alias("key"), "keep_id", "group_size")
        rows = docs.select("doc_id", F.unhex(text_digest()).alias("key"))
        return rows.join(entries, "key").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("key")).alias("text_sha256"),
        )

    def take_new(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` whose text is new, one per text, all columns unchanged; call before ``add``.

        Of equal texts the row with the largest ``doc_id`` stays, and one of
        several identical rows.
        """
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
        newest = F.max_by(row, F.coalesce("doc_id", F.lit(-(2**63))))
        return self._missing(docs.groupBy(text_digest().alias("digest")).agg(newest.alias("_row"))).select("_row.*")
