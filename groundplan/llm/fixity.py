"""Audit replicas of WARC files with Merkle trees (Merkle, 1987).

A tree's leaves are the hashes of a file's records. Each internal node hashes, in order, the children that start in its
offset range, so local corruption does not affect other branches. Replicas are compared at their roots, and only
mismatched branches are traversed down to the records.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from groundplan import storage
from groundplan.functions.arrow import map_files
from groundplan.llm.corpus import shard_count
from groundplan.llm.warc import ArchiveReader
from groundplan.session import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
)

_FILES_PER_TASK = 8
_LEAF_SCHEMA = "archive string, replica string, offset long, length long, digest binary, state string, url string"


def _hash_records(copies: Iterator[dict]) -> Iterator[dict]:
    for copy in copies:
        if copy["path"] and storage.exists(copy["path"]):
            with storage.open_file(copy["path"]) as file:
                yield from (
                    copy | extent._asdict() for extent in ArchiveReader(file).extents()
                )


def _build_parent_level(nodes_df: DataFrame, span: int) -> DataFrame:
    children = "transform(sort_array(collect_list(struct(offset, digest))), c -> concat(c.offset, ':', hex(c.digest)))"
    digest = expr(f"unhex(sha2(concat_ws(',', '{span}', {children}), 256))")
    grouped = nodes_df.groupBy(
        "archive", "replica", expr(f"offset - offset % {span}").alias("start")
    )
    return grouped.agg(digest).toDF("archive", "replica", "offset", "digest")


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per archive replica. ``levels`` go from leaves to roots, with offset range sizes in ``spans``."""

    copies: DataFrame
    levels: list[DataFrame]
    spans: list[int]

    @classmethod
    def build(
        cls, copies: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 16
    ) -> MerkleForest:
        """Build the trees from (``archive``, ``replica``, ``path``) rows, streaming each file in a single task.

        Rows with a null archive or replica are ignored. If a replica has several paths, the lexicographically greatest
        is used. A missing file or null path is treated as an empty replica.
        """
        if range_bytes < 1 or fan_out < 2:
            raise ValueError("range_bytes must be positive, and fan_out at least 2")
        valid_df = copies.filter("archive IS NOT NULL AND replica IS NOT NULL")
        copies, n_copies = materialize_counting(
            valid_df.groupBy("archive", "replica").agg(F.max("path").alias("path"))
        )
        partitioned_df = copies.repartition(
            shard_count(copies.sparkSession, n_copies, _FILES_PER_TASK)
        )
        leaves_df, metrics = materialize_with_metrics(
            map_files(partitioned_df, _hash_records, _LEAF_SCHEMA), last="max(offset)"
        )
        levels = [leaves_df, materialize(_build_parent_level(leaves_df, range_bytes))]
        spans = [1, range_bytes]
        while spans[-1] <= (metrics["last"] or 0):
            spans.append(spans[-1] * fan_out)
            levels.append(materialize(_build_parent_level(levels[-1], spans[-1])))
        return cls(copies.drop("path"), levels, spans)

    def roots(self) -> DataFrame:
        """Return each ``archive`` and ``replica`` with its hex ``root`` hash, which is null for an empty replica."""
        roots_df = self.copies.join(self.levels[-1], ["archive", "replica"], "left")
        return roots_df.selectExpr("archive", "replica", "lower(hex(digest)) AS root")

    def disputed_offsets(self) -> DataFrame:
        """Return each ``archive`` and ``offset`` whose leaf differs or is missing in at least one replica."""
        replica_counts_df = self.copies.groupBy("archive").agg(
            count("*").alias("expected")
        )

        def find_mismatches(nodes_df: DataFrame) -> DataFrame:
            digests_differ = (F.min("digest") != F.max("digest")).alias("differ")
            compared_df = nodes_df.groupBy("archive", "offset").agg(
                count("*").alias("present"), digests_differ
            )
            return (
                compared_df.join(replica_counts_df, "archive")
                .filter("differ OR present < expected")
                .select("archive", "offset")
            )

        def descend(parents_df: DataFrame, level: int) -> DataFrame:
            children_df = self.levels[level].withColumn(
                "parent", expr(f"offset - offset % {self.spans[level + 1]}")
            )
            return find_mismatches(
                children_df.join(
                    parents_df.toDF("archive", "parent"),
                    ["archive", "parent"],
                    "left_semi",
                )
            )

        return reduce(
            descend,
            reversed(range(len(self.levels) - 1)),
            find_mismatches(self.levels[-1]),
        )


def audit_fixity(
    copies: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 16
) -> DataFrame:
    """Locate corruption in archive replicas. See :meth:`MerkleForest.build` for the input format.

    The result has ``archive``, ``replica``, ``root``, ``finding``, and the ``offset``, ``length`` and ``url`` of each
    error. A replica without errors has one ``intact`` row, and empty input returns no rows. The errors are:

    - ``unreadable``: bytes that do not parse as a record, and ``bad_digest``: a record that fails its SHA-256 block
      digest check. Both are reported even if all replicas share them.
    - ``missing``: another replica has a valid record at this offset that is absent from this replica.
    - ``moved``: this replica has that record at another offset, where an equal or smaller number of replicas have it.
    - ``differs``: a valid record for which more replicas have another version. Tied versions are each ``disputed``.
    """
    forest = MerkleForest.build(copies, range_bytes, fan_out)
    leaves_df = forest.levels[0]
    offset_keys = ["archive", "offset"]
    mismatches_df = materialize(forest.disputed_offsets())
    versions_df = leaves_df.join(mismatches_df, offset_keys, "left_semi")
    versions_df = mismatches_df.join(forest.copies, "archive").join(
        versions_df, [*offset_keys, "replica"], "left"
    )

    votes = count_if(col("state") == "sound").over(
        Window.partitionBy(*offset_keys, "digest")
    )
    versions_df = versions_df.withColumn("votes", votes)
    offset_window = Window.partitionBy(*offset_keys)
    versions_df = versions_df.withColumn(
        "best", F.max(struct("votes", "length", "url", "digest")).over(offset_window)
    )
    is_tied = count_if(col("votes") == col("best.votes")).over(offset_window) > col(
        "best.votes"
    )
    valid_by_digest = versions_df.filter("state = 'sound'").groupBy(
        "archive", "replica", col("digest").alias("wanted")
    )
    versions_df = versions_df.withColumns(
        {"is_tied": is_tied, "wanted": col("best.digest")}
    )
    versions_df = versions_df.join(
        valid_by_digest.agg(F.max("votes").alias("elsewhere")),
        ["archive", "replica", "wanted"],
        "left",
    )
    finding_expr = """CASE
        WHEN state != 'sound' THEN state
        WHEN best.votes = 0 THEN NULL
        WHEN state IS NULL THEN CASE WHEN elsewhere IS NULL THEN 'missing' WHEN elsewhere <= best.votes THEN 'moved' END
        WHEN votes < best.votes THEN 'differs'
        WHEN is_tied THEN 'disputed' END AS finding"""
    classified_df = versions_df.selectExpr(
        "archive",
        "replica",
        finding_expr,
        "offset",
        "ifnull(length, best.length) AS length",
        "ifnull(url, best.url) AS url",
    )
    shared_errors_df = (
        leaves_df.filter("state != 'sound'")
        .join(mismatches_df, offset_keys, "left_anti")
        .withColumnRenamed("state", "finding")
    )
    errors_df = classified_df.filter("finding IS NOT NULL").union(
        shared_errors_df.select(*classified_df.columns)
    )
    return (
        forest.roots()
        .join(errors_df, ["archive", "replica"], "left")
        .fillna("intact", ["finding"])
    )
