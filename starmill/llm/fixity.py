"""Audit replicas of a web archive against each other with Merkle trees.

The leaves of a replica's tree are its records. Higher levels cover progressively wider offset
ranges up to the whole file, then hash buckets of files, then the root. Nodes are keyed by file and
offset rather than record number, so corruption in one range doesn't change other ranges' digests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.frames import materialize, materialize_with_metrics
from starmill.llm.warc import read_records
from starmill.operators.combine import union_all

RANGE_BYTES = 64 * 1024
FAN_OUT = 32
_NUM_BUCKETS = 4096


def _node_position(file: Column, index: Column) -> Column:
    return F.struct(file.alias("file"), index.cast("long").alias("index"))


def _find_mismatched_positions(nodes: DataFrame, num_replicas: int) -> DataFrame:
    """Return the positions where a replica is missing the node or the digests differ."""
    matches = (F.count("*") == num_replicas) & (F.min("digest") == F.max("digest"))
    return (
        nodes.groupBy("place")
        .agg(matches.alias("agreed"))
        .filter("NOT agreed")
        .select("place")
    )


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees, one per replica, with ``levels`` ordered from leaves to roots."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> DataFrame:
        """Return the ``replica`` name and root ``digest`` of each non-empty replica."""
        return self.levels[-1].select("replica", "digest")

    def suspects(self) -> DataFrame:
        """Return the records in mismatched ranges, traversing only the branches that differ."""
        nodes = self.levels[-1]
        for children in reversed(self.levels[:-1]):
            mismatches, metrics = materialize_with_metrics(
                _find_mismatched_positions(nodes, len(self.replicas))
            )
            if not metrics["rows"]:
                return self.levels[0].limit(0)
            nodes = children.join(mismatches.toDF("parent"), "parent", "left_semi")
        return materialize(nodes)


def build_forest(
    records: Mapping[str, DataFrame],
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> MerkleForest:
    """Build a Merkle tree for each replica from its ``read_records`` output."""
    if range_bytes < 1 or fan_out < 2:
        raise ValueError("range_bytes must be at least 1 and fan_out at least 2")
    all_records = union_all(
        df.withColumn("replica", F.lit(name)) for name, df in records.items()
    )
    leaves = all_records.withColumns(
        {
            "place": _node_position(F.col("file"), F.col("offset")),
            "parent": _node_position(
                F.col("file"), F.expr(f"offset div {range_bytes}")
            ),
            "digest": F.sha2(
                F.concat_ws(" ", F.lit("leaf"), "sha256", "offset", "file"), 256
            ),
        }
    )
    leaves, metrics = materialize_with_metrics(leaves, last=F.max("parent.index"))

    parents, max_index = [], metrics["last"] or 0
    while max_index:
        parents.append(
            _node_position(F.col("place.file"), F.expr(f"place.index div {fan_out}"))
        )
        max_index //= fan_out
    root = _node_position(F.lit(""), F.lit(0))
    parents += [
        _node_position(
            F.lit(""), F.pmod(F.xxhash64("place.file"), F.lit(_NUM_BUCKETS))
        ),
        root,
        root,
    ]

    # Single-child nodes reuse the child's digest, so roots don't depend on other replicas' sizes.
    children = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    combined_digest = F.sha2(F.concat_ws(" ", F.lit("node"), children), 256)
    digest = (
        F.when(F.size(children) == 1, children[0])
        .otherwise(combined_digest)
        .alias("digest")
    )
    levels = [leaves]
    for parent in parents:
        nodes = (
            levels[-1].groupBy("replica", F.col("parent").alias("place")).agg(digest)
        )
        levels.append(materialize(nodes.withColumn("parent", parent)))
    return MerkleForest(list(records), levels)


def find_divergent_records(forest: MerkleForest) -> DataFrame:
    """Return one row per record where a replica differs from the others; see :func:`audit`."""
    record = F.struct("sha256", "length", "record_id", "target_uri")
    by_replica = F.map_from_entries(F.collect_list(F.struct("replica", record)))
    copies = F.array(
        *(F.try_element_at(by_replica, F.lit(name)) for name in forest.replicas)
    )

    def rank_copy(copy: Column, index: Column) -> Column:
        votes = F.filter("copies", lambda other: other.sha256.eqNullSafe(copy.sha256))
        return F.struct(
            F.size(votes), copy.record_id.isNotNull(), -index, copy.alias("copy")
        )

    mismatches = materialize(
        forest.suspects()
        .groupBy("file", "offset")
        .agg(copies.alias("copies"))
        .withColumn("expected", F.array_max(F.transform("copies", rank_copy))["copy"])
        .select(
            "file", "offset", "expected", F.posexplode("copies").alias("index", "found")
        )
        .filter("NOT found.sha256 <=> expected.sha256")
    )

    # Inserted or deleted bytes shift later records. Match them by digest to report each only once.
    def select_digests(side: str, flag_col: str) -> DataFrame:
        digests = (
            mismatches.select("index", "file", f"{side}.sha256").dropna().distinct()
        )
        return digests.withColumn(flag_col, F.lit(True))

    join_keys = ["index", "file", "sha256"]
    flagged_mismatches = (
        mismatches.withColumn("sha256", F.col("expected.sha256"))
        .join(select_digests("found", "survives"), join_keys, "left")
        .withColumn("sha256", F.col("found.sha256"))
        .join(select_digests("expected", "belongs"), join_keys, "left")
    )
    is_unmatched = F.col("found").isNotNull() & F.col("belongs").isNull()
    finding = (
        F.when(F.col("expected").isNull(), F.when(is_unmatched, "extra"))
        .when(F.col("survives"), "moved")
        .when(is_unmatched, "changed")
        .otherwise("missing")
    )
    metadata = F.coalesce("expected", "found")
    return flagged_mismatches.select(
        F.lit(list(forest.replicas))[F.col("index")].alias("replica"),
        "file",
        "offset",
        *(metadata[name].alias(name) for name in ("length", "record_id", "target_uri")),
        finding.alias("finding"),
        F.col("expected.sha256").alias("expected_sha256"),
        F.col("found.sha256").alias("found_sha256"),
    ).filter("finding IS NOT NULL")


def audit(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare two or more named directories of WARC files and report the records that differ.

    The expected record at each offset is the most common copy. Ties prefer a readable record, then
    the replica listed first. Each row contains the ``replica``, ``file``, ``offset``, ``length``,
    ``record_id`` and ``target_uri``, the expected and found digests, and a ``finding``:

    - ``changed``: the record's offset holds different bytes;
    - ``missing``: the record is absent, e.g. because its file was truncated or deleted;
    - ``moved``: the record is intact but at a different offset in the file;
    - ``extra``: the bytes at this offset match no record in the other replicas.

    Identical or empty replicas produce no rows. Records are keyed by position, so duplicates
    are audited separately. Zero-byte files are treated as absent.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    records = {name: read_records(spark, path) for name, path in replicas.items()}
    return find_divergent_records(build_forest(records, range_bytes, fan_out))
