"""A large keyed table where each increment reads, writes and compacts only affected buckets."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.bitmaps import get_bitmap_count, bloom_semi_join, bloom_anti_join
from ledgerloom.frames import get_latest_records
from ledgerloom.sources.filesystem import total_size_exceeds, glob_paths
from ledgerloom.sources.increments import IncrementalTable

# ID ranges are assigned to buckets round-robin. Changing either value breaks existing tables.
IDS_PER_RANGE = 1 << 15
NUM_BUCKETS = 4096

# Above these limits, keys are not broadcast; Bloom filters keep unrelated rows out of the shuffle.
MAX_BROADCAST_IDS = 1_000_000
MAX_UNFILTERED_CHANGE_BYTES = 32 << 20

_PARTITION_PATH_PATTERN = re.compile(
    r"increment=(\d+)/bucket=(\d+)/whole=(true|false)$"
)


class _BucketPartition(NamedTuple):
    """The partition written for one bucket in one increment: a full snapshot or a delta."""

    increment: int
    is_whole: bool
    folder: str


class BucketedTable(IncrementalTable):
    """An `IncrementalTable` bucketed on its first key column, which must be an integer.

    New IDs map to only a few buckets, and updating an old ID touches one more. An increment
    normally writes only changed rows. Every ``merge_every``-th change compacts the bucket into a
    full snapshot, which bounds the number of deltas and allows older partitions to be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_every: int = 8,
    ):
        super().__init__(
            spark, path, schema, keys, merge_every, ("bucket", "whole"), sort_by=keys
        )

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest record per key. Buckets with no deltas are scanned without a merge."""
        return self._merged(self._parts(before).values())

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return current rows for the IDs in ``keys_df``. No other buckets are listed or read."""
        key = self.keys[0]
        ids = keys_df.select(F.col(key).cast(self.schema[key].dataType))
        counts = self._rows_per_bucket(ids)
        partitions = [
            p for bucket in self._parts(before, set(counts)).values() for p in bucket
        ]
        if (id_count := sum(counts.values())) <= MAX_BROADCAST_IDS:
            matched_df = self._scan(partitions).join(
                F.broadcast(ids.distinct()), key, "left_semi"
            )
        else:
            candidates = bloom_semi_join(
                self._scan(partitions), ids, [key], get_bitmap_count(id_count)
            )
            matched_df = candidates.join(ids.distinct(), key, "left_semi")
        return self._newest(matched_df, list({p.increment for p in partitions}))

    def _rows_to_store(self, df: DataFrame, increment: int) -> DataFrame:
        df = df.select(*self.schema.names)
        partitions = self._parts(increment)
        to_compact = {
            bucket
            for bucket in partitions
            if len(partitions[bucket]) >= self.merge_every
        }
        if to_compact and (to_compact := to_compact & self._rows_per_bucket(df).keys()):
            existing_df = self._merged(partitions[bucket] for bucket in to_compact)
            df = self._match(existing_df, df, "left_anti").union(df)
        is_snapshot = ~self._bucket().isin(sorted(partitions.keys() - to_compact))
        return df.withColumns({"bucket": self._bucket(), "whole": is_snapshot})

    def _bucket(self) -> Column:
        return F.pmod(
            F.call_function("div", F.col(self.keys[0]), F.lit(IDS_PER_RANGE)),
            NUM_BUCKETS,
        )

    def _rows_per_bucket(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket()).count().collect())

    def _parts(
        self, before: int | None, bucket_ids: set[int] | None = None
    ) -> dict[int, list[_BucketPartition]]:
        """Return each bucket's latest snapshot partition, followed by its subsequent deltas."""
        committed = set(self.increments(before))
        buckets = defaultdict(list)
        bucket_glob = (
            "*"
            if bucket_ids is None
            else "{%s}" % ",".join(map(str, sorted(bucket_ids)))
        )
        for folder in glob_paths(
            self.spark, f"{self._folder('*')}/bucket={bucket_glob}/whole=*"
        ):
            increment, bucket, snapshot_flag = _PARTITION_PATH_PATTERN.search(
                folder
            ).groups()
            if int(increment) in committed:
                buckets[int(bucket)].append(
                    _BucketPartition(int(increment), snapshot_flag == "true", folder)
                )
        for partitions in buckets.values():
            snapshot_increment = max(p.increment for p in partitions if p.is_whole)
            partitions[:] = sorted(
                p for p in partitions if p.increment >= snapshot_increment
            )
        return dict(buckets)

    def _merged(self, buckets: Iterable[list[_BucketPartition]]) -> DataFrame:
        compacted, base_snapshots, deltas = [], [], []
        for snapshot, *bucket_deltas in buckets:
            (base_snapshots if bucket_deltas else compacted).append(snapshot)
            deltas += bucket_deltas
        unchanged_df = self._untouched(base_snapshots, deltas)
        changed_df = get_latest_records(self._scan(deltas), self.keys, "increment")
        return (
            self._scan(compacted)
            .union(unchanged_df)
            .unionByName(changed_df)
            .drop("increment")
        )

    def _untouched(
        self, snapshots: list[_BucketPartition], deltas: list[_BucketPartition]
    ) -> DataFrame:
        """Return snapshot rows not superseded by a delta. Only candidate matches are shuffled."""
        snapshot_df = self._scan(snapshots)
        delta_df = self._scan(deltas)
        delta_folders = (p.folder for p in deltas)
        if not total_size_exceeds(
            self.spark, delta_folders, MAX_UNFILTERED_CHANGE_BYTES
        ):
            return self._match(snapshot_df, delta_df, "left_anti")
        bloom_args = delta_df, self.keys, get_bitmap_count(delta_df.count())
        false_positives = self._match(
            bloom_semi_join(snapshot_df, *bloom_args),
            delta_df.hint("merge"),
            "left_anti",
        )
        return bloom_anti_join(snapshot_df, *bloom_args).union(false_positives)

    def _scan(self, partitions: Iterable[_BucketPartition]) -> DataFrame:
        return self._read_folders([p.folder for p in partitions])
