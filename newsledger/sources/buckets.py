"""Hash bucketing by key, so a change rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsledger.sources.versioned import Commit, Part

BUCKET = "bucket"
BUCKETS_CONF_KEY = "spark.newsledger.buckets"
DEFAULT_NUM_BUCKETS = 4
BUCKET_ROWS_CONF_KEY = "spark.newsledger.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000


@dataclass(frozen=True)
class Buckets:
    count: int

    @classmethod
    def of(cls, spark: SparkSession, commit: Commit | None = None) -> "Buckets":
        """Return the table's bucketing at ``commit``, falling back to the session's configured bucket count."""
        stored_count = commit and commit.info.get("buckets")
        return cls(
            stored_count
            or int(spark.conf.get(BUCKETS_CONF_KEY, str(DEFAULT_NUM_BUCKETS)))
        )

    def grown_for(self, spark: SparkSession, row_count: int) -> "Buckets":
        """Double the bucket count until ``row_count`` rows fit, so a table is rebucketed once per doubling in size."""
        num_buckets = self.count
        rows_per_bucket = int(
            spark.conf.get(BUCKET_ROWS_CONF_KEY, str(DEFAULT_BUCKET_ROWS))
        )
        if rows_per_bucket < 1:
            raise ValueError(f"{BUCKET_ROWS_CONF_KEY} must be positive")
        while num_buckets * rows_per_bucket < row_count:
            num_buckets *= 2
        return Buckets(num_buckets)

    def of_key(self, key: str) -> Column:
        """Return the bucket ID expression for ``key``.

        Shuffles use the same hash, so each post-shuffle task writes to a single bucket if the bucket count
        divides the shuffle partition count.
        """
        return F.pmod(F.hash(key), F.lit(self.count))

    def split(self, part: Part, affected_buckets: Collection[int]) -> tuple[Part, Part]:
        """Split ``part`` into the folders that may contain rows of ``affected_buckets`` and the remaining folders."""
        unaffected_partitions = {
            f"{BUCKET}={bucket_id}"
            for bucket_id in set(range(self.count)).difference(affected_buckets)
        }
        unaffected_folders = {
            folder
            for folder in part.folders
            if folder.rpartition("/")[2] in unaffected_partitions
        }
        return replace(
            part, folders=sorted(set(part.folders) - unaffected_folders)
        ), replace(part, folders=sorted(unaffected_folders))
