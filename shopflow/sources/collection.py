"""A keyed collection stored by a hash of its ids, so that a few writes rewrite a few folders.

Documents lie in folders by part (the hash) and version. A batch of writes reads
the parts of the ids it names, writes them anew under a version of its own,
and then adds those parts to the list of versions. Readers take the last
listed version of each part: they see a batch wholly or not at all, and a
batch that stopped half-way can simply be applied again. Nothing is
overwritten, so readers of an earlier version are not disturbed; versions that
are no longer listed last can be archived. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import keyed

PART_ROWS = 100_000
DOCUMENTS = ", ".join(f"{name} {kind}" for name, kind in [(keyed.KEY, "string"), *keyed.FIELDS])
VERSIONS = "part int, version string, parts int"


class StoredCollection:
    """The collection under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def create(cls, docs: DataFrame, path: str, parts: int | None = None) -> StoredCollection:
        """Stores ``docs`` in ``parts`` parts, which stay as many; by default one for each ``PART_ROWS`` documents."""
        stored = cls(docs.sparkSession, path)
        parts = parts or docs.count() // PART_ROWS + 1
        stored._write(docs, list(range(parts)), parts, 0)
        return stored

    def _versions(self) -> dict[int, tuple[str, int]]:
        """Part -> last version and number of parts; there are no more rows than parts."""
        rows = self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        return {r.part: (r.version, r.parts) for r in rows.groupBy("part").agg(F.max("version").alias("version"), F.max("parts").alias("parts")).collect()}

    def _documents(self, versions: dict[int, tuple[str, int]]) -> DataFrame:
        """Documents of the given parts; only their folders are read."""
        wanted = F.array(*[F.lit(f"{part}/{version}") for part, (version, _) in versions.items()])
        try:
            rows = self.spark.read.schema(f"{DOCUMENTS}, part int, version string").parquet(f"{self.path}/documents")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], DOCUMENTS)
        return rows.where(F.array_contains(wanted, F.concat_ws("/", "part", "version"))).select(*keyed.COLUMNS)

    def read(self) -> DataFrame:
        """All documents as of the last batch of writes."""
        return self._documents(self._versions())

    def get(self, doc_id: str) -> DataFrame:
        """The document with this id, from its own part alone."""
        versions = self._versions()
        part = self.spark.range(1).select(_part(F.lit(doc_id), _count(versions))).first()[0]
        return keyed.get_by_id(self._documents({part: versions[part]}), doc_id)

    def apply(self, writes: DataFrame) -> list[int]:
        """Applies write requests as ``keyed.apply_writes`` does, and returns the parts that were rewritten."""
        versions, token = self._versions(), uuid.uuid4().hex
        part = _part(keyed.target_id(token), _count(versions)).alias("part")
        touched = sorted(r.part for r in writes.where("write_seq IS NOT NULL").select(part).distinct().collect())
        if touched:
            before = self._documents({part: versions[part] for part in touched})
            number = max(int(version.split("-")[0]) for version, _ in versions.values()) + 1
            self._write(keyed.apply_writes(before, writes, token), touched, _count(versions), number)
        return touched

    def _write(self, docs: DataFrame, touched: list[int], parts: int, number: int) -> None:
        version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        placed = docs.select(*keyed.COLUMNS, _part(F.col(keyed.KEY), parts).alias("part"), F.lit(version).alias("version"))
        placed.hint("rebalance", "part").write.mode("append").partitionBy("part", "version").parquet(f"{self.path}/documents")
        # The batch counts from here on. One file holds the list, so it is there as a whole or not.
        listed = self.spark.createDataFrame([(part, version, parts) for part in touched], VERSIONS)
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _count(versions: dict[int, tuple[str, int]]) -> int:
    return next(iter(versions.values()))[1]
