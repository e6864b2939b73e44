"""Intermediate tables."""

from __future__ import annotations

import glob
import tempfile
import time

from pyspark.sql import functions as F

from basketlens.llm.staging import DROP_SHUFFLES, Stages


def shuffle_files(spark):
    return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*"))


def test_shuffle_files_go_with_the_write(spark):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    rows.write.format("noop").mode("overwrite").save()
    kept = shuffle_files(spark)
    assert kept - before
    stored = Stages(rows, "staging").put(rows)
    until = time.time() + 20  # Spark deletes them in the background
    while shuffle_files(spark) - kept and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - kept
    assert stored.count() == 7 and spark.conf.get(DROP_SHUFFLES) == setting


def test_cleared_tables_free_their_disk_space(spark):
    stages = Stages(spark.range(1), "staging")
    first, last = (stages.put(spark.range(100_000).select(F.rand(i).alias("x"))) for i in (1, 2))
    files = [F.input_file_name(), F.col("_metadata.file_size")]
    sizes = [sum(r[1] for r in table.select(*files).distinct().collect()) for table in (first, last)]
    assert min(sizes) > 500_000
    stages.clear(keep=1)
    left = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stages.folder)
    assert left.agg(F.sum("length")).first()[0] < sizes[1] + 10_000
    assert last.count() == 100_000
    stages.clear()
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stages.folder).agg(F.sum("length")).first()[0] < 10_000
