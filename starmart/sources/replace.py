"""Replace a table without ever leaving a half-written one in its place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from starmart.sources.zones import hadoop_path


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a spare folder beside ``path``, then swap the two.

    ``write`` gets the folder's path and must overwrite it.  While it runs, and if
    it is stopped, readers see the earlier table.  After the swap that table stays
    in the spare folder ``_<name>.previous`` until the next write.  The swap is
    two renames; if a run ends between them, the next one puts the table back first.
    On object stores a rename copies the files, so it takes longer there.
    """
    fs, target = hadoop_path(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    spare, aside = (new_path(target.getParent(), f"_{target.getName()}.{what}") for what in ("previous", "swap"))

    def move(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")

    if fs.exists(aside):        # an earlier run ended during its swap
        move(aside, spare if fs.exists(target) else target)
    write(spare.toString())
    if fs.exists(target):
        move(target, aside)
    move(spare, target)
    if fs.exists(aside):
        move(aside, spare)
