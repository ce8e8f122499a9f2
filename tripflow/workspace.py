"""Scratch space for jobs whose tables are only needed while the application runs."""

from __future__ import annotations

import tempfile
from functools import cached_property

from pyspark.sql import SparkSession

from tripflow.session import is_single_machine
from tripflow.storage import Location
from tripflow.tables.catalog import create_dataset


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            Location.of(spark, tempfile.gettempdir())
            .make_scratch_folder("tripflow")
            .uri
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location.of(spark, checkpoint_dir)


class Workspace:
    """A new scratch directory under the checkpoint directory, holding a lazily created dataset."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = get_checkpoint_dir(spark).make_scratch_folder("scratch")

    @cached_property
    def dataset(self) -> str:
        create_dataset(self._spark, self.folder.name, self.folder / "tables")
        return self.folder.name

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.dataset}.{name}"
