"""Test harness for streaming jobs whose input arrives one file at a time."""

import os
import time
from pathlib import Path

from postsieve.operators.linear import ALGOS
from postsieve.operators.training import ClassifierLearner
from postsieve.sources.feeds import Source, parquet_feed
from postsieve.sources.versioned import VersionedTable
from postsieve.streaming import training
from tests import samples
from tests.compare import collect_rows


class StreamJobHarness:
    """Manages the source, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.source = root / "source"
        self.source.mkdir(parents=True)
        self.output, self.checkpoint = self.folders = (
            str(root / "out"),
            str(root / "checkpoint"),
        )

    def add(self, *lines: tuple) -> None:
        """Atomically add a source file with a later modification time than the existing files."""
        file_index = len(list(self.source.iterdir()))
        staging_path = self.source / "_arriving"
        samples.write_rows(staging_path, "train_lines", list(lines))
        os.utime(staging_path, (time.time() + file_index,) * 2)
        staging_path.rename(self.source / f"{file_index}.parquet")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}")

    def feed(self, **options) -> Source:
        return parquet_feed(self.spark, str(self.source), **options)

    def train(
        self, features, pace=training.DEFAULT_TRIGGER_POLICY, algos=ALGOS, **options
    ) -> list[dict]:
        learner = ClassifierLearner(algos)
        versions_df = training.train_on_feed(
            self.feed(**options), *self.folders, learner, features, pace
        )
        return collect_rows(versions_df.drop("micro_batch").orderBy("version", "algo"))
