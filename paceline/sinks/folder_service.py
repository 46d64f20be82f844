"""A fake external service for dry runs that writes the payloads it receives to files in a shared directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from paceline.filesystem import HadoopPath
from paceline.session import register_pickle_by_value
from paceline.sources.tables import create_empty_df

register_pickle_by_value(__name__)

OUTAGE_MESSAGE = "The service is unavailable."


@dataclass(frozen=True)
class FolderService:
    """Write one partition's payloads per call. With ``fails_after``, a call writes that many and fails on the next."""

    folder: str
    fails_after: int | None = None

    def __call__(self, payloads: Iterator[str]) -> None:
        filesystem, path = fs.FileSystem.from_uri(self.folder)
        filename = f"{uuid.uuid4().hex}.json"
        should_fail = False
        filesystem.create_dir(path)
        # Readers ignore file names that start with an underscore, so they never see a partially written file.
        with filesystem.open_output_stream(
            f"{path}/_{filename}", buffer_size=1 << 16
        ) as stream:
            for index, payload in enumerate(payloads):
                if should_fail := index == self.fails_after:
                    break
                stream.write(json.dumps({"text": payload}).encode() + b"\n")
        filesystem.move(f"{path}/_{filename}", f"{path}/{filename}")
        if should_fail:
            raise ConnectionError(OUTAGE_MESSAGE)


def read_received(spark: SparkSession, service: FolderService) -> DataFrame:
    """Return every payload the service has received, including duplicates, in a ``text`` column."""
    if not HadoopPath(spark, service.folder).exists():
        return create_empty_df(spark, "text string")
    return spark.read.schema("text string").json(service.folder)
