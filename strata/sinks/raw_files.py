"""A Spark data source that writes each row as one raw file: name and content.

Tasks write into a staging folder beside the files. Only when all tasks are
done are the files moved to their names, each in one step, so readers see
whole files and a failed job leaves every earlier file as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from strata.functions.workers import ship_by_value


@dataclass
class Staged(WriterCommitMessage):
    """The files that one task has written: staged path and final name."""

    files: list[tuple[str, str]]


class RawFileWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        files, root = self._open()
        own = f"{root}/{self.staging}/{uuid.uuid4().hex}"  # another attempt at the same rows writes elsewhere
        staged = []
        for batch in iterator:
            for name, content in zip(batch.column("name"), batch.column("content")):
                name = name.as_py()
                if not name or "/" in name or name in (".", ".."):
                    raise ValueError(f"not a file name: {name!r}")
                files.create_dir(own, recursive=True)
                with files.open_output_stream(f"{own}/{name}") as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                staged.append((f"{own}/{name}", name))
        return Staged(staged)

    def commit(self, messages: list[Staged | None]) -> None:
        files, root = self._open()
        for message in messages:
            for path, name in message.files if message else ():
                files.move(path, f"{root}/{name}")
        self._remove_staging(files, root)

    def abort(self, messages: list[Staged | None]) -> None:
        self._remove_staging(*self._open())

    def _remove_staging(self, files: fs.FileSystem, root: str) -> None:
        """Remove the folder that this very write has made."""
        if files.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            files.delete_dir(f"{root}/{self.staging}")


class RawFiles(DataSource):
    """Format ``raw_files``: rows (name, content) become files in the folder ``path``."""

    @classmethod
    def name(cls) -> str:
        return "raw_files"

    def writer(self, schema, overwrite: bool) -> RawFileWriter:
        return RawFileWriter(self.options["path"])


def write_raw_files(files: DataFrame, folder: str) -> None:
    """Write every row's content under its name in ``folder`` (an absolute path or a URI).

    Names must be unique and hold no slash. Files of other names stay; a file of the same name is replaced.
    """
    files.sparkSession.dataSource.register(RawFiles)
    rows = files.select("name", F.col("content").cast("binary").alias("content"))
    rows.write.format("raw_files").mode("append").option("path", folder).save()


ship_by_value(__name__)
