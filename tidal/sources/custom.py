"""A user-defined parallel source: a Parquet table read in row-group slices.

Each slice (a row group) is one partition, read on an executor with pyarrow.  As a
stream, the offset lists the files already handed out, so a restarted query reads
exactly the files that came since, whatever their names.
The slice list is taken from file metadata only (no rows pass the driver).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)


class Slice(InputPartition):
    def __init__(self, path: str, row_group: int):
        super().__init__((path, row_group))
        self.path, self.row_group = path, row_group


def _files(path: str) -> list[str]:
    """Parquet files at ``path`` (a file or a folder), on any pyarrow file system."""
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.Directory:
        found = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        names = sorted(f.path for f in found if f.type == fs.FileType.File
                       and f.base_name.endswith(".parquet") and not f.base_name.startswith(("_", ".")))
    else:
        names = [root]
    scheme = path.split("://", 1)[0] + "://" if "://" in path else ""
    return [scheme + n if scheme and not n.startswith(scheme) else n for n in names]


def _open(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs
    filesystem, name = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return pq.ParquetFile(filesystem.open_input_file(name))


def _slices(files: list[str]) -> list[Slice]:
    """The row groups of ``files``."""
    return [Slice(f, group) for f in files for group in range(_open(f).metadata.num_row_groups)]


def _read_slice(part: Slice, columns: list[str]):
    yield from _open(part.path).iter_batches(row_groups=[part.row_group], columns=columns)


class SlicesReader(DataSourceReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.columns = [f.name for f in schema.fields]

    def partitions(self):
        return _slices(_files(self.path))

    def read(self, partition):
        yield from _read_slice(partition, self.columns)


class SlicesStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.columns = [f.name for f in schema.fields]

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _files(self.path)}

    def partitions(self, start, end):
        return _slices(sorted(set(end["files"]) - set(start["files"])))

    def read(self, partition):
        yield from _read_slice(partition, self.columns)

    def commit(self, end):
        pass


class ParquetSlicesSource(DataSource):
    """``spark.read.format("parquet_slices").schema(s).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "parquet_slices"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return SlicesReader(self.options["path"], schema)

    def streamReader(self, schema):
        return SlicesStreamReader(self.options["path"], schema)


def register(spark: SparkSession) -> str:
    """Register the slice source with the session; returns its format name."""
    spark.dataSource.register(ParquetSlicesSource)
    return ParquetSlicesSource.name()
