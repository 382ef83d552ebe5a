"""A Spark data source named "warc", for plain and gzipped web archives.

Each row is one WARC record. Every column except ``payload``, ``http_head`` and ``file`` is read
from the matching header. Filters on header columns are pushed down and evaluated on the headers
alone. A record's content block is skipped if it fails a filter or the schema has no block columns.

Paths are opened with PyArrow, so they may be local, on HDFS or in an object store.
"""

import gzip
import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from starloom.llm import warc_records

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string,"
    " content_length bigint, payload_digest string, refers_to string, http_head string,"
    " payload binary, file string"
)
PARTITION_BYTES = 8 * 1024 * 1024
FILE_BYTES = 128 * 1024 * 1024

_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_ROW = 1024
_BLOCK_COLUMNS = {"http_head", "payload"}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file or all WARC files under a directory.

    Missing headers are null, a directory without archives yields no rows, and a corrupt file raises
    an error. Each task reads one file, or several small ones up to ``partition_bytes`` in total.
    """
    _register_data_source(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    # Spark 4.1 applies the filters last pushed into a Python source to every later use of the same
    # DataFrame. The inline() generator blocks further pushdown, so the result is safe to reuse.
    return reader.load(path).where(where).selectExpr("inline(array(struct(*)))")


def write_warc(
    records: DataFrame,
    output_dir: str,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append records to ``output_dir`` as new WARC files.

    Every column except ``payload``, ``http_head`` and ``file`` is written as a header.
    """
    _register_data_source(records.sparkSession)
    writer = records.drop("file").write.format("warc").mode("append")
    writer.options(compress=compress, fileBytes=file_bytes).save(output_dir)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = schema
        self._path = _to_absolute_path(options["path"])
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._filters = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        string_columns = {
            field.name for field in self._schema if field.dataType == StringType()
        }
        pushable = {
            (name,) for name in string_columns - _BLOCK_COLUMNS | {"content_length"}
        }
        for condition in filters:
            if getattr(condition, "child", condition).attribute in pushable:
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> Sequence[api.InputPartition]:
        """Bin-pack files into partitions, largest first to avoid straggler tasks."""
        file_groups, remaining_bytes = [], 0
        for file in sorted(
            _list_archive_files(self._path), key=lambda file: (-file.size, file.path)
        ):
            if not file_groups or file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [api.InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            rows.append(record)
            buffered_bytes += _BYTES_PER_ROW + len(record.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield self._batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield self._batch(rows)

    def _records(self, path: str) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        file_system, _ = fs.FileSystem.from_uri(self._path)
        with io.BufferedReader(file_system.open_input_file(path), 64 * 1024) as file:
            stream = gzip.open(file) if path.endswith(".gz") else file
            try:
                while headers := warc_records.read_headers(stream):
                    record = headers | {"file": path}
                    is_match = all(
                        _evaluate_filter(condition, record)
                        for condition in self._filters
                    )
                    if is_match and needs_block:
                        record |= warc_records.read_block(stream, headers)
                    else:
                        warc_records.skip_block(stream, headers)
                    if is_match:
                        yield record
            except (ValueError, EOFError) as error:
                raise ValueError(f"{path}: {error}") from error

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        schema = to_arrow_schema(self._schema)
        columns = [pa.array([row.get(field.name) for row in rows]) for field in schema]
        return pa.record_batch(columns, schema.names).cast(schema)


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages output in hidden files and publishes only those from committed task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self._folder = _to_absolute_path(options["path"])
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = self._open_folder()
        records = self._serialized(batches)
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}.warc{'.gz' * self._compress}")
            path = f"{output_dir}/.{file_names[-1]}"
            with file_system.open_output_stream(path, None, _BATCH_BYTES) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = self._open_folder()
        for name in _get_written_file_names(messages):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = self._open_folder()
        for name in _get_written_file_names(messages):
            file_system.delete_file(f"{output_dir}/.{name}")

    def _open_folder(self) -> tuple[fs.FileSystem, str]:
        file_system, output_dir = fs.FileSystem.from_uri(self._folder)
        file_system.create_dir(output_dir)
        return file_system, output_dir.rstrip("/")

    def _serialized(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        """Yield serialized records, one gzip member each if compressed, as WARC indexers expect."""
        for batch in batches:
            for start in range(0, len(batch), 256):
                for record in map(
                    warc_records.serialize, batch.slice(start, 256).to_pylist()
                ):
                    yield (
                        gzip.compress(record, 1, mtime=0) if self._compress else record
                    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    file_system, location = fs.FileSystem.from_uri(path)
    if (file_info := file_system.get_file_info(location)).is_file:
        return [file_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(location, recursive=True))
        if file.is_file and file.base_name[0] not in "._"
        if file.path.endswith((".warc", ".warc.gz"))
    ]


def _get_written_file_names(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _evaluate_filter(condition: api.Filter, record: Mapping) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        result = _evaluate_filter(condition.child, record)
        return None if result is None else not result
    value = record.get(condition.attribute[0])
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
