"""Python functions that run on executors and process Arrow batches.

They cover what Spark's readers cannot do: stream raw bytes and inspect file footers. The module
is pickled by value, so executors do not need the package installed. It must therefore not import
anything else from the package.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import sys
import uuid
from collections.abc import Container, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 8 * 1024 * 1024
_FIRST_LINE_SCHEMA = pa.schema(dict.fromkeys(("entry", "line", "error"), pa.string()))


def resolve_arrow_path(hadoop_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path from Spark to an Arrow file system and a path within it."""
    scheme, _, path = hadoop_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def copy_files(listing: Batches, targets: Mapping[str, str]) -> Batches:
    """Copy each listed file, byte for byte, to the target for its path or enclosing directory.

    Copies are renamed into place only when complete, so failed or repeated tasks are safe. Yields
    a row per file with its ``source`` and any ``fault``: a size mismatch or corrupt Parquet footer.
    """
    for batch in listing:
        for path, length in zip(*batch.to_pydict().values(), strict=True):
            source = _find_enclosing_path(path, targets)
            target_path = targets[source] + path.removeprefix(source)
            error = None
            if _copy_file(path, target_path) != length:
                error = "its copy differs in size"
            elif source.endswith(".parquet"):
                error = _get_footer_error(target_path)
            yield pa.record_batch(
                {"source": [source], "fault": pa.array([error], pa.string())}
            )


def measure_gzip_files(listing: Batches, file_ids: Mapping[str, int]) -> Batches:
    """Measure each listed file's uncompressed size by decompressing it in chunks."""
    for batch in listing:
        for path in batch["path"].to_pylist():
            fs, fs_path = resolve_arrow_path(path)
            with fs.open_input_stream(fs_path, compression="gzip") as stream:
                size = sum(map(len, iter(lambda: stream.read(CHUNK_BYTES), b"")))
            file_id = file_ids[_find_enclosing_path(path, file_ids)]
            yield pa.record_batch({"file_id": [file_id], "size": [size]})


def read_first_lines(listing: Batches, entries: Container[str]) -> Batches:
    """Yield each file's first line or read error, along with its enclosing path in ``entries``."""
    for batch in listing:
        rows = []
        for path in batch["path"].to_pylist():
            try:
                result = {"line": _read_first_line(path)}
            except OSError as error:
                result = {"error": f"Cannot read {path}: {error}"}
            rows.append({"entry": _find_enclosing_path(path, entries), **result})
        output_batch = pa.RecordBatch.from_pylist(rows, _FIRST_LINE_SCHEMA)
        yield output_batch.append_column("length", batch["length"])


def _read_first_line(path: str) -> str:
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_stream(
        fs_path, "gzip" if fs_path.endswith(".gz") else None
    ) as stream:
        line = io.BufferedReader(stream).readline()
    return line.decode("utf-8-sig", errors="replace").rstrip("\r\n")


def _get_footer_error(path: str) -> str | None:
    fs, fs_path = resolve_arrow_path(path)
    try:
        pq.read_metadata(fs_path, filesystem=fs)
    except (pa.ArrowInvalid, OSError) as error:
        return str(error)
    return None


def _copy_file(source: str, target: str) -> int:
    source_fs, source_path = resolve_arrow_path(source)
    target_fs, target_path = resolve_arrow_path(target)
    target_dir = posixpath.dirname(target_path)
    temp_path = f"{target_dir}/.draft_{uuid.uuid4().hex}"
    target_fs.create_dir(target_dir)
    with (
        source_fs.open_input_stream(source_path, compression=None) as input_stream,
        target_fs.open_output_stream(temp_path, compression=None) as output_stream,
    ):
        shutil.copyfileobj(input_stream, output_stream, CHUNK_BYTES)
    target_fs.move(temp_path, target_path)
    return target_fs.get_file_info(target_path).size


def _find_enclosing_path(path: str, known_paths: Container[str]) -> str:
    candidate = path
    while candidate not in known_paths:
        candidate = candidate.rpartition("/")[0]
        if not candidate:
            raise LookupError(f"{path} is not among the requested files")
    return candidate


cloudpickle.register_pickle_by_value(sys.modules[__name__])
