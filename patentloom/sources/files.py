"""List files, stream their bytes to tasks and detect corrupt files, on any file system that Spark can read.

Spark's ``binaryFile`` source loads a file as a single value, and its sources skip empty files. This module lists files
from the file index and reads bytes through the text source, split on a common byte, so files can be of any size.
"""

import re
import zlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from patentloom.functions.text import percent_decode
from patentloom.session import defaulting, parallelism, create_small_df

ZERO_BYTES = "zero_bytes"
CUT_OFF = "cut_off"
CORRUPT = "corrupt"
UNREADABLE = "unreadable"
#: Path predicates for ``FileSet.where``.
GZIPPED, PLAIN = "LIKE '%.gz'", "NOT LIKE '%.gz'"

#: With these options a read error skips the rest of the file instead of failing the job.
LENIENT_READ_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
#: Hadoop options for reading a gzip file without decompressing it.
_RAW_GZIP_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The shaded Hadoop client bundled with Spark uses this key for the same setting.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
_BYTE_ORDER_MARK_BYTES = 3
_DECOMPRESS_CHUNK_BYTES = 1 << 22
#: This many files of at most this size fit within a standard input split.
_TINY_FILES_PER_TASK = 2048
_TINY_FILE_BYTES = 64 << 10
#: With 33 or more sibling folders, Spark runs a listing job per scan that sends every file's status to the driver.
#: The file index is held on the driver either way, and listing from the driver takes just one call per folder.
_RECURSIVE_LISTING_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


@dataclass(frozen=True)
class FileSet:
    """The files under ``paths`` whose names match a glob pattern. Each has a full path, ``file``, and a ``uri``."""

    spark: SparkSession
    paths: str | Sequence[str]
    names: str = "*"
    recursive: bool = True
    #: A predicate on URI and size, which Spark applies before opening a file. It does not filter the ``listing``.
    condition: str = "true"
    #: Scan cache, shared with filtered copies of this set, because each new scan lists all files on the driver.
    _scans: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def only(self, uris: Collection[str]) -> "FileSet":
        return self.where(f"IN ({_quote_uris(uris)})")

    def without(self, uris: Collection[str]) -> "FileSet":
        return self.where(f"NOT IN ({_quote_uris(uris)})") if uris else self

    def where(self, comparison: str) -> "FileSet":
        return replace(
            self, condition=f"{self.condition} AND _metadata.file_path {comparison}"
        )

    def split_off(self, comparison: str, max_bytes: int) -> tuple["FileSet", "FileSet"]:
        """Split into two sets: files of at most ``max_bytes`` whose URI matches ``comparison``, and the rest."""
        predicate = (
            f"(_metadata.file_path {comparison} AND _metadata.file_size <= {max_bytes})"
        )
        return tuple(
            replace(self, condition=f"{self.condition} AND {clause}")
            for clause in (predicate, f"NOT {predicate}")
        )

    def listing(self) -> DataFrame:
        """List each file's ``uri``, ``file``, ``size`` and ``modified`` time. The time is null for empty files."""
        scan = self._scan("binaryFile")
        uris = create_small_df(
            self.spark,
            [(uri.replace(":///", ":/", 1),) for uri in scan.inputFiles()],
            "uri string",
        )
        file_stats = self._select(
            scan, "_metadata.file_path", "length", "modificationTime"
        ).toDF("uri", "size", "modified")
        with_stats = uris.join(file_stats.hint("merge"), "uri", "left").fillna(
            0, ["size"]
        )
        return with_stats.withColumn("file", percent_decode(col("uri")))

    def lines(self, line_end: str = "\n", **options) -> DataFrame:
        """Read every ``line`` with its ``file`` and file ``size``. ``split`` and ``line_no`` give the line order."""
        uri = col("_metadata.file_path")
        return self._select(
            self._scan("text", lineSep=line_end, **options).where(self.condition),
            when(uri.contains("%"), percent_decode(uri)).otherwise(uri).alias("file"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )

    def pieces(self, delimiter: str, **options) -> DataFrame:
        """Like ``lines``, but as ``bytes`` for ``iter_file_contents`` to reassemble. Read errors truncate the data."""
        lines = self.lines(delimiter, **LENIENT_READ_OPTIONS, **options)
        return lines.withColumn(
            "bytes", concat("line", lit(delimiter)).cast("binary")
        ).drop("line")

    def _scan(self, source: str, **options) -> DataFrame:
        cache_key = (source, *sorted(options.items()))
        if cache_key not in self._scans:
            reader = self.spark.read.options(
                **options, pathGlobFilter=self.names, recursiveFileLookup=self.recursive
            )
            paths = [self.paths] if isinstance(self.paths, str) else list(self.paths)
            with defaulting(
                self.spark, _RECURSIVE_LISTING_CONFIG if len(paths) == 1 else {}
            ):
                self._scans[cache_key] = reader.load(paths, source)
        return self._scans[cache_key]

    def _select(self, scan: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns``, coalescing tiny files to avoid the driver overhead of a task for every few files."""
        n_files = len(scan._jdf.inputFiles())
        is_tiny = col("_metadata.file_size") <= _TINY_FILE_BYTES
        n_tasks = max(parallelism(self.spark), n_files // _TINY_FILES_PER_TASK + 1)
        if n_files <= n_tasks:
            return scan.select(*columns)
        return (
            scan.where(~is_tiny)
            .select(*columns)
            .union(scan.where(is_tiny).select(*columns).coalesce(n_tasks))
        )


def _quote_uris(uris: Collection[str]) -> str:
    return ", ".join("'" + uri.replace("'", "\\'") + "'" for uri in uris or [""])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[*?,\[\]{}\\]", r"\\\g<0>", path)


def split_batch_by_keys(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same key values."""
    run_ends = {
        end
        for key in keys
        for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
    }
    return (batch[start:stop] for start, stop in pairwise([0, *sorted(run_ends)]))


def iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file and its byte chunks from a task's ordered ``pieces``. An incomplete read raises ``EOFError``."""

    def iter_chunks(
        file_slices: Iterator[tuple], remaining_bytes: int
    ) -> Iterator[bytes]:
        for _, batch_slice in file_slices:
            chunk = b"".join(batch_slice["bytes"].to_pylist())[:remaining_bytes]
            remaining_bytes -= len(chunk)
            yield chunk
        if remaining_bytes:
            raise EOFError(f"{remaining_bytes} bytes could not be read")

    slices = (
        batch_slice
        for batch in batches
        for batch_slice in split_batch_by_keys(batch, "file")
    )
    keyed_slices = (
        ((batch_slice["file"][0].as_py(), batch_slice["size"][0].as_py()), batch_slice)
        for batch_slice in slices
    )
    return (
        (file, iter_chunks(file_slices, size))
        for (file, size), file_slices in groupby(keyed_slices, itemgetter(0))
    )


def read_uncompressed_lines(files: FileSet) -> DataFrame:
    """Read the ``lines`` of the non-gzip files, up to the first read error in each."""
    return files.where(PLAIN).lines(**LENIENT_READ_OPTIONS, **_RAW_GZIP_READ_OPTIONS)


def detect_corrupt_files(
    files: FileSet, listing: DataFrame, plain_sizes: DataFrame | None = None
) -> DataFrame:
    """Add a ``damage`` column to a ``listing`` of a set's plain or gzip files. It is null for intact files.

    A file may have ``zero_bytes``, or be ``unreadable`` due to a file system error. A gzip stream may also be
    ``cut_off`` (truncated), or ``corrupt`` at an unknown offset. Each file is read once; only its status is shuffled.
    Callers that already ran ``read_uncompressed_lines`` pass per-file ``text_size`` and ``n_bytes`` as ``plain_sizes``.
    """

    def validate_gzip_streams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        statuses = [
            {"file": file, "fault": _detect_gzip_error(chunks)}
            for file, chunks in iter_file_contents(batches)
        ]
        yield pa.RecordBatch.from_pylist(
            statuses, pa.schema({"file": pa.string(), "fault": pa.string()})
        )

    gzip_chunks = (
        files.where(GZIPPED)
        .pieces("\n", **_RAW_GZIP_READ_OPTIONS)
        .select("file", "size", "bytes")
    )
    if plain_sizes is None:
        size_aggs = F.max("size").alias("text_size"), F.sum(
            octet_length("line") + 1
        ).alias("n_bytes")
        plain_sizes = read_uncompressed_lines(files).groupBy("file").agg(*size_aggs)
    is_partial_read = col("n_bytes") + _BYTE_ORDER_MARK_BYTES < col("text_size")
    statuses = gzip_chunks.mapInArrow(
        validate_gzip_streams, "file string, fault string"
    ).union(plain_sizes.select("file", when(is_partial_read, UNREADABLE)))
    damage = (
        when(col("size") == 0, ZERO_BYTES)
        .when(col("was_read"), col("fault"))
        .otherwise(UNREADABLE)
    )
    with_status = listing.join(
        statuses.withColumn("was_read", lit(True)).hint("merge"), "file", "left"
    )
    return with_status.select(*listing.columns, damage.alias("damage"))


def _detect_gzip_error(chunks: Iterator[bytes]) -> str | None:
    decompressor = None
    try:
        for remaining in chunks:
            while remaining:
                if decompressor is None or decompressor.eof:
                    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
                decompressor.decompress(remaining, _DECOMPRESS_CHUNK_BYTES)
                remaining = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
    except zlib.error:
        return CORRUPT
    except EOFError:
        return UNREADABLE
    return None if decompressor.eof else CUT_OFF
