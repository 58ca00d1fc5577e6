"""Landing folders: whole-file scans, file lineage and source tagging.

Files are read with Spark's ``binaryFile`` source, which yields one row per file with its path,
modification time, length and bytes: a page indented over many lines is never split by line, and
the same reader works in batch and as a checkpointed stream. Every scan produces the *file frame*
schema used throughout the bronze layer:

    file_path string, file_name string, file_size bigint, mod_time timestamp, content string

A table that already lists files in that shape (for example an inventory of a landing area) can
be used in place of a scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.groups import broadcast_if_small

FILE_COLUMNS = ("file_path", "file_name", "file_size", "mod_time", "content")

# A file stream skips files that are older than this, counted from the newest one seen. Landing files
# may have any modification time (unpacked archives often say 1970), so none may be too old.
STREAM_MAX_FILE_AGE = "36500000d"

# Row shape of Spark's binaryFile source (streams must declare it).
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def with_file_lineage(raw: DataFrame, root: str) -> DataFrame:
    """A binaryFile frame as the file frame: root-relative path, name, size, modification time, text."""
    # Paths come back fully qualified (file:/..., s3a://...); lineage keeps them relative to the root.
    root_uri = root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), "^" + re.escape(root_uri).replace("\\/", "/") + "(?=/)", "")
    rel = F.regexp_replace(rel, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?(?=/)", "")
    return raw.select(
        rel.alias("file_path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("mod_time"),
        F.col("content").cast("string").alias("content"),
    )


def scan_files(spark: SparkSession, root: str, glob: str | None = None, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as a file frame; ``glob`` filters on the file name.

    ``file_path`` is the path with the ``root`` prefix (and any scheme) removed, so lineage does not
    depend on where the landing area is mounted.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming:
        reader = reader.schema(BINARY_FILE_SCHEMA).option("maxFileAge", STREAM_MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Normalise the root through Hadoop so the prefix matches the reported paths.
    qualified = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = qualified.getFileSystem(spark._jsc.hadoopConfiguration())
    qualified_root = fs.makeQualified(qualified).toString()
    return with_file_lineage(reader.load(root), qualified_root)


def fan_in(frames: list[DataFrame]) -> DataFrame:
    """Append several sources' rows into one frame by column name, keeping duplicates (UNION ALL).

    Used for landing areas under different roots; each keeps its own scan (and, when streamed, its
    own checkpoint and output folder), and readers union the results.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def glob_to_regex(glob: str) -> str:
    """A file-name glob (``*``, ``?``, ``[...]``) as an anchored Java regex."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                out.append("[" + ("^" + body[1:] if body.startswith("!") else body) + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def name_matches(file_name: Column, glob: str) -> Column:
    """True when a file name matches ``glob`` (case-sensitive)."""
    return file_name.rlike(glob_to_regex(glob))


def attach_source(files: DataFrame, sources: DataFrame, path_col: str = "file_path",
                  uri_col: str = "landing_uri") -> DataFrame:
    """Left-join each file to the source whose ``landing_uri`` starts its path.

    Landing folders of different sources are disjoint (no URI is a prefix of another), so a file
    matches at most one source. The source table is a short configuration list; it is broadcast
    after its size is checked. A file under no source keeps NULL source columns, which the raw
    presence checks then count.
    """
    src = broadcast_if_small(sources, max_rows=100_000)
    return files.join(src, files[path_col].startswith(src[uri_col]), "left")
