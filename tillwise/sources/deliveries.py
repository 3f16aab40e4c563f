"""Resolve input file names for a path or glob pattern, and detect entries that Spark would silently skip."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark's readers skip these names as metadata files or in-progress uploads.
_HIDDEN_NAME = re.compile(r"\.|_(?!.*=)|.*\._COPYING_\Z", re.DOTALL)


class InputFiles:
    """Input files specified by a file path, directory or glob pattern on any Hadoop file system.

    File names are paths relative to the last directory before any wildcard, which keeps them unique.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._pattern = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._pattern.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        parts = (
            self._files.makeQualified(self._pattern)
            .toUri()
            .getPath()
            .strip("/")
            .split("/")
        )
        glob_depths = [
            depth for depth, part in enumerate(parts) if re.search(r"[*?\[{]", part)
        ]
        self._depth = (
            glob_depths[0]
            if glob_depths
            else len(list(filter(None, parts))) - self._files.isFile(self._pattern)
        )

    def file_name(self) -> Column:
        """Return a column with the relative path of each row's source file."""
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^[^/]*(//[^/]*)?+(/[^/]*){{{self._depth}}}/", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))

    def unreadable(self) -> Iterator[tuple[str, str]]:
        """Yield (name, reason) for each entry that produces no lines: 'hidden_name', 'empty_file' or 'subfolder'."""
        for match in self._files.globStatus(self._pattern) or []:
            for entry in self._files.listStatus(match.getPath()):
                parts = (
                    entry.getPath()
                    .toUri()
                    .getPath()
                    .strip("/")
                    .split("/")[self._depth :]
                )
                if entry.isDirectory():
                    yield "/".join(parts), "subfolder"
                elif _HIDDEN_NAME.match(parts[-1]):
                    yield "/".join(parts), "hidden_name"
                elif not entry.getLen():
                    yield "/".join(parts), "empty_file"
