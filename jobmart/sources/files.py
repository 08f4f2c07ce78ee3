"""Hadoop FileSystem helpers that work on any storage backend Spark is using."""

from __future__ import annotations

import json
from contextlib import suppress
from typing import Any
from uuid import uuid4

from pyspark import SparkContext


def _get_hadoop_fs_class(context: SparkContext, name: str):
    return getattr(context._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(context: SparkContext, location: str):
    path = _get_hadoop_fs_class(context, "Path")(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def qualify_path(context: SparkContext, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = _get_filesystem_and_path(context, location)
    return file_system.makeQualified(path).toString()


def exists(context: SparkContext, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(context, location)
    return file_system.exists(path)


def make_folder(context: SparkContext, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(context, location)
    file_system.mkdirs(path)


def rename(context: SparkContext, location: str, target: str) -> None:
    """Rename a directory, raising `OSError` if the target exists or the rename fails."""
    file_system, path = _get_filesystem_and_path(context, location)
    if exists(context, target) or not file_system.rename(
        path, _get_hadoop_fs_class(context, "Path")(target)
    ):
        raise OSError(f"could not rename {location} to {target}")


class TempFolder:
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, context: SparkContext, parent: str):
        self.location = f"{parent.rstrip('/')}/jobmart-{uuid4().hex}"
        self._context = context
        file_system, path = _get_filesystem_and_path(context, self.location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self, name: str) -> None:
        """Recursively delete the named file or subdirectory."""
        file_system, path = _get_filesystem_and_path(
            self._context, f"{self.location}/{name}"
        )
        file_system.delete(path, True)


class JsonRecord:
    """A small JSON document updated by renaming a temp file, so a crash cannot truncate it."""

    def __init__(self, context: SparkContext, location: str):
        self._context = context
        self._location = location
        self._draft = f"{location}.draft"

    def read(self) -> dict[str, Any]:
        """Return the document, or an empty dict if it was never written."""
        if exists(self._context, self._location):
            return self._parse(self._location)
        # Rename is not atomic on some stores: midway, only the fully written temp file exists.
        if exists(self._context, self._draft):
            with suppress(json.JSONDecodeError):
                return self._parse(self._draft)
        return {}

    def update(self, **values: Any) -> None:
        """Merge `values` into the document, preserving all other keys."""
        content = json.dumps({**self.read(), **values}).encode()
        file_system, temp_path = _get_filesystem_and_path(self._context, self._draft)
        stream = file_system.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        context = self._context
        rename_enum = _get_hadoop_fs_class(self._context, "Options$Rename")
        rename_options = context._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = _get_hadoop_fs_class(context, "FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(
            temp_path,
            _get_hadoop_fs_class(context, "Path")(self._location),
            rename_options,
        )

    def _parse(self, location: str) -> dict[str, Any]:
        file_system, path = _get_filesystem_and_path(self._context, location)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
