"""Binary files that tasks write to, and read from, the session's shared folder.

Archives, indexes and memory-mapped models are not tables, so tasks write them as
plain files. The shared folder must be mounted on every machine (``file:`` or a plain
path). A repeated task writes files of its own; a table of results names the files
that count, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from spanforge.session import work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """Local path of a new folder under the shared folder, reachable by all tasks."""
    url = urlparse(work_dir(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"{url.scheme}: needs a shared folder that is mounted on all machines")
    path = unquote(url.path)
    os.makedirs(path)
    return path


def new_file(folder: str, suffix: str) -> str:
    """A file name that no other task, nor another attempt of this one, uses."""
    return os.path.join(folder, uuid.uuid4().hex + suffix)
