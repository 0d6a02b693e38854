"""Binary files in the storage that all executors share, for tasks that write their own formats."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyarrow import NativeFile, fs


@contextmanager
def shared_file(path: str, suffix: str | None = None, seekable: bool = False) -> Iterator[tuple[str, Callable[[], NativeFile]]]:
    """A path and a function that opens it, closed at the end.

    With a ``suffix``, ``path`` is a folder, and the function creates a new file
    in it under a name that no other task attempt uses; a task without rows
    needn't create any. Without one, the function opens the file for reading, ``seekable`` to read parts of it in any order.
    Paths are plain or of any store that Arrow reads, such as HDFS or S3.
    """
    if suffix:
        path = f"{path}/{uuid4().hex}{suffix}"
    store, name = fs.FileSystem.from_uri(path if ":/" in path else f"file://{os.path.abspath(path)}")
    with ExitStack() as stack:

        def opened() -> NativeFile:
            if suffix:
                store.create_dir(os.path.dirname(name), recursive=True)
                return stack.enter_context(store.open_output_stream(name, buffer_size=1 << 20))
            if seekable:
                return stack.enter_context(store.open_input_file(name))
            return stack.enter_context(store.open_input_stream(name, buffer_size=1 << 20))

        yield path, opened
