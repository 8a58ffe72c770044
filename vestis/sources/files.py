"""Files that tasks write and read themselves, in any folder that all machines reach."""

from __future__ import annotations

import time
import uuid
from collections import OrderedDict
from collections.abc import Callable
from typing import Any

from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[str, Any]:
    """A fresh name in ``folder`` and an open stream to it.

    Every attempt of a task takes a name of its own, so an attempt that was lost
    leaves a file that no index mentions."""
    system, base = fs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{base}/{name}", compression=None)


class OpenFiles:
    """The last few files of a folder that were read, kept open."""

    def __init__(self, folder: str, wrap: Callable[[Any], Any] = lambda f: f, most: int = 8):
        self.system, self.base = fs.FileSystem.from_uri(folder)
        self.wrap, self.most, self.known = wrap, most, OrderedDict()

    def get(self, name: str) -> Any:
        if name not in self.known:
            if len(self.known) == self.most:
                self.known.popitem(last=False)[1].close()
            self.known[name] = self.wrap(self.system.open_input_file(f"{self.base}/{name}"))
        self.known.move_to_end(name)
        return self.known[name]


def parquet_parts(folder: str) -> list[str]:
    """Names of the Parquet files that Spark wrote to ``folder``, in the order of their partitions."""
    system, base = fs.FileSystem.from_uri(folder)
    names = [info.base_name for info in system.get_file_info(fs.FileSelector(base))]
    return sorted(name for name in names if name.startswith("part-"))


class Exchange:
    """Messages between tasks that run at the same time, as files in a folder of their own.

    Spark's barrier passes messages too, but takes a second each time.  A task
    removes a message of its own two steps later, when every other has read it."""

    def __init__(self, folder: str, task: int, tasks: int):
        self.system, self.base = fs.FileSystem.from_uri(folder)
        self.system.create_dir(self.base, recursive=True)
        self.task, self.tasks, self.step = task, tasks, 0

    def _name(self, step: int, task: int) -> str:
        return f"{self.base}/{step}-{task}"

    def _read(self, name: str) -> bytes:
        wait = 0.0005
        while True:
            try:
                with self.system.open_input_file(name) as file:
                    return file.read()
            except FileNotFoundError:
                time.sleep(wait)
                wait = min(1.2 * wait, 0.02)

    def all(self, message: bytes) -> list[bytes]:
        """The messages of all tasks, in their order; each task has to call this equally often."""
        own = self._name(self.step, self.task)
        with self.system.open_output_stream(f"{own}.part", compression=None) as file:
            file.write(message)
        self.system.move(f"{own}.part", own)  # only whole messages have the name that others read
        found = [message if task == self.task else self._read(self._name(self.step, task)) for task in range(self.tasks)]
        if self.step > 1:
            self.system.delete_file(self._name(self.step - 2, self.task))
        self.step += 1
        return found
