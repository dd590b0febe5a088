"""Store models that may be too large to broadcast as size-bounded arrays that tasks load one at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from topicmill.llm.execution import new_step_path
from topicmill.sources.task_files import TaskFolder


@dataclass(frozen=True)
class Shelf:
    """A sequence of model arrays.

    The ``first`` array is serialized with the model. Any others are in shared storage and survive executor loss.
    """

    first: np.ndarray | None
    count: int = 1
    folder: TaskFolder | None = None

    def __getitem__(self, index: int) -> np.ndarray:
        if index == 0:
            return self.first
        with self.folder.open(f"{index}.npy") as file:
            return np.load(file)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[index] for index in range(self.count))


def store_arrays(spark: SparkSession, arrays: Iterable[np.ndarray]) -> Shelf:
    """Build an ``Shelf`` on the driver, consuming the arrays one at a time."""
    store = Shelf(None, 0)
    for index, array in enumerate(arrays):
        if index == 0:
            store = Shelf(array)
            continue
        folder = (
            store.folder or TaskFolder.create(spark, new_step_path(spark, "shelf"))[0]
        )
        with folder.publishing(f"{index}.npy") as file:
            np.save(file, array)
        store = Shelf(store.first, index + 1, folder)
    return store
