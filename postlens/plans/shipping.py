"""Serialize task code by value so that the package does not need to be installed on executors."""

import pickle
import sys
from typing import TypeVar, cast

from pyspark import cloudpickle

Value = TypeVar("Value")


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so that its functions and classes are pickled by value.

    Task code may only reference package modules that are registered this way. This includes references in
    type annotations, so registered modules use ``from __future__ import annotations``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _PickledValue:
    def __init__(self, value: object):
        self._bytes = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._bytes,)


def pickle_once(value: Value) -> Value:
    """Return a pre-serialized placeholder that unpickles to ``value`` in a task and is unusable until then.

    Pickling code by value is slow, and a loop of short jobs would otherwise repeat it for every job.
    """
    return cast(Value, _PickledValue(value))
