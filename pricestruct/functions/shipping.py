"""Ship executor-side Python code with the task.

Grouped pandas functions are pickled by reference by default, which needs the
package installed on every executor.  Registering a module for by-value
pickling sends its functions and classes inside the task instead, so a job
runs the same on a cluster where only the driver has the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    """Register the top-level package of module ``name`` (and so all of its
    submodules) for by-value pickling."""
    module = sys.modules[name.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
