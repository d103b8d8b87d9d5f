"""Operators that prepare text and vectors for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the ``documents``, ``labels`` and ``embeddings`` tables of a base folder.

Their Python workers import this package.  A cluster needs it installed or sent
with ``--py-files``; on this machine importing it here tells them where it is.
"""

import os

from pyspark import SparkContext


def _show_to_workers() -> None:
    """Put the package's folder on the path of Python workers that are started from now on."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    running = SparkContext._active_spark_context
    for environment in [os.environ, *([running.environment] if running else [])]:
        paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        if root not in paths:
            environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


_show_to_workers()
