"""Save and load fitted corpus models, so that a model can be fitted once and applied to later corpora.

A model consists of a few arrays of bounded size and, optionally, tables that grow with the corpus. They are
committed together as one version. Nothing is pickled, so loading a model cannot execute code from it.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources.files import HadoopFolder
from pedalcast.sources.store import TableStore

_ARRAYS_FILENAME = "arrays.npz"


def save_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    arrays: Mapping[str, ArrayLike],
    **tables: DataFrame,
) -> None:
    """Atomically replace the model in ``folder``. Readers see the previous model until the commit completes."""
    content = io.BytesIO()
    np.savez_compressed(content, **arrays)
    with TableStore(spark, folder).commit(keep_previous=False) as commit:
        for name, table in tables.items():
            commit.replace(name, table)
        commit.notes[kind] = commit.add_files(
            "arrays",
            lambda path: HadoopFolder(spark, path).publish_bytes(
                _ARRAYS_FILENAME, content.getvalue()
            ),
        )


def load_model(
    spark: SparkSession, folder: str, kind: str
) -> dict[str, np.ndarray | DataFrame]:
    """Return the saved arrays and tables by name. Raises ``FileNotFoundError`` if no ``kind`` model is saved."""
    snapshot = TableStore(spark, folder).snapshot()
    if kind not in snapshot.notes:
        raise FileNotFoundError(f"No {kind} is saved in {folder}. Fit one first.")
    content = HadoopFolder(spark, f"{folder}/{snapshot.notes[kind]}").read_bytes(
        _ARRAYS_FILENAME
    )
    return dict(np.load(io.BytesIO(content))) | {
        name: snapshot.read(name) for name in snapshot.tables
    }
