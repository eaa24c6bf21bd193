"""Parameters shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.batch import select_batch
from ..operators.store import latest_event_time
from ..session import checkpoint_root, prepare_session
from ..sources.tables import read_event_store

# Jobs run over the whole store: the run time is the newest readable event
# time and the lookback reaches back past the oldest one.
WHOLE_STORE_LOOKBACK = None
DEFAULT_MIN_RISK = 60.0

# Run time and lookback of the jobs that close a month: March 2024 and the days before it.
MONTH_END = "2024-04-01T00:00:00Z"
MONTH_HOURS = 864


def start(spark: SparkSession) -> None:
    prepare_session(spark)
    checkpoint_root(spark)


def store_and_as_of(spark: SparkSession, data_dir: str):
    start(spark)
    store = read_event_store(spark, data_dir)
    return store, latest_event_time(store)


def whole_store_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(batch, store): every stored row whose time can be read.

    With no lower bound the run time does not change the batch, so it is
    only computed by jobs that date their output (``latest_event_time``).
    """
    start(spark)
    store = read_event_store(spark, data_dir)
    return select_batch(store, None, WHOLE_STORE_LOOKBACK), store
