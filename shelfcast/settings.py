"""Package-specific Spark settings. Set them like any Spark config, for example with ``--conf``."""

from datetime import date

from pyspark.sql import SparkSession

from shelfcast.functions.periods import HistoryRange

HISTORY_START = "spark.shelfcast.historyStart"
HISTORY_END = "spark.shelfcast.historyEnd"
HOT_KEY_ROWS = "spark.shelfcast.hotKeyRows"
TASK_INPUT_BYTES = "spark.shelfcast.portionBytes"
QUERY_WAREHOUSE = "spark.shelfcast.queryWarehouse"

_DEFAULTS = {
    HISTORY_START: "2023-01-02",
    HISTORY_END: "2025-01-26",
    HOT_KEY_ROWS: "100000",
    TASK_INPUT_BYTES: str(4 * 1024**2),
}


def _get_setting(spark: SparkSession, key: str) -> str:
    return spark.conf.get(key, _DEFAULTS[key])


def get_sales_history(spark: SparkSession) -> HistoryRange:
    """Return the range of valid sales dates. Its last day is the assumed inventory snapshot date."""
    start, end = (
        date.fromisoformat(_get_setting(spark, key))
        for key in (HISTORY_START, HISTORY_END)
    )
    return HistoryRange(start, end)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is hot and is split into buckets of about that size."""
    return int(_get_setting(spark, HOT_KEY_ROWS))


def get_task_input_bytes(spark: SparkSession) -> int:
    """Return the target compressed input size for tasks that must hold their rows in memory."""
    return int(_get_setting(spark, TASK_INPUT_BYTES))
