"""Writing tables: overwrite a named output and report its row count."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


# CSV timestamps carry microseconds and the offset, so a round trip is exact.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` and return the row count written.

    The count is observed during the write itself, so the data is not scanned
    twice.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode("overwrite")
    if fmt == "csv":
        (w.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        w.format(fmt).save(path)
    return int(obs.get["rows"])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)
