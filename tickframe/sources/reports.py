"""Job reports.

A report can have a row for every ticker in the market, so it is written as a CSV table under the
job's output folder. Only its row count and path are logged.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickframe.sources.csv_tables import write_csv_table
from tickframe.sources.folders import join_path

log = logging.getLogger(__name__)


def report_path(output_dir: str, name: str) -> str:
    return join_path(output_dir, "reports", name)


def write_report(df: DataFrame, output_dir: str, name: str, warn: bool = False) -> None:
    """Overwrite the job report ``name``. If ``warn`` is set, log a warning when it is non-empty."""
    path = report_path(output_dir, name)
    observation = Observation()
    write_csv_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    level = logging.WARNING if warn and observation.get["rows"] else logging.INFO
    log.log(level, "Report %s has %d rows: %s", name, observation.get["rows"], path)
