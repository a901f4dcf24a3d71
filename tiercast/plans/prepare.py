"""Stage one: build a zero-filled panel of the complete series from raw daily sales."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.panel import DEFAULT_PERIODS, build_complete_panel
from tiercast.operators.sales import get_rejected_sales, required_columns, clean_sales
from tiercast.operators.series import PAIR_KEYS
from tiercast.runtime.actions import run_concurrently
from tiercast.sources.csv_files import write_panel_csv
from tiercast.sources.inputs import Source, open_sales
from tiercast.sources.stored_table import save_table

# The leading underscore makes CSV readers skip this directory when reading the panel's path.
QUARANTINE_DIR = "_quarantine"

_log = logging.getLogger(__name__)


def prepare_panel(
    spark: SparkSession,
    sales: Source,
    output_path: str,
    periods: int = DEFAULT_PERIODS,
    at_least: bool = False,
    strict: bool = False,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Overwrite ``output_path`` with the panel as CSV with a header, and return the panel.

    A series, identified by ``keys``, must have rows in exactly (or ``at_least``) the given number of
    ``periods``. Rejected rows are written with a reason to the ``_quarantine`` table under
    ``output_path``, and their count is logged. Raises ``ValueError`` before writing any output if a
    column is missing or, with ``strict``, if a date is invalid.
    """
    raw = open_sales(spark, sales, required_columns(keys))
    rejected = get_rejected_sales(raw, keys)
    if strict:
        invalid_row = rejected.filter(F.col("reason") == "bad_date").first()
        if invalid_row is not None:
            raise ValueError(f"bad sales date in {invalid_row.asDict()}")

    def write_panel() -> DataFrame:
        panel = build_complete_panel(clean_sales(raw, keys), keys, periods, at_least)
        write_panel_csv(panel, output_path)
        return panel

    quarantine_path = f"{output_path}/{QUARANTINE_DIR}"
    panel, rejected_count = run_concurrently(
        spark, write_panel, lambda: save_table(rejected, quarantine_path).count()
    )
    _log.info(
        "wrote the panel to %s; %d rows set aside in %s",
        output_path,
        rejected_count,
        quarantine_path,
    )
    return panel
