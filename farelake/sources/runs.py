"""Pages of fetch runs, landed as they came: each run has its own partition.

Successive runs ask for the same routes and dates again. Their pages never replace each
other, and a run that is delivered again, or after it stopped halfway, adds only what is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.layers import append_rows, partition_folder, read_layer, table_exists

PAGE_COLUMNS = "route string, departure_date date, page int, request_id bigint, response_id bigint, received_at timestamp, body string"
PAGE_KEY = ["run_id", "route", "departure_date", "page"]
ANSWER = ("route", "departure_date", "page", "received_at", "response_id")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every landed answer with its run."""
    return read_layer(spark, path, schema=f"{PAGE_COLUMNS}, run_id string")


def land_run(pages: DataFrame, path: str, run_id: str, answer: tuple[str, ...] = ANSWER) -> None:
    """Add the answers of one run that the table at ``path`` lacks; ``answer`` names what tells two of them apart.

    Only the run's own partition is read. Texts are kept as they are, even if null or broken.
    """
    spark, columns = pages.sparkSession, [part.split()[0] for part in PAGE_COLUMNS.split(", ")]
    folder = partition_folder(path, "run_id", run_id)
    if table_exists(spark, folder):
        held = read_layer(spark, folder).select(*[F.col(c).alias(f"held_{c}") for c in answer])
        pages = pages.join(held, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in answer]), "left_anti")
    append_rows(pages.select(*columns), folder)


def latest_pages(runs: DataFrame) -> DataFrame:
    """One row for each run, route, departure date and page: the run's latest answer, ties to the larger response id."""
    rest = F.struct("received_at", "response_id", "request_id", "body")
    return runs.groupBy(*PAGE_KEY).agg(F.max_by(rest, F.struct("received_at", "response_id")).alias("last")).select(*PAGE_KEY, "last.*")
