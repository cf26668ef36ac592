"""Reconcile the live index after deletes and link table changes, which leave no update timestamp to poll on."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelindex.folders import Folder
from reelindex.functions.columns import lookup
from reelindex.operators import digests
from reelindex.operators.drift import compare_documents
from reelindex.operators.rebuild import build_documents_for_ids
from reelindex.runtime import (
    cached,
    run_concurrently,
    create_local_df,
    stage_as_parquet,
)
from reelindex.schemas import (
    DOCUMENT_SCHEMA,
    DOCUMENT_COLUMNS,
    INT,
    LONG,
    STRING,
    build_schema,
)
from reelindex.sinks.keyed_table import DELETED, document_table
from reelindex.sinks.tables import BatchLog
from reelindex.sources.catalogue import Catalogue

log = logging.getLogger(__name__)

REPAIR_ACTIONS = {"missing": "insert", "stale": "replace", "orphan": "delete"}
REPAIR_SCHEMA = build_schema(build_schema(run=INT, action=STRING), DOCUMENT_SCHEMA)
REPORT_SCHEMA = build_schema(
    run=INT,
    ranges=LONG,
    ranges_compared=LONG,
    ranges_rebuilt=LONG,
    films_rebuilt=LONG,
    repairs=LONG,
)


class Reconciler:
    """Reconciles a stored index with the catalogue. No other job may write to the index concurrently.

    Under ``state_dir``, ``repairs`` logs each run's writes and ``reports`` holds one row per completed run.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        state_dir: str,
        films_per_range: int = digests.FILMS_PER_RANGE,
    ):
        self.spark = spark
        self.films_per_range = films_per_range
        self.index = document_table(spark, index_dir)
        self.repairs = BatchLog(spark, f"{state_dir}/repairs", REPAIR_SCHEMA)
        self.reports = BatchLog(spark, f"{state_dir}/reports", REPORT_SCHEMA)

    def run(self, catalogue: Catalogue) -> Row:
        """Rebuild the id ranges with mismatched digests, repair the documents that differ, and return the report.

        Arrays are compared as sets, and matching documents are left unchanged. Repairs are committed atomically,
        so a failed run leaves the previous index readable and the next run detects the same differences.
        """
        run_id = 1 + len(Folder(self.spark, self.repairs.path).matches("batch_id=*"))
        stored = self.index.read()
        prefix_bits = digests.range_prefix_bits(
            catalogue.films.count(), self.films_per_range
        )
        merkle_trees = run_concurrently(
            self.spark,
            lambda: digests.build_merkle_tree(
                digests.compute_document_digests(stored), prefix_bits
            ),
            lambda: digests.build_merkle_tree(
                digests.compute_catalogue_digests(catalogue), prefix_bits
            ),
        )
        tree_diff = digests.compare_trees(*merkle_trees)
        with cached(tree_diff.within(catalogue.films.select("id"))) as film_ids:
            rebuilt = stage_as_parquet(build_documents_for_ids(catalogue, film_ids))

        repairs = self.repairs.append(
            _compute_repairs(tree_diff.within(stored), rebuilt).withColumn(
                "run", F.lit(run_id)
            ),
            run_id,
        )
        if repair_count := repairs.count():
            self.index.merge(
                repairs.select(
                    *DOCUMENT_COLUMNS, (F.col("action") == "delete").alias(DELETED)
                )
            )
        range_counts = [2**prefix_bits, tree_diff.compared, tree_diff.ranges.count()]
        report = Row(*REPORT_SCHEMA.names)(
            run_id, *range_counts, rebuilt.count(), repair_count
        )
        self.reports.append(
            create_local_df(self.spark, [report], REPORT_SCHEMA), run_id
        )
        log.info("reconciled: %s", report.asDict())
        return report


def _compute_repairs(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    mismatches = compare_documents(stored, rebuilt, with_rebuilt=True)
    return mismatches.select(
        lookup(REPAIR_ACTIONS, "status").alias("action"), *DOCUMENT_COLUMNS
    )
