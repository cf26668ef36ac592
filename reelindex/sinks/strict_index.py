"""A schema-enforced index of raw JSON submissions from other writers, with quarantine and additive schema migration."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from reelindex.folders import Pointer
from reelindex.operators import validation
from reelindex.operators.history import ARRIVAL_ORDER
from reelindex.operators.ordering import latest_per_key
from reelindex.runtime import cached, run_concurrently, stage_as_parquet
from reelindex.schemas import (
    DOCUMENT_SCHEMA,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    SchemaError,
    build_schema,
    require_columns,
)
from reelindex.sinks.keyed_table import KeyedTable

# A document's source submission, and whether it was recovered from quarantine. Submitters cannot set these fields.
PROVENANCE_SCHEMA = build_schema(
    submission_id=LONG, received_at=TIMESTAMP, recovered=BooleanType()
)
QUARANTINE_SCHEMA = build_schema(TABLE_SCHEMAS["raw_documents"], verdict=STRING)


@dataclass(frozen=True)
class Generation:
    """The tables for one schema version: ``documents`` with ``PROVENANCE_SCHEMA`` columns, and rejected submissions."""

    schema: StructType
    documents: KeyedTable
    quarantine: KeyedTable

    def winners(self, validated: DataFrame, recovered: bool) -> DataFrame:
        """Return the latest valid submission per id, unless the stored document came from one at least as recent."""
        arrival_order = F.struct(*ARRIVAL_ORDER)
        stored = (
            self.documents.read()
            .dropna(subset="submission_id")
            .select("id", arrival_order.alias("stored"))
        )
        latest = latest_per_key(
            validation.select_accepted(validated), ["id"], ARRIVAL_ORDER
        ).join(stored, "id", "left")
        upserts = latest.filter(F.isnull("stored") | (arrival_order > F.col("stored")))
        return upserts.drop("stored").withColumn("recovered", F.lit(recovered))

    def load(self, submissions: DataFrame) -> None:
        """Quarantine submissions that fail schema validation and upsert the rest. Loading is idempotent."""
        with cached(validation.with_verdicts(submissions, self.schema)) as validated:
            run_concurrently(
                submissions.sparkSession,
                lambda: self.quarantine.merge(validation.select_rejected(validated)),
                lambda: self.documents.merge(self.winners(validated, recovered=False)),
            )


class StrictIndex:
    """A schema-enforced document index with atomic migrations.

    A migration writes a new generation alongside the live one before switching over, so a failure at any point is
    safe. Only one writer at a time is supported. Previous generations are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pointer = Pointer(spark, path)

    def exists(self) -> bool:
        return self._pointer.read() is not None

    def live(self) -> Generation:
        if not (pointer_json := self._pointer.read()):
            raise FileNotFoundError(f"no index is stored in {self.path}")
        name, schema = json.loads(pointer_json)
        return self._generation(name, StructType.fromJson(schema))

    def create(
        self, documents: DataFrame, submissions: DataFrame | None = None
    ) -> None:
        """Seed the index with ``documents``, then load ``submissions``. Any valid submission overrides a seed row."""
        with self._next_generation(DOCUMENT_SCHEMA) as target:
            target.documents.replace(
                documents.withColumn("recovered", F.lit(False)).to(
                    target.documents.schema
                )
            )
            if submissions is not None:
                target.load(submissions)

    def migrate(
        self, new_fields: StructType, backfill: DataFrame | None = None
    ) -> None:
        """Add top-level fields and revalidate quarantined submissions against the extended schema.

        Submissions that now pass are upserted unless a later one is already stored. Nulls are then filled from the
        columns of ``backfill``, which must have one row per ``id``. Fields already in the schema are allowed but must
        keep their type, so the migration is idempotent.
        """
        source = self.live()
        schema = build_schema(
            source.schema,
            StructType(
                [field for field in new_fields if field.name not in source.schema.names]
            ),
        )
        require_columns(schema, new_fields, "the added fields")
        if unsupported := [
            field.name
            for field in schema[len(DOCUMENT_SCHEMA) :]
            if field.dataType not in validation.ADDABLE_TYPES
        ]:
            raise SchemaError(
                f"submissions can't be checked against the types of {unsupported}"
            )
        if len(
            {name.lower() for name in build_schema(schema, PROVENANCE_SCHEMA).names}
        ) < len(schema) + len(PROVENANCE_SCHEMA):
            raise SchemaError(
                f"the added fields {new_fields.names} clash with those of the index"
            )

        with cached(
            validation.with_verdicts(source.quarantine.read().drop("verdict"), schema)
        ) as validated:
            recovered = stage_as_parquet(source.winners(validated, recovered=True))
            unchanged = source.documents.read().join(
                recovered.select("id"), "id", "left_anti"
            )
            documents = unchanged.unionByName(recovered, allowMissingColumns=True)
            if backfill is not None:
                fill_exprs = {
                    name: F.coalesce(name, F.col("_fill")[name])
                    for name in backfill.drop("id").columns
                }
                fill_values = backfill.select(
                    "id", F.struct(*fill_exprs).alias("_fill")
                )
                documents = documents.join(fill_values, "id", "left").withColumns(
                    fill_exprs
                )
            with self._next_generation(schema) as target:
                target.documents.replace(documents.to(target.documents.schema))
                target.quarantine.replace(validation.select_rejected(validated))

    @contextmanager
    def _next_generation(self, schema: StructType) -> Iterator[Generation]:
        """Yield an empty generation and make it live if the ``with`` block succeeds."""
        name = f"generation-{uuid.uuid4().hex}"
        yield self._generation(name, schema)
        self._pointer.move(json.dumps([name, schema.jsonValue()]))

    def _generation(self, name: str, schema: StructType) -> Generation:
        return Generation(
            schema,
            KeyedTable(
                self.spark,
                f"{self.path}/{name}/index",
                build_schema(schema, PROVENANCE_SCHEMA),
                ["id"],
            ),
            KeyedTable(
                self.spark,
                f"{self.path}/{name}/quarantine",
                QUARANTINE_SCHEMA,
                ["submission_id"],
            ),
        )
