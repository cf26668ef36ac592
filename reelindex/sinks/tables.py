"""Writers for plain Parquet tables: full overwrites for batch jobs and appends for streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelindex.folders import Folder
from reelindex.runtime import COMPRESSION
from reelindex.schemas import enforce_schema


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so downstream actions do not recompute ``df``."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BatchLog:
    """An append-only table partitioned by micro-batch. A replayed batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        Folder(spark, path).make(".")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame over the written files."""
        return write_table(
            enforce_schema(df, self.schema, self.path),
            f"{self.path}/batch_id={batch_id}",
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
