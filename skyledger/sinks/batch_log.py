"""An append-only Parquet table for streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import storage


class BatchLog:
    """Stores each micro-batch in its own directory, so a retry overwrites the earlier attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        storage.make_folder(spark, path)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        batch_path = f"{self.path}/batch={batch_id}"
        batch_df.select(*self.schema.names).write.parquet(batch_path, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return storage.read_parquet(self.spark, self.schema, self.path).select(
            *self.schema.names
        )
