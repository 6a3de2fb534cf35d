"""Read a single portal dataset as a DataFrame without ingesting it into a lake."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portal_lake.functions.records import position
from portal_lake.operators.casting import CastResult, cast_rows, quote_identifier
from portal_lake.operators.datasets import describe_datasets
from portal_lake.sources.paging import (
    DEFAULT_PAGING,
    Paging,
    download_rows,
    fetch_descriptors,
)
from portal_lake.sources.portal import PortalClient
from portal_lake.sources.tasks import create_single_row_df


class RemoteDataset:
    """A dataset hosted on a portal. The descriptor is cached, but every Spark action downloads the rows again."""

    def __init__(
        self,
        spark: SparkSession,
        client: PortalClient,
        portal: str,
        dataset_id: str,
        paging: Paging = DEFAULT_PAGING,
    ):
        self._key = create_single_row_df(spark, portal=portal, dataset_id=dataset_id)
        self._client = client
        self._paging = paging

    @cached_property
    def descriptor(self) -> Row:
        """The original ``raw_json`` and the verdict, fields, labels and table name parsed from it."""
        [descriptor_row] = describe_datasets(
            fetch_descriptors(self._key, self._client, readers=1)
        ).collect()
        return descriptor_row

    @property
    def schema(self) -> StructType:
        """The declared columns with their Spark types."""
        if self.descriptor.verdict != "ok":
            raise ValueError(
                f"the descriptor of {self.descriptor.dataset_id} is unusable: {self.descriptor.verdict}"
            )
        return StructType.fromDDL(
            ", ".join(
                f"{quote_identifier(name)} {spark_type}"
                for name, spark_type in self.descriptor.fields
            )
        )

    def text_rows(self) -> DataFrame:
        """Return each row once, with a string column per declared field. Missing values are null."""
        columns = (
            F.get("cells", position(F.col("names"), F.lit(name))).alias(name)
            for name in self.schema.names
        )
        descriptor_df = describe_datasets(
            self._key.withColumn("raw_json", F.lit(self.descriptor.raw_json))
        )
        return download_rows(
            descriptor_df.select(*self._key.columns, "fields"),
            self._client,
            self._paging,
        ).select(*columns)

    def rows(self) -> CastResult:
        """Cast the rows to :attr:`schema`, returning both the valid rows and those that fail to cast."""
        return cast_rows(self.text_rows(), self.schema)
