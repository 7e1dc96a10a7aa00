"""Document database access through the MongoDB Connector for Spark (version 10 or later).

The connector is not bundled. It takes the server's address from the option ``connection.uri`` or
from the session's ``spark.mongodb.read.connection.uri`` and ``spark.mongodb.write.connection.uri``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtally.sources.documents import to_raw_documents
from tagtally.sources.tables import LIST_COLUMNS


@dataclass(frozen=True)
class DocumentStore:
    """A handle to one ``database``. ``options`` are passed to the connector unchanged.

    ``names`` overrides the jobs' default collection names.
    """

    spark: SparkSession
    database: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "mongodb"
    names: Mapping[str, str] = field(default_factory=dict)

    def options_for(self, collection: str) -> dict[str, str]:
        return {**self.options, "database": self.database, "collection": collection}

    def raw_documents(self, collection: str) -> DataFrame:
        """Read each document's three list fields as a JSON payload, regardless of their types.

        A server-side projection drops all other fields and nests these three under ``payload``,
        which the connector serializes to JSON because the schema declares it as a string.
        """
        projection = [
            {"$project": {"payload": {name: f"${name}" for name in LIST_COLUMNS}}}
        ]
        return to_raw_documents(
            self.spark.read.format(self.connector)
            .schema("payload string")
            .options(**self.options_for(collection))
            .option("aggregation.pipeline", json.dumps(projection))
            .load()
        )


@dataclass(frozen=True)
class Collection:
    """A result collection with one document per key. The ``keys`` fields should be indexed."""

    store: DocumentStore
    name: str
    schema: str
    keys: Sequence[str]

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert ``rows`` using bulk writes from each task.

        The rows hold totals, not increments, so replaying a ``batch`` is idempotent.
        """
        (
            rows.to(StructType.fromDDL(self.schema))
            .write.format(self.store.connector)
            .mode("append")
            .options(**self.store.options_for(self.name))
            .options(operationType="replace", upsertDocument="true")
            .option("idFieldList", ",".join(self.keys))
            .save()
        )

    def read(self) -> DataFrame:
        reader = self.store.spark.read.format(self.store.connector).schema(self.schema)
        return reader.options(**self.store.options_for(self.name)).load()
