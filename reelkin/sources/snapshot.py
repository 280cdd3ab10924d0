"""A read-only snapshot of the service: a directory with one Parquet table per service table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelkin import schemas
from reelkin.sources.location import FolderPath, Location
from reelkin.sources.tables import read_catalog


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables in ``folder``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: FolderPath

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def feed(self, table_name: str) -> Location:
        """Return a table as a streaming source. Spark streams a single file only through a glob."""
        return Location(f"{self.folder}/{{{table_name}.parquet}}")

    @property
    def ratings(self) -> DataFrame:
        """The append-only rating log."""
        return self._read("ratings", schemas.RATINGS)

    @property
    def movies(self) -> DataFrame:
        """The movie catalog."""
        return read_catalog(self.spark, self.path("movies"))

    @property
    def stored_lists(self) -> DataFrame:
        """The recommendation lists that the service currently serves."""
        return self._read("stored_lists", schemas.STORED_LISTS)

    @property
    def requests(self) -> DataFrame:
        """The read requests received by the web service."""
        return self._read("api_requests", schemas.REQUESTS)

    @property
    def posts(self) -> DataFrame:
        """Ratings posted to the web service that are not yet in the log."""
        return self._read("rating_posts", schemas.POSTS)

    @property
    def messages(self) -> DataFrame:
        """The messages from the rating topic."""
        return self._read("rating_messages", schemas.MESSAGES)

    @property
    def documents(self) -> DataFrame:
        """The legacy schemaless rating collection."""
        return self._read("rating_documents", schemas.DOCUMENTS)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return Location(self.path(table_name)).read(self.spark, schema)
