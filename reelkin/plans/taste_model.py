"""Storage for the matrix factorization model, and the job that trains it from scratch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from reelkin.operators.log import get_current_ratings
from reelkin.operators.rating_models import MatrixFactorizationModel
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.location import FolderPath, LocationLike
from reelkin.sources.rating_log import read_log
from reelkin.sources.workspace import materialize

_FACTORS_SCHEMA = "bias double, vector array<double>, n_ratings bigint, trained boolean"


@dataclass(frozen=True)
class ModelStore:
    """The tables of a persisted model. ``trained`` is false for rows folded in after training."""

    spark: SparkSession
    folder: FolderPath

    @property
    def users(self) -> KeyedTable:
        """The table of user biases and latent factors."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/users",
            f"user_id string, {_FACTORS_SCHEMA}",
            ["user_id"],
        )

    @property
    def movies(self) -> KeyedTable:
        """The table of movie biases and latent factors."""
        schema = f"movie_id bigint, {_FACTORS_SCHEMA}"
        return KeyedTable(self.spark, f"{self.folder}/movies", schema, ["movie_id"])

    def exists(self) -> bool:
        """Return whether a complete model has been saved."""
        return self._constants.exists()

    def save(self, model: MatrixFactorizationModel) -> None:
        """Overwrite the stored model. Any stream that updates it must be stopped first."""
        self.users.replace(model.users.withColumn("trained", lit(True)))
        self.movies.replace(model.movies.withColumn("trained", lit(True)))
        centroids = pa.array(
            [model.with_cells().centers.tolist()], pa.list_(pa.list_(pa.float64()))
        )
        constants = pa.table(
            {"mean": [model.mean], "scale": [model.scale], "centers": centroids}
        )
        self._constants.replace(self.spark.createDataFrame(constants))

    def load(self) -> MatrixFactorizationModel:
        """Load the stored model, including all folded-in rows."""
        mean, scale, centroids = self._constants.read().first()
        return MatrixFactorizationModel(
            mean, self.users.read(), self.movies.read(), scale, np.array(centroids)
        )

    @property
    def _constants(self) -> KeyedTable:
        schema = "mean double, scale double, centers array<array<double>>"
        return KeyedTable(self.spark, f"{self.folder}/constants", schema, [])


def train_taste_model(
    spark: SparkSession, log: LocationLike, model: FolderPath
) -> None:
    """Train the matrix factorization model on all current ratings in the log and save it."""
    ModelStore(spark, model).save(
        MatrixFactorizationModel.train(
            materialize(get_current_ratings(read_log(spark, log)))
        )
    )
