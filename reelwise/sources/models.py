"""The matrix factorization model and its persistence."""

from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import folders
from reelwise.sources.tables import Tables


def _contains_mllib_model(spark: SparkSession, path: str) -> bool:
    return folders.exists(spark, f"{path}/itemFactors")


@dataclass(frozen=True)
class FactorModel:
    """Latent factor vectors for users and movies. A predicted rating is the dot product of the two.

    ``users`` has ``user_id`` and ``features``; ``movies`` has ``movie_id`` and ``features``.
    ``settings`` records the parameters that produced the factors.
    """

    users: DataFrame
    movies: DataFrame
    settings: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: Tables) -> "FactorModel":
        return cls(tables["user_factors"], tables["movie_factors"])

    @classmethod
    def from_mllib(cls, model: ALSModel) -> "FactorModel":
        return cls(
            model.userFactors.selectExpr("bigint(id) AS user_id", "features"),
            model.itemFactors.selectExpr("bigint(id) AS movie_id", "features"),
            {"rank": model.rank},
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return folders.get_current_version(
            spark, path
        ) is not None or _contains_mllib_model(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``, falling back to MLlib's ``ALSModel`` format."""
        version = folders.get_current_version(spark, path)

        def read_factors(entity: str) -> DataFrame:
            schema = f"{entity}_id bigint, features array<{version.facts.get('precision', 'float')}>"
            return spark.read.schema(schema).parquet(
                f"{version.folder}/{entity}_factors.parquet"
            )

        if version is not None:
            return cls(read_factors("user"), read_factors("movie"), version.facts)
        if _contains_mllib_model(spark, path):
            return cls.from_mllib(ALSModel.load(path))
        raise FileNotFoundError(f"No model has been saved at {path}")

    @property
    def rank(self) -> int:
        """The number of latent factors, or 0 for an empty model with no rank in ``settings``."""
        if "rank" in self.settings:
            return self.settings["rank"]
        first_row = self.movies.selectExpr("size(features)").first()
        return first_row[0] if first_row else 0

    def save(self, path: str, precision: str = "float") -> "FactorModel":
        """Atomically overwrite the model at ``path`` and return the reloaded model.

        ``precision`` is ``"float"`` or ``"double"``. If the write is interrupted, the previous model still loads.
        """
        spark = self.users.sparkSession

        def write_factors(folder: str) -> dict:
            for entity, factors in [("user", self.users), ("movie", self.movies)]:
                output_df = factors.selectExpr(
                    f"{entity}_id", f"cast(features AS array<{precision}>) AS features"
                )
                output_df.write.parquet(
                    f"{folder}/{entity}_factors.parquet", mode="overwrite"
                )
            return self.settings | {"rank": self.rank, "precision": precision}

        folders.publish(spark, path, write_factors)
        return self.load(spark, path)
