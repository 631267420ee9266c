"""Pipeline stages around the feature vectors."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeatureStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Copies the vector column to the output column, unchanged.

    It lets a pipeline name its feature column explicitly. ``numFeatures`` is accepted for
    compatibility with pipelines that set it, but it does not change the vectors, so a
    search over it gains nothing and the tuning grids leave it out.
    """

    numFeatures = Param(
        Params._dummy(), "numFeatures", "accepted and ignored; vectors pass unchanged", TypeConverters.toInt
    )

    @keyword_only
    def __init__(self, inputCol: str = "vector", outputCol: str = "features", numFeatures: int = 1 << 18):
        super().__init__()
        self._setDefault(inputCol="vector", outputCol="features", numFeatures=1 << 18)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), F.col(self.getInputCol()))


def vector_parts(dataset: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``size, indices, values`` of a sparse vector column; zero entries stay."""
    stored = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), "v struct<size int, indices array<int>, values array<double>>")
    return dataset.select(*keep, stored["v"].alias("_v")).select(*keep, "_v.size", "_v.indices", "_v.values")
