"""Label joins and reproducible k-fold splits for the classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import column
from tillhouse.operators.joins import skew_join


@dataclass(frozen=True)
class Fold:
    """A deterministic fold containing the ids where `crc32(str(id)) % folds == remainder`."""

    folds: int
    remainder: int

    def holds(self, id_column: str = "doc_id") -> Column:
        """Return whether the id belongs to this fold. Null ids evaluate to False."""
        checksum = F.crc32(column(id_column).cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder)


def join_labels(
    df: DataFrame, labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Inner join `df` to `labels` on `id`, adding a `label` column of 0 or 1.

    Null labels and null ids are dropped. An id with conflicting labels resolves to 1.
    """
    label = column(label_column).cast("boolean").cast("int")
    valid_labels_df = (
        labels.select(column(id_column), label).toDF("id", "label").dropna()
    )
    return skew_join(
        df,
        valid_labels_df.groupBy("id").agg(F.max("label").alias("label")),
        "id",
        how="inner",
    )
