"""Large intermediate tables, written once in the shared folder."""

from pyspark.sql import DataFrame

from clicktrail.session import new_work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet and read again.

    Like a checkpoint this cuts the lineage and outlives executors, but its
    columns are compressed and later steps read only those they need.
    """
    path = f"{new_work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
