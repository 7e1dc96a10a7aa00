"""Console previews for monitoring running jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

COLUMN_WIDTH = 60


def show_counts(df: DataFrame, title: str, num_rows: int) -> None:
    """Print ``title`` and the top ``num_rows`` rows by ``count``."""
    print(title)
    df.orderBy(desc("count"), *df.columns).limit(num_rows).show(num_rows, COLUMN_WIDTH)
