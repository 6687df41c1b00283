"""Console previews of reports and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, n: int = 20, truncate: bool = False) -> StreamingQuery | None:
    """Print the first ``n`` rows of a batch DataFrame, or start a console sink for a stream."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", str(n)).option("truncate", str(truncate).lower()).start()
    df.show(n, truncate=truncate)
    return None
