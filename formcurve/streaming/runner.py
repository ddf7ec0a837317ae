"""Helpers for starting ``foreachBatch`` streaming queries and replaying historical data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.session import run_concurrently
from formcurve.sources.landing import land, stream_landed
from formcurve.sources.warehouse import Warehouse

REPLAY_BATCH_COUNT = 3


def get_landing_dir(warehouse: Warehouse, table_name: str) -> str:
    """Return the landing directory from which streams read a table's input files."""
    return warehouse.path("landing", table_name)


def read_landing_stream(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table's landing directory as a streaming DataFrame."""
    return stream_landed(
        warehouse.spark, table_name, get_landing_dir(warehouse, table_name)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch, resuming from the named checkpoint.

    An interrupted batch is reprocessed, so ``process_batch`` must be idempotent. If ``every`` is a
    trigger interval such as '5 minutes', the query keeps running; otherwise it stops once all
    available data is processed.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path("checkpoints", checkpoint_name)
    ).start()


def start_combined_stream(
    streams: Sequence[tuple[DataFrame, Callable[[DataFrame], object]]],
    warehouse: Warehouse,
    checkpoint_name: str,
    after_batch: Callable[[], object],
    every: str | None = None,
) -> StreamingQuery:
    """Union several streams into one query.

    The rows of each micro-batch are routed to their stream's handler, then ``after_batch`` runs.
    """

    def process_batch(batch_df: DataFrame) -> None:
        def dispatch(stream_index: int) -> None:
            stream_df, handler = streams[stream_index]
            handler(
                batch_df.filter(f"stream_number = {stream_index}").select(
                    *stream_df.columns
                )
            )

        run_concurrently(warehouse.spark, dispatch, range(len(streams)))
        after_batch()

    tagged_dfs = (
        df.selectExpr("*", f"{stream_index} AS stream_number")
        for stream_index, (df, _) in enumerate(streams)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return start(
        reduce(union, tagged_dfs), warehouse, checkpoint_name, process_batch, every
    )


def replay(
    warehouse: Warehouse,
    history: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    arrival_column: str = "pulled_at",
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Backfill a stream's tables by replaying ``history``, keyed by table name, in arrival order.

    Rows are landed in batches of roughly equal size. After each batch, the query resumes from its
    checkpoint and runs until all available data is processed.
    """
    arrival_expr = f"unix_seconds(timestamp({arrival_column}))"
    probabilities = [batch / num_batches for batch in range(1, num_batches)]
    batched_dfs = {}
    for table_name, df in history.items():
        boundaries = df.selectExpr(f"{arrival_expr} AS moment").approxQuantile(
            "moment", probabilities, 0.01
        )
        batch = " + ".join(
            ["0", *(f"int({arrival_expr} > {boundary:.0f})" for boundary in boundaries)]
        )
        batched_dfs[table_name] = df.selectExpr("*", f"{batch} AS wave")
    for batch in range(num_batches):
        for table_name, df in batched_dfs.items():
            land(
                df.filter(f"wave = {batch}"),
                table_name,
                get_landing_dir(warehouse, table_name),
            )
        start_query().awaitTermination()
