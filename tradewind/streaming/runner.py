"""Start, monitor and stop streaming queries that write their micro-batches with `foreachBatch`."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradewind.deployment import DEFAULT_CADENCE_SECONDS
from tradewind.sources.destinations import stream_load_id
from tradewind.workspace import Workspace

_POLL_SECONDS = 0.2

BatchWriter = Callable[[DataFrame, str], None]


def get_checkpoint_path(workspace: Workspace, name: str) -> str:
    return workspace.path("checkpoints", name)


@dataclass(frozen=True)
class Stream:
    """A named stream with its own checkpoint in the workspace.

    `write` receives each micro-batch with a load id. The id is stable when Spark replays the batch after a crash
    and is otherwise unique, even when a new checkpoint resets the batch ids.
    """

    workspace: Workspace
    name: str
    rows: DataFrame
    write: BatchWriter
    output_mode: str = "append"
    cadence_seconds: int = DEFAULT_CADENCE_SECONDS


def run_streams(
    streams: Sequence[Stream],
    bounded: bool = True,
    until: Callable[[Sequence[StreamingQuery]], bool] = lambda queries: False,
) -> None:
    """Run streams concurrently: over the available data if `bounded`, else on their triggers until `until` is true.

    If a stream fails, or an unbounded one terminates, the others are stopped. Writer exceptions are raised unwrapped.
    """
    queries, errors = [], []
    try:
        for stream in streams:
            queries.append(_start_stream(stream, bounded, errors))
        active_queries = queries
        while (
            active_queries
            and (bounded or len(active_queries) == len(queries))
            and not until(queries)
        ):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        for query in queries:
            query.stop()


def _start_stream(
    stream: Stream, bounded: bool, errors: list[Exception]
) -> StreamingQuery:
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            stream.write(batch_df, stream_load_id(query_id_future.result(), batch_id))
        except Exception as error:
            errors.append(error)
            raise

    trigger = (
        {"availableNow": True}
        if bounded
        else {"processingTime": f"{stream.cadence_seconds} seconds"}
    )
    query = (
        stream.rows.writeStream.queryName(stream.workspace.qualified(stream.name))
        .outputMode(stream.output_mode)
        .option(
            "checkpointLocation", get_checkpoint_path(stream.workspace, stream.name)
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    query_id_future.set_result(query.id)
    return query
