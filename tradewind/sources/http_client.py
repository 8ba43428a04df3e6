"""The HTTP calls that one task makes to the live weather service."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from queue import SimpleQueue

import pyarrow as pa

from tradewind.model import RESPONSE_SCHEMA, RATE_LIMITED_STATUS
from tradewind.runtime import pickle_module_by_value

try:
    from requests import Session
except ImportError:
    Session = None

pickle_module_by_value(__name__)

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "string": pa.string(),
}


@dataclass(frozen=True)
class HttpClient:
    """How to ask the service. Nothing is retried; after status 429 the connection rests for `pause_seconds`.

    Only the class of an exception is kept, because its text quotes the address and with it the access key.
    """

    url: str
    access_key: str = field(repr=False)
    timeout_seconds: float = 10
    pause_seconds: float = 10
    open_session: Callable[[], Session] = Session

    def __post_init__(self) -> None:
        if self.open_session is None:
            raise ImportError("Live lookups need the package requests.")

    def ask(self, session: Session, q: str, lang: str) -> dict:
        """Make one lookup."""
        answer = {"requested_at": datetime.now(UTC).replace(tzinfo=None)}
        started = time.monotonic()
        try:
            response = session.get(
                self.url,
                params={"q": q, "appid": self.access_key, "lang": lang},
                timeout=self.timeout_seconds,
            )
            answer.update(
                status=response.status_code,
                body=response.content.decode("utf-8", "replace"),
            )
        except Exception as failure:
            answer.update(error=type(failure).__name__)
        answer.update(elapsed_ms=round(1000 * (time.monotonic() - started)))
        if answer.get("status") == RATE_LIMITED_STATUS:
            time.sleep(self.pause_seconds)
        return answer

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch], connections: int
    ) -> Iterator[pa.RecordBatch]:
        """Add the answer columns to batches of requests, over a fixed number of kept-alive connections."""
        idle = SimpleQueue()

        def ask_on_idle_session(q: str, lang: str) -> dict:
            session = idle.get()
            try:
                return self.ask(session, q, lang)
            finally:
                idle.put(session)

        with ExitStack() as sessions, ThreadPoolExecutor(connections) as pool:
            for _ in range(connections):
                idle.put(sessions.enter_context(self.open_session()))
            for batch in batches:
                answers = list(
                    pool.map(
                        ask_on_idle_session,
                        batch["q"].to_pylist(),
                        batch["lang"].to_pylist(),
                    )
                )
                for name, data_type in RESPONSE_SCHEMA.items():
                    values = pa.array(
                        [answer.get(name) for answer in answers],
                        _ARROW_TYPES[data_type],
                    )
                    batch = batch.append_column(name, values)
                yield batch
