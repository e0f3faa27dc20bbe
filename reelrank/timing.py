"""Wall-clock timing of job steps."""

import logging
import time

log = logging.getLogger(__name__)


class Stopwatch:
    """Context manager that records a step's elapsed time in ``seconds`` and logs it on success."""

    def __init__(self, step: str):
        self.step = step
        self.seconds = 0.0

    def __enter__(self) -> "Stopwatch":
        self._started = time.perf_counter()
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.seconds = time.perf_counter() - self._started
        if exc_value is None:
            log.info("%s took %.2f s", self.step, self.seconds)
