"""Run Spark actions concurrently, with a timeout, or with retries."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Maximum attempts per load, and the linear backoff step between attempts.
MAX_ATTEMPTS = 5
PAUSE_SECONDS = 3.0

# Interval between job cancellation requests once a block has timed out.
CANCEL_INTERVAL_SECONDS = 0.1


class IncompleteJob(UserWarning):
    """Warns that a job skipped part of its work after exhausting its retries."""


def run_with_retries(
    action: Callable[[], Any], label: str, tries: int = MAX_ATTEMPTS
) -> Exception | None:
    """Run ``action`` up to ``tries`` times. Return None on success, or the last error if every attempt fails."""
    last_error = None
    for attempt in range(tries):
        time.sleep(attempt * PAUSE_SECONDS)
        try:
            action()
            return None
        except Exception as error:
            log.exception("try %d failed for %s", attempt + 1, label)
            last_error = error
    return last_error


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` once it has run for ``seconds``.

    The block's jobs are tagged, including those started via ``run_concurrently``, so other jobs are unaffected.
    The block runs in the caller's thread and exits before the error is raised, so a cancelled attempt can't
    keep writing while the next one runs.
    """
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(
            CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    previous_interrupt_setting = sc.getLocalProperty("spark.job.interruptOnCancel")
    sc.addJobTag(tag)
    sc.setInterruptOnCancel(True)
    threading.Thread(target=cancel_on_timeout, name=tag, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"cancelled after {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
        sc.setLocalProperty("spark.job.interruptOnCancel", previous_interrupt_setting)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results. Small actions can use cores a large one leaves idle.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
