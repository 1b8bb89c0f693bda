"""Run tests in parallel across worker processes, each with its own Spark session.

On small inputs, Spark's runtime is dominated by single-threaded query planning. Use `--workers 1` to run serially.
"""

from __future__ import annotations

import multiprocessing
import os
import sys
from dataclasses import dataclass
from itertools import chain, pairwise
from multiprocessing.connection import Connection, wait
from multiprocessing.sharedctypes import Synchronized

import pytest


def run_in_workers(session: pytest.Session, num_workers: int) -> None:
    """Launch pytest in each worker process and log the workers' test reports in this session."""
    context = multiprocessing.get_context("spawn")
    config = session.config
    claimed_count, workers = context.Value("i", 0), {}
    for _ in range(num_workers):
        receiver, sender = context.Pipe(duplex=False)
        plugin = WorkerPlugin(claimed_count, sender)
        workers[receiver] = context.Process(
            target=plugin.run, args=config.invocation_params.args, daemon=True
        )
        workers[receiver].start()
        sender.close()

    while workers:
        for receiver in wait(list(workers)):
            try:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=receiver.recv()
                )
            except EOFError:
                workers[receiver].join()
                if workers.pop(receiver).exitcode:
                    raise session.Failed("a test process broke off") from None
            else:
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                raise session.Failed(session.shouldfail)


@dataclass(eq=False)
class WorkerPlugin:
    """Pytest plugin that claims tests via the shared `taken` counter, runs them and sends reports to the parent."""

    taken: Synchronized
    sender: Connection

    def run(self, *args: str) -> None:
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
        exit_code = pytest.main(list(args), plugins=[self])
        sys.exit(exit_code not in (pytest.ExitCode.OK, pytest.ExitCode.TESTS_FAILED))

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        def claim_next_item() -> pytest.Item | None:
            with self.taken.get_lock():
                self.taken.value += 1
                return (
                    session.items[self.taken.value - 1]
                    if self.taken.value <= len(session.items)
                    else None
                )

        self.config = session.config
        for item, next_item in pairwise(chain(iter(claim_next_item, None), [None])):
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
        return True

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        self.sender.send(
            self.config.hook.pytest_report_to_serializable(
                config=self.config, report=report
            )
        )
