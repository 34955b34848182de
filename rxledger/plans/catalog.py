"""Every job by name, for the command line and for callers choosing jobs at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxledger.plans import claim_reports as cr
from rxledger.plans import stores as st
from rxledger.plans import table_jobs as tj
from rxledger.streaming import aggregates as sa
from rxledger.streaming import files as sf
from rxledger.streaming import reversals as sr

Job = Callable[[SparkSession, str], DataFrame]


def _jobs_of(module) -> dict[str, Job]:
    return {name[: -len("_job")]: getattr(module, name) for name in dir(module) if name.endswith("_job")}


JOBS: dict[str, Job] = {}
for _module in (cr, tj, st, sa, sf, sr):
    JOBS.update(_jobs_of(_module))
