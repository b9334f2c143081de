"""Run one job from the command line and save its result.

    spark-submit --py-files folioflow.zip folioflow/cli.py advice_table \
        --tables /data/book --out /data/out/advice
    python -m folioflow.cli --list

Every public function of the ``plans`` modules and the streams'
functions whose first two parameters are ``(spark, tables_dir)`` is a job.  The result
is written as Parquet to ``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from folioflow.plans import advice, allocation, checks, market, nightly, performance, portfolio, signals
from folioflow.streaming import advice as streamed_advice
from folioflow.streaming import alerts, board, closes, silences

_MODULES = (portfolio, advice, allocation, market, checks, signals, performance, nightly)
_STREAMS = (closes.stream_daily_closes, board.stream_quote_board,
            streamed_advice.stream_advice_requests, board.board_refresh_latency, silences.silent_tickers, alerts.stream_loss_alerts)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "tables_dir"]


def jobs() -> dict[str, Callable]:
    """Job name to function, for every job in the package."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    for fn in _STREAMS:
        found[fn.__name__] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, then list the jobs or run one and save its result."""
    parser = argparse.ArgumentParser(prog="folioflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder with one <name>.parquet per input table")
    parser.add_argument("--out", help="where to write the result (must not exist)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    from folioflow.session import build_session

    spark = build_session(master=args.master)
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
