"""Command line: list the jobs, or run one on a folder of tables."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from carestrata import plans
from carestrata.session import build_session
from carestrata.sources.workspace import Workspace
from carestrata.streaming import jobs as streams


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that the batch and streaming modules export in ``__all__``, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in (*modules, streams)
        for name in getattr(module, "__all__", ())
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out-dir",
            help="folder for the job's outputs; its result goes to results/JOB there",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has chosen one"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.default is param.empty:
                subparser.add_argument(flag, required=True)
            elif param.name != "out_dir":
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(flag, type=arg_type, default=param.default)
        subparser.set_defaults(job=job)
    return parser


def main(
    arguments: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job, write its result if an output directory is set, and show the first rows."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(arguments))
    job = options["job"]
    spark = build_session(options["master"])
    result_df = job(
        spark,
        **{name: options[name] for name in list(inspect.signature(job).parameters)[1:]},
    )
    if options["out_dir"]:
        result_df = Workspace.open(spark, options["out_dir"]).write_table(
            f"results/{job.__name__}", result_df
        )
    result_df.show(truncate=60)
