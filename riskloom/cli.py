"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from riskloom.models.config import load_tree
from riskloom.models.stacking import ModelTree
from riskloom.operators.scores import Adjustment
from riskloom.plans.features.store import FeatureSettings
from riskloom.registry import Job, all_jobs
from riskloom.session import build_session


def _adjustment(text: str) -> Adjustment:
    return Adjustment(*map(float, text.split(",")))


def _feature_settings(text: str) -> FeatureSettings:
    return FeatureSettings(**json.loads(text))


# argparse settings by job parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Fraction: {"type": Fraction},
    Sequence[str]: {"nargs": "+"},
    Collection[str]: {"nargs": "*"},
    Sequence[float]: {"nargs": "+", "type": float},
    Adjustment: {"type": _adjustment, "metavar": "THRESHOLD,DECREASE,FLOOR"},
    FeatureSettings: {"type": _feature_settings, "metavar": "JSON_OBJECT"},
    ModelTree: {"type": load_tree, "metavar": "JSON_FILE"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser for ``python -m riskloom JOB ...``, defaulting to the credit-risk jobs."""
    parser = argparse.ArgumentParser(prog="riskloom", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    subparser.add_argument(
        "--output", help="a new folder for the result; by default it is previewed"
    )
    subparser.add_argument(
        "--master", help="for example local[8]; leave out under spark-submit"
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then write its result to Parquet or show a preview."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = job(build_session(f"riskloom {job.__name__}", master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
