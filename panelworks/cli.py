"""Command-line interface: `python -m panelworks <job> --input <folder> [--output <folder>]`.

Each job's keyword parameters become its CLI options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from panelworks.catalog import JOBS, Job
from panelworks.errors import JobError
from panelworks.session import build_session
from panelworks.storage.lake import Lake, TableSpec
from panelworks.streaming.runner import TriggerConfig

logger = logging.getLogger(__name__)


def _parse_tags(text: str) -> dict[str, str]:
    return dict(entry.split("=", 1) for entry in text.split(","))


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    writes_output = "output_dir" in parameters
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        help="the folder of the input tables",
    )
    output_help = (
        "the folder to write to"
        if writes_output
        else "store the result under reports/ here instead of showing it"
    )
    parser.add_argument(
        "--output", dest="output_dir", required=writes_output, help=output_help
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, TriggerConfig):
            parser.add_argument(
                "--files-per-batch", type=int, help="the most input files in one batch"
            )
            parser.add_argument(
                "--interval", help="keep running, and look for new files this often"
            )
        elif name == "tags":
            parser.add_argument(
                flag,
                type=_parse_tags,
                help="KEY=VALUE,... to record with each snapshot",
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif name not in ("spark", "input_dir", "output_dir"):
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelworks", description="Turn indicator feeds into forecasting tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        formatter = argparse.RawDescriptionHelpFormatter
        _add_job_arguments(
            subparsers.add_parser(
                name, help=summary, description=description, formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if the job raises `JobError`, and 2 for invalid arguments."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelworks").setLevel(logging.INFO)

    job = JOBS[options["job"]]
    parameters = inspect.signature(job).parameters
    spark = build_session(options["master"])
    options.update(
        spark=spark,
        pace=TriggerConfig(options.get("files_per_batch"), options.get("interval")),
    )
    try:
        result = job(**{name: options[name] for name in parameters})
    except JobError as error:
        logger.error("%s", error)
        return 1

    if options["output_dir"] is None:
        result.show(truncate=60)
    elif "output_dir" not in parameters:
        report_spec = TableSpec(
            f"reports/{options['job']}", result.schema.toDDL(), published=True
        )
        Lake(spark, options["output_dir"]).table(report_spec).replace(result)
    return 0
