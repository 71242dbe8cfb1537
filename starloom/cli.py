"""Command-line interface: `python -m starloom JOB ARGUMENTS`, with one subcommand per batch job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass

from starloom.catalog.layout import build_layout
from starloom.catalog.revisions import revise_layout
from starloom.jobs import (
    astrometry,
    calibrate,
    extract,
    publish,
    reference_catalogs,
    register,
    resume,
    validate,
)
from starloom.plans.session import session_builder

JOBS = (
    build_layout,
    revise_layout,
    validate.validate_images,
    validate.validate_catalogs,
    extract.extract_catalogs,
    extract.extract_full_catalogs,
    calibrate.calibrate_images,
    calibrate.calibrate_catalogs,
    astrometry.solve_images,
    astrometry.solve_catalogs,
    astrometry.solve_image_headers,
    astrometry.solve_catalog_headers,
    astrometry.export_joint_solution,
    astrometry.place_detections,
    resume.calibrate_in_batches,
    reference_catalogs.write_region_catalogs,
    reference_catalogs.convert_star_lists,
    register.export_solutions,
    register.apply_solutions,
    publish.publish_catalog,
    publish.publish_objects,
    publish.publish_coadd,
    publish.publish_coverage,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in a Spark session configured by spark-submit or the environment."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Sky catalogue and image calibration jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        _add_parameters(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    parsed_args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    job = parsed_args["job"]
    job_kwargs = _build_kwargs(_get_parameters(job)[1:], parsed_args)
    job(session_builder(f"starloom {job.__name__}").getOrCreate(), **job_kwargs)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument for each job parameter after the session, expanding dataclasses into argument groups."""
    subparser.set_defaults(job=job)
    for parameter in _get_parameters(job)[1:]:
        if is_dataclass(parameter.annotation):
            group = subparser.add_argument_group(
                parameter.name, inspect.getdoc(parameter.annotation)
            )
            for field in _get_parameters(parameter.annotation):
                _declare_argument(group.add_argument, field)
        else:
            _declare_argument(subparser.add_argument, parameter)


def _declare_argument(add_argument: Callable, parameter: inspect.Parameter) -> None:
    """Register a parameter as an option if it has a default, otherwise as a positional argument."""
    arg_type = {int: int, int | None: int, float: float}.get(parameter.annotation, str)
    if parameter.default is inspect.Parameter.empty:
        add_argument(parameter.name, type=arg_type)
    else:
        add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=arg_type,
            default=parameter.default,
        )


def _build_kwargs(
    parameters: Sequence[inspect.Parameter], parsed_args: Mapping[str, object]
) -> dict[str, object]:
    """Map each parameter to its parsed value, building dataclass instances from their argument groups."""
    kwargs = {}
    for parameter in parameters:
        name = parameter.name
        param_type = parameter.annotation
        kwargs[name] = (
            param_type(**_build_kwargs(_get_parameters(param_type), parsed_args))
            if is_dataclass(param_type)
            else parsed_args[name]
        )
    return kwargs
