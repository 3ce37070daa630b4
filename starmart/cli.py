"""The command line: ``python -m starmart <command>``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import Job, jobs
from starmart.operators.tables import count_rows_by_table
from starmart.plans import batch
from starmart.plans.staging import Staging
from starmart.plans.star import Star
from starmart.plans.warehouse import Warehouse
from starmart.quality.constraints import check_star_constraints
from starmart.reports import dashboard, publishing
from starmart.reports.kpis import KPIS
from starmart.scratch import scratch_scope
from starmart.session import build_session
from starmart.sources.raw import RawSources
from starmart.synthetic.defects import corrupt_sources
from starmart.synthetic.generator import SEED, Sizes, SyntheticBank


def _generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write an invented bank's six raw sources as CSV."""
    raw = SyntheticBank(spark, Sizes().scaled(args.scale), args.seed).sources()
    if not args.clean:
        raw = corrupt_sources(raw, seed=args.seed).sources
    raw.export_csv(args.csv_dir)
    return count_rows_by_table(raw.tables())


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage raw CSV sources and load the warehouse."""
    return batch.rebuild_warehouse(
        spark,
        args.csv_dir,
        args.target_dir,
        args.database,
        args.kpis,
        **_csv_options(args),
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Only turn raw CSV sources into the staging outputs."""
    raw = RawSources.from_csv(spark, args.csv_dir, **_csv_options(args))
    return batch.stage(raw, Staging(spark, args.staging_dir))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Only replace the warehouse from finished staging outputs."""
    warehouse = Warehouse(spark, args.warehouse_dir, args.database)
    return batch.load(Staging(spark, args.staging_dir), warehouse, args.kpis)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the seven KPIs of a stored warehouse."""
    return publishing.publish_kpis(
        spark, Star.read(spark, args.warehouse_dir), args.report_dir
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the dashboard figures of one year of a stored warehouse."""
    return dashboard.build_dashboard_page(
        spark, Star.read(spark, args.warehouse_dir), args.year
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the KPIs of a stored warehouse with those of a copy."""
    source = Star.read(spark, args.warehouse_dir)
    copy = Star.read(spark, args.copy_dir)
    return publishing.compare_kpis(spark, source, {"copy": copy})


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Test the primary and foreign keys of a stored warehouse."""
    return check_star_constraints(spark, Star.read(spark, args.warehouse_dir))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a SQL query over a stored warehouse."""
    return Warehouse(spark, args.warehouse_dir, args.database).sql(
        args.query, args.between
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs on a folder of raw Parquet tables."""
    job = jobs()[args.job]
    options = {name: _parse_job_option(job, name, text) for name, text in args.set}
    return job(spark, args.source_dir, **options)


def _csv_options(args: argparse.Namespace) -> dict[str, object]:
    return {"multiline": not args.single_line, "null_words": args.null_word}


def _parse_job_option(job: Job, name: str, text: str) -> object:
    """Read an option's value as the type of the job's default for it."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{job.__name__} has no option {name}")
    match parameter.default:
        case None:
            return text
        case date():
            return date.fromisoformat(text)
        case (date(), *_):
            return [date.fromisoformat(day) for day in text.split(",")]
        case default:
            return type(default)(text)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each leaves its function in ``handler``."""
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "NAME=VALUE"}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit gives one")
    common.add_argument("--conf", help="a Spark setting", **pairs)
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="starmart")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    def command(handler, *positionals: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=handler.__doc__, parents=[common])
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    generate = command(_generate, "csv_dir")
    generate.add_argument(
        "--scale", type=float, default=1.0, help="1 is 60,000 transactions"
    )
    generate.add_argument("--seed", type=int, default=SEED)
    generate.add_argument("--clean", action="store_true", help="inject no defects")
    build = command(_build, "csv_dir", "target_dir")
    stage = command(_stage, "csv_dir", "staging_dir")
    load = command(_load, "staging_dir", "warehouse_dir")
    command(_report, "warehouse_dir", "report_dir")
    command(_dashboard, "warehouse_dir").add_argument("year", type=int)
    command(_verify, "warehouse_dir", "copy_dir")
    command(_check, "warehouse_dir")
    sql = command(_sql, "warehouse_dir", "query")
    days = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
    sql.add_argument("--between", help="read only the facts of these days", **days)
    run = command(_run)
    run.add_argument("job", choices=sorted(jobs()), metavar="job")
    run.add_argument("source_dir")
    run.add_argument("--set", help="an option of the job, such as year=2024", **pairs)
    for reader in (build, stage):
        reader.add_argument(
            "--single-line", action="store_true", help="no value has a line break"
        )
        reader.add_argument(
            "--null-word", action="append", default=[], help="text that means null"
        )
    for loader in (build, load):
        loader.add_argument(
            "--kpis", action="store_const", const=KPIS, help="store the KPIs too"
        )
    for catalog_user in (build, load, sql):
        catalog_user.add_argument(
            "--database", help="the warehouse's name in the catalog"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    with build_session(args.master, dict(args.conf)) as spark, scratch_scope(spark):
        result = args.handler(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
