"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from comove.catalog import get_all_queries
from comove.errors import SetupError, WriteConflict
from comove.jobs.bar_store import run_bar_merge
from comove.jobs.build import Pair, run_panel_build
from comove.jobs.cross_panel import run_cross_panel
from comove.jobs.dashboard import Dashboard, run_dashboard, run_dashboard_page
from comove.jobs.explore import run_exploration
from comove.jobs.ingest import run_ingest, run_panel_from_downloads, run_quarantine
from comove.jobs.price_store import PriceStore
from comove.jobs.publication import RETAINED_VERSIONS, run_publication
from comove.jobs.refetch import run_refetch_plan
from comove.jobs.refresh import run_refresh
from comove.jobs.reports import format_table
from comove.jobs.retention import RETAINED_REFRESHES, run_retention
from comove.jobs.validation import run_validation
from comove.jobs.vintages import VintageStore
from comove.models.composite import run_composites
from comove.models.direction import run_direction_classifier
from comove.models.nowcast import run_nowcast
from comove.models.ranges import run_range_forecast
from comove.models.segments import run_segmentation
from comove.plans.dashboard import CHARTS
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig
from comove.session import get_session
from comove.sources.feeds import INDICATOR_FEED, PRICE_FEED
from comove.sources.landing import FORMATS, LandingZone
from comove.sources.table import publish
from comove.streaming.alerts import start_band_alerts_stream
from comove.streaming.batches import follow
from comove.streaming.boards import INDICATOR_CARDS, QUOTE_BOARD
from comove.streaming.health import start_feed_health_stream
from comove.streaming.months import start_monthly_bars_stream
from comove.streaming.panel import start_panel_stream
from comove.streaming.requests import start_answers_stream

log = logging.getLogger("comove")

CommandHandler = Callable[[LandingZone, Namespace], object]

# Jobs that only need the landing tables and an output path.
_SIMPLE_JOBS: dict[str, tuple[Callable[[LandingZone, str], object], str]] = {
    "ingest-prices": (
        lambda landing, output: run_ingest(landing, output, PRICE_FEED),
        "load raw price files",
    ),
    "ingest-indicators": (
        lambda landing, output: run_ingest(landing, output, INDICATOR_FEED),
        "load raw JSON replies",
    ),
    "quarantine": (run_quarantine, "list what the loaders reject, without loading"),
    "validate": (run_validation, "publish the faulty daily prices"),
    "merge-bars": (run_bar_merge, "merge newly landed files into the stored bars"),
    "plan-refetch": (run_refetch_plan, "publish the date ranges to download again"),
    "cross-panel": (
        run_cross_panel,
        "compare every indicator with every symbol of its market",
    ),
    "composites": (run_composites, "publish one composite indicator per market"),
    "segments": (
        run_segmentation,
        "sort the pairs into types and publish their centres",
    ),
    "train-nowcast": (run_nowcast, "learn indicator changes from prices"),
    "train-ranges": (run_range_forecast, "learn next month's price range"),
    "train-direction": (
        run_direction_classifier,
        "learn the odds of a rise next month",
    ),
}

_STREAM_JOBS = (
    "price-store",
    "vintages",
    "bars",
    "panel",
    "alerts",
    "quotes",
    "cards",
    "health",
    "requests",
)


def _parse_panel_rules(args: Namespace) -> PanelConfig:
    return PanelConfig(args.start, args.window, args.min_periods, args.fill)


def _parse_pair(args: Namespace) -> Pair | None:
    return tuple(args.pair) if args.pair else args.pair_id


def _build(landing: LandingZone, args: Namespace) -> None:
    run_panel_build(landing, args.output, _parse_panel_rules(args), _parse_pair(args))


def _handle_refresh(landing: LandingZone, args: Namespace) -> None:
    run_refresh(
        landing, args.output, _parse_panel_rules(args), args.as_of, _parse_pair(args)
    )


def _handle_explore(landing: LandingZone, args: Namespace) -> None:
    profile = run_exploration(landing, args.output, _parse_panel_rules(args))
    log.info("%s", format_table(profile.columns, profile.collect()))


def _handle_panel_from_downloads(landing: LandingZone, args: Namespace) -> None:
    run_panel_from_downloads(landing, args.output, _parse_panel_rules(args))


def _handle_publish(landing: LandingZone, args: Namespace) -> None:
    run_publication(landing, args.output, args.as_of, args.keep)


def _handle_retention(landing: LandingZone, args: Namespace) -> None:
    savings = run_retention(landing, args.output, args.keep).groupBy("feed").sum()
    log.info("%s", format_table(savings.columns, savings.collect()))


def _handle_view(landing: LandingZone, args: Namespace) -> None:
    ranges = {
        chart: month_range
        for chart in CHARTS
        if (month_range := getattr(args, f"{chart}_range"))
    }
    run_dashboard_page(
        Dashboard(landing.spark, args.panel), args.output, args.range, ranges
    )


def _handle_dashboard(landing: LandingZone, args: Namespace) -> None:
    landing.require("view_requests")
    run_dashboard(args.panel, landing.read("view_requests"), args.output)


def _start_stream(landing: LandingZone, args: Namespace) -> StreamingQuery:
    read_stream = partial(follow, landing, files_per_batch=args.files_per_batch)
    output = args.output
    interval = args.every
    rules = _parse_panel_rules(args)
    match args.job:
        case "price-store":
            return PriceStore(landing.spark, output).follow(
                read_stream("prices"), interval
            )
        case "vintages":
            return VintageStore(landing.spark, output).follow(
                read_stream("indicators"), interval
            )
        case "bars":
            return start_monthly_bars_stream(
                read_stream("prices"), output, interval, rules.start
            )
        case "panel":
            return start_panel_stream(
                landing.pairs(),
                read_stream("indicators"),
                read_stream("prices"),
                output,
                interval,
                rules,
            )
        case "alerts":
            return start_band_alerts_stream(
                landing.pairs(),
                read_stream("indicators"),
                landing.prices(),
                output,
                interval,
                rules,
            )
        case "quotes":
            return QUOTE_BOARD.keep(read_stream("price_files"), output, interval)
        case "cards":
            return INDICATOR_CARDS.keep(
                read_stream("indicator_responses"), output, interval
            )
        case "health":
            return start_feed_health_stream(
                read_stream("indicators"), read_stream("prices"), output, interval
            )
        case "requests" if args.panel:
            return start_answers_stream(
                args.panel, read_stream("view_requests"), output, interval
            )
    raise SetupError("Answering requests needs --panel.")


def _stream(landing: LandingZone, args: Namespace) -> None:
    _start_stream(landing, args).awaitTermination()


def _handle_query(landing: LandingZone, args: Namespace) -> None:
    result = get_all_queries()[args.name](landing.spark, landing.folder)
    (publish(result, args.output, key=[]) if args.output else result).show(
        truncate=False
    )


def build_parser() -> ArgumentParser:
    cluster_parser = ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    session_parser = ArgumentParser(add_help=False, parents=[cluster_parser])
    session_parser.add_argument(
        "--input", required=True, help="folder of the landed tables"
    )

    job_parser = ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the landed tables",
    )
    job_parser.add_argument("--output", required=True, help="where to publish")

    panel_parser = ArgumentParser(add_help=False, parents=[job_parser])
    panel_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_PANEL_CONFIG.start,
        help="first date to use",
    )
    panel_parser.add_argument(
        "--window",
        type=int,
        default=DEFAULT_PANEL_CONFIG.window,
        help="rows in the rolling correlation",
    )
    panel_parser.add_argument(
        "--min-periods",
        type=int,
        default=DEFAULT_PANEL_CONFIG.min_periods,
        help="complete rows it needs",
    )
    panel_parser.add_argument(
        "--fill",
        choices=["pad"],
        help="let percent changes carry the last value across gaps",
    )

    parser = ArgumentParser(
        prog="comove", description="Compare economic indicators with market prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, summary: str, parent: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        return subparser

    build_cmd = add_command(
        "build", _build, "build and publish the panel", panel_parser
    )
    refresh_cmd = add_command(
        "refresh",
        _handle_refresh,
        "republish the panel if a value changed",
        panel_parser,
    )
    refresh_cmd.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ignore later downloads"
    )
    for subparser in (build_cmd, refresh_cmd):
        pair_group = subparser.add_mutually_exclusive_group()
        pair_group.add_argument("--pair-id", type=int, help="only this listed pair")
        pair_group.add_argument(
            "--pair",
            nargs=2,
            metavar=("SERIES", "SYMBOL"),
            help="only this series and symbol",
        )

    add_command(
        "explore",
        _handle_explore,
        "build the panel and profile every stage",
        panel_parser,
    )
    add_command(
        "from-downloads",
        _handle_panel_from_downloads,
        "go from raw downloads to the published panel",
        panel_parser,
    )

    publish_cmd = add_command(
        "publish",
        _handle_publish,
        "offer the panels of several moments in turn",
        job_parser,
    )
    publish_cmd.add_argument(
        "--as-of",
        nargs="+",
        type=datetime.fromisoformat,
        default=[None],
        help="the moments",
    )
    publish_cmd.add_argument(
        "--keep",
        type=int,
        default=RETAINED_VERSIONS,
        help="versions that stay readable",
    )

    shrink_cmd = add_command(
        "shrink",
        _handle_retention,
        "copy the feeds without repeated and long superseded downloads",
        job_parser,
    )
    shrink_cmd.add_argument(
        "--keep",
        type=int,
        default=RETAINED_REFRESHES,
        help="refreshes that stay reproducible",
    )

    view_cmd = add_command(
        "view",
        _handle_view,
        "publish the cards, charts and table of a panel for one choice of ranges",
        cluster_parser,
    )
    view_cmd.add_argument(
        "--panel", required=True, help="the published panel, or a CSV file of one"
    )
    view_cmd.add_argument("--output", required=True, help="where to publish")
    range_kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST")}
    view_cmd.add_argument(
        "--range", **range_kwargs, help="months of all charts and the table, as yyyy-MM"
    )
    for chart in CHARTS:
        view_cmd.add_argument(
            f"--{chart}-range",
            **range_kwargs,
            help="months of this chart, unless --range is given",
        )
    view_cmd.set_defaults(input="", format="parquet")

    dashboard_cmd = add_command(
        "dashboard",
        _handle_dashboard,
        "answer the logged dashboard requests",
        job_parser,
    )
    dashboard_cmd.add_argument("--panel", required=True, help="the published panel")

    for name, (run_job, summary) in _SIMPLE_JOBS.items():
        add_command(
            name,
            lambda landing, args, run_job=run_job: run_job(landing, args.output),
            summary,
            job_parser,
        )

    stream_cmd = add_command(
        "stream", _stream, "keep a table current as files land", panel_parser
    )
    stream_cmd.add_argument("job", choices=_STREAM_JOBS)
    stream_cmd.add_argument(
        "--every", help="interval such as '5 minutes'; without it, stop once caught up"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="most files of a feed in one batch"
    )
    stream_cmd.add_argument(
        "--panel", help="the published panel, for the job 'requests'"
    )

    query_cmd = add_command(
        "query",
        _handle_query,
        "run a named query and show its first rows",
        session_parser,
    )
    query_cmd.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="name",
        help="see the command 'list'",
    )
    query_cmd.add_argument("--output", help="also publish the whole result here")
    query_cmd.set_defaults(format="parquet")

    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(
            LandingZone(get_session(args.master), args.input, args.format), args
        )
    except (SetupError, WriteConflict) as error:
        print(f"comove: {error}", file=sys.stderr)
        return 2
    return 0
