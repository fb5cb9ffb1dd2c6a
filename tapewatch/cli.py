"""Market features and anomaly detection on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewatch import schemas
from tapewatch.catalog import discover_standard_jobs
from tapewatch.functions.times import MINUTE, PERIODS
from tapewatch.model.store import load_model
from tapewatch.model.training import ForestSettings
from tapewatch.operators.bars import filter_tickers, get_max_timestamp
from tapewatch.plans import (
    bars,
    dashboard,
    events,
    features,
    hourly,
    imports,
    publishing,
    records,
    serving,
    training,
)
from tapewatch.session import build_session
from tapewatch.sources.json_records import read_record_files
from tapewatch.sources.tables import stream_files
from tapewatch.sources.topic import Topic, open_topic
from tapewatch.sources.vendor import read_exports, read_vendor_csv
from tapewatch.streaming import alerts, quotes, scoring, windows
from tapewatch.streaming import bars as live_bars
from tapewatch.streaming.runner import RunConfig

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], StreamingQuery | None]

_HOURLY_STAGES = ("fetch", "features", "detect", "report")

_OPTIONS = {
    "data": {"required": True, "help": "folder with the standard tables"},
    "bars": {"required": True, "help": "Parquet table of fetched bars"},
    "trades": {"required": True, "help": "Parquet table of trade reports"},
    "requests": {"required": True, "help": "Parquet table of scoring requests"},
    "topic": {"required": True, "help": "kafka://host:port/topic, or a message folder"},
    "alert-topic": {
        "required": True,
        "help": "where to send alerts, given like --topic",
    },
    "kafka-option": {
        "action": "append",
        "nargs": 2,
        "metavar": ("KEY", "VALUE"),
        "help": "a further option of Spark's Kafka connector, such as kafka.security.protocol SSL",
    },
    "events": {"required": True, "help": "Parquet table of known events"},
    "model": {"required": True, "help": "model folder"},
    "output": {"required": True, "help": "folder to write to"},
    "save": {
        "help": "write the result to this new Parquet table instead of showing its first rows"
    },
    "tickers": {"nargs": "+", "help": "symbols (default: all)"},
    "sink": {"required": True, "help": "folder to write to"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the job keeps its position and state",
    },
    "every": {
        "default": "0 seconds",
        "help": "time between batches (default: %(default)s)",
    },
    "once": {"action": "store_true", "help": "work off what has arrived, then end"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tapewatch").setLevel(logging.INFO)
    if query := args.handler(SparkSession.getActiveSession() or build_session(), args):
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, options: str, summary: str | None = None
    ) -> argparse.ArgumentParser:
        summary = summary or handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    _add_batch_commands(add_command)
    _add_stream_commands(add_command)
    return parser


def _add_batch_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    run_parser = add_command("run", _run_job, "data save")
    run_parser.add_argument(
        "job",
        choices=sorted(discover_standard_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run_parser.add_argument(
        "--output", help="folder for the tables that the job itself writes"
    )

    train_parser = add_command("train", _train, "bars model tickers save")
    train_parser.add_argument(
        "--interval",
        choices=schemas.BAR_TABLES,
        default="1d",
        help="the bars' interval",
    )
    train_parser.add_argument(
        "--period", choices=PERIODS, default=training.TRAINING_PERIOD
    )
    train_parser.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    train_parser.add_argument(
        "--sample-size", type=int, default=ForestSettings.sample_size
    )
    train_parser.add_argument(
        "--contamination", type=float, default=ForestSettings.contamination
    )
    train_parser.add_argument("--seed", type=int, default=ForestSettings.seed)

    hourly_parser = add_command(
        "hourly", _run_hourly_detection, "bars model output tickers"
    )
    hourly_parser.add_argument(
        "--stages", nargs="+", choices=_HOURLY_STAGES, default=_HOURLY_STAGES
    )
    add_command("alert", _generate_alerts, "bars model output")
    reports_parser = add_command("file-reports", _generate_file_reports, "model output")
    reports_parser.add_argument(
        "--files",
        required=True,
        help="a JSON array of hourly records, or a folder of them",
    )
    add_command("review-events", _review_events, "bars events model output")

    analyze_parser = add_command("analyze", _analyze, "bars model output tickers")
    analyze_parser.add_argument(
        "--period",
        choices=dashboard.SELECTABLE_PERIODS,
        default=dashboard.DEFAULT_PERIOD,
    )

    history_parser = add_command("history", _query_history, "data tickers save")
    history_parser.add_argument("--interval", choices=schemas.BAR_TABLES, default="1d")
    history_parser.add_argument(
        "--period", choices=PERIODS, default=dashboard.DEFAULT_PERIOD
    )

    import_bars_parser = add_command("import-bars", _import_bars, "output")
    import_bars_parser.add_argument(
        "--csv", required=True, help="a vendor's CSV export, or a folder of them"
    )
    import_bars_parser.add_argument(
        "--ticker", help="the symbol, if the export does not name it"
    )

    import_exports_parser = add_command("import-exports", _import_exports, "output")
    source_group = import_exports_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--exports", help="Parquet table of stored exports")
    source_group.add_argument(
        "--csv",
        nargs=3,
        metavar=("PATH", "TICKER", "INTERVAL"),
        help="one symbol's CSV files",
    )

    add_command("merge-bars", _merge_bars, "bars output")
    add_command("refresh-features", _refresh_features, "bars output")
    add_command("answer", _write_scoring_responses, "requests model output")
    publish_parser = add_command(
        "publish", _publish_quotes, "bars topic kafka-option tickers"
    )
    publish_parser.add_argument(
        "--backfill",
        action="store_true",
        help="send every bar, stamped with its own time",
    )


def _add_stream_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    def add_stream(
        name: str, handler: Handler, options: str, summary: str | None = None
    ) -> argparse.ArgumentParser:
        return add_command(name, handler, f"{options} checkpoint every once", summary)

    def add_consumer(
        name: str,
        handler: Handler,
        start: str,
        options: str = "sink",
        summary: str | None = None,
    ) -> None:
        parser = add_stream(name, handler, f"topic kafka-option {options}", summary)
        parser.add_argument(
            "--start",
            choices=("earliest", "latest"),
            default=start,
            help="position on a first start",
        )

    sliding_stats = partial(windows.start_window_stats, slide=MINUTE)
    for name, job, start, summary in (
        (
            "replay",
            quotes.start_quote_log,
            "earliest",
            "Log one line per quote; --sink console prints them.",
        ),
        (
            "window-stats",
            windows.start_window_stats,
            "latest",
            "Keep 5-minute statistics; --sink console prints them.",
        ),
        (
            "sliding-stats",
            sliding_stats,
            "latest",
            "Keep 5-minute statistics that move on every minute.",
        ),
        (
            "window-updates",
            windows.start_window_updates,
            "latest",
            "Log every update of the 5-minute statistics.",
        ),
        (
            "closed-windows",
            windows.start_closed_windows,
            "earliest",
            "Append 5-minute statistics once they are final.",
        ),
        (
            "archive",
            quotes.start_quote_archive,
            "earliest",
            "Archive quotes by day, without resent copies.",
        ),
        (
            "latest-quotes",
            quotes.start_latest_quotes,
            "earliest",
            "Keep every symbol's current quote.",
        ),
    ):
        add_consumer(name, partial(_start_topic_stream, job), start, summary=summary)
    add_consumer("score-quotes", _score_quotes, "earliest", "model sink")
    add_consumer("quote-alerts", _publish_quote_alerts, "earliest", "model alert-topic")
    add_stream("score-bars", _score_bars, "bars model sink")
    add_stream("score-requests", _score_requests, "requests model sink")
    add_stream("trade-bars", _build_trade_bars, "trades sink")
    publish_live_parser = add_stream(
        "publish-live", _publish_live, "bars topic kafka-option tickers"
    )
    publish_live_parser.set_defaults(every=live_bars.PUBLISHING_INTERVAL)


def _run_job(spark: SparkSession, args: Args) -> None:
    """Run a named job on the standard tables."""
    job = discover_standard_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes no tables of its own; use --save to keep its result"
        )
    _write_or_show(
        job(spark, args.data, args.output) if args.output else job(spark, args.data),
        args,
    )


def _train(spark: SparkSession, args: Args) -> None:
    """Train the model and replace the one in the model folder."""
    settings = ForestSettings(
        args.trees, args.sample_size, args.contamination, args.seed
    )
    bars_df = _bars(spark, args)
    labelled_df, _ = training.train_and_save(
        bars_df, args.model, args.interval, args.period, settings, args.tickers
    )
    _write_or_show(labelled_df, args)


def _run_hourly_detection(spark: SparkSession, args: Args) -> None:
    """Run the hourly detection: all four stages in order, or the chosen ones."""
    job = hourly.HourlyRun(spark, args.output)
    stages = {
        "fetch": lambda: job.fetch(_bars(spark, args), args.tickers),
        "features": job.compute_features,
        "detect": lambda: job.detect(load_model(spark, args.model)),
        "report": job.report,
    }
    for name in _HOURLY_STAGES:
        if name in args.stages:
            stages[name]()


def _generate_alerts(spark: SparkSession, args: Args) -> None:
    """Merge an hourly run into the stored results, with one alert per newly flagged bar."""
    bars_df = _bars(spark, args)
    hourly.RunResultStore(spark, args.output).record_run(
        bars_df, load_model(spark, args.model), get_max_timestamp(bars_df)
    )


def _generate_file_reports(spark: SparkSession, args: Args) -> None:
    """Finish the hourly detection from hand-off files, with one report per file."""
    records.write_file_reports(
        read_record_files(spark, args.files), load_model(spark, args.model), args.output
    )


def _review_events(spark: SparkSession, args: Args) -> None:
    """Hold the model's flags against a calendar of known events, and show the outcome by kind of event."""
    events_df = spark.read.schema(schemas.TABLE_SCHEMAS["market_events"]).parquet(
        args.events
    )
    review = events.review_events(
        _bars(spark, args), load_model(spark, args.model), events_df
    )
    review.save(args.output)["by_kind"].show(truncate=False)


def _analyze(spark: SparkSession, args: Args) -> None:
    """Write the tables behind the dashboard and show the first headline figures."""
    analysis = dashboard.analyze(
        _bars(spark, args), load_model(spark, args.model), args.tickers, args.period
    )
    analysis.save(args.output)["snapshot"].show(truncate=False)


def _query_history(spark: SparkSession, args: Args) -> None:
    """Read symbols' closes and volumes over a lookback period."""
    _write_or_show(
        bars.bar_history(spark, args.data, args.tickers, args.interval, args.period),
        args,
    )


def _import_bars(spark: SparkSession, args: Args) -> None:
    """Append a CSV file with at least a time, closes and volumes to a table of fetched bars; any fault stops it."""
    read_vendor_csv(spark, args.csv, args.ticker).write.mode("append").parquet(
        args.output
    )


def _import_exports(spark: SparkSession, args: Args) -> None:
    """Merge a vendor's CSV exports into a bar table, and quarantine the files and lines that cannot be read."""
    reader = spark.read.schema(schemas.TABLE_SCHEMAS["vendor_exports"])
    imports.import_exports(
        read_exports(spark, *args.csv) if args.csv else reader.parquet(args.exports),
        args.output,
    )


def _merge_bars(spark: SparkSession, args: Args) -> None:
    """Merge new and corrected bars into a stored history."""
    bars.merge_bars(bars.bar_history_table(spark, args.output), _bars(spark, args))


def _refresh_features(spark: SparkSession, args: Args) -> None:
    """Bring a stored feature table up to date with new and corrected daily bars."""
    features.refresh_daily_features(_bars(spark, args), args.output)


def _write_scoring_responses(spark: SparkSession, args: Args) -> None:
    """Write one JSON response or error per scoring request."""
    requests_df = spark.read.schema(schemas.REQUEST_SCHEMA).parquet(args.requests)
    serving.write_responses(requests_df, load_model(spark, args.model), args.output)


def _publish_quotes(spark: SparkSession, args: Args) -> None:
    """Publish each symbol's newest minute bar as a quote."""
    if args.backfill:
        publishing.publish_history(
            filter_tickers(_bars(spark, args), args.tickers),
            _open_topic_from_args(args),
        )
    else:
        publishing.publish_latest_bars(
            _bars(spark, args), _open_topic_from_args(args), args.tickers
        )


def _start_topic_stream(
    job: Callable[..., StreamingQuery], spark: SparkSession, args: Args
) -> StreamingQuery:
    return job(
        spark,
        _open_topic_from_args(args),
        args.sink,
        _build_stream_config(args),
        args.start,
    )


def _score_quotes(spark: SparkSession, args: Args) -> StreamingQuery:
    """Score quotes as they arrive."""
    messages_df = _open_topic_from_args(args).subscribe(
        spark, args.checkpoint, args.start
    )
    return scoring.start_quote_scoring(
        messages_df,
        load_model(spark, args.model),
        args.sink,
        _build_stream_config(args),
    )


def _publish_quote_alerts(spark: SparkSession, args: Args) -> StreamingQuery:
    """Publish an alert whenever a symbol starts to look anomalous."""
    topics = (
        _open_topic_from_args(args),
        _open_topic_from_args(args, args.alert_topic),
    )
    detector = load_model(spark, args.model)
    return alerts.start_quote_alerts(
        spark, *topics, detector, _build_stream_config(args), args.start
    )


def _score_bars(spark: SparkSession, args: Args) -> StreamingQuery:
    """Score bars as they arrive."""
    bars_df = stream_files(spark, args.bars, schemas.BAR_SCHEMA)
    return scoring.start_bar_scoring(
        bars_df, load_model(spark, args.model), args.sink, _build_stream_config(args)
    )


def _score_requests(spark: SparkSession, args: Args) -> StreamingQuery:
    """Score requests as they arrive and log their predictions."""
    requests_df = stream_files(spark, args.requests, schemas.REQUEST_SCHEMA)
    return scoring.start_request_scoring(
        requests_df,
        load_model(spark, args.model),
        args.sink,
        _build_stream_config(args),
    )


def _build_trade_bars(spark: SparkSession, args: Args) -> StreamingQuery:
    """Build minute bars from trades as they arrive."""
    return live_bars.start_trade_bars(
        stream_files(spark, args.trades, schemas.TRADE_SCHEMA),
        args.sink,
        _build_stream_config(args),
    )


def _publish_live(spark: SparkSession, args: Args) -> StreamingQuery:
    """Keep publishing each symbol's newest bar as minute bars arrive."""
    bars_df = filter_tickers(
        stream_files(spark, args.bars, schemas.BAR_SCHEMA), args.tickers
    )
    config = _build_stream_config(args)
    return live_bars.start_publisher(
        bars_df, _open_topic_from_args(args), config.checkpoint, config.every
    )


def _bars(spark: SparkSession, args: Args) -> DataFrame:
    return spark.read.schema(schemas.BAR_SCHEMA).parquet(args.bars)


def _open_topic_from_args(args: Args, address: str | None = None) -> Topic:
    return open_topic(address or args.topic, dict(args.kafka_option or ()))


def _build_stream_config(args: Args) -> RunConfig:
    return RunConfig(args.checkpoint, None if args.once else args.every)


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)
