"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobpanel.execution import scratch_tables
from jobpanel.operators.word_lists import CATEGORY_KINDS
from jobpanel.plans import (
    administration,
    analyses,
    board_run,
    classifieds_run,
    daily_run,
    digests,
    exports,
    imports,
    language,
    purging,
    retirement,
    storage,
)
from jobpanel.queries.catalog import all_queries
from jobpanel.session import build_session
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.streaming import ingest, monitors
from jobpanel.streaming.streams import TriggerConfig


def run_query(
    spark: SparkSession, name: str, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query, and publish its result as Parquet and CSV if an output folder is given."""
    result = all_queries()[name](spark, store_dir)
    return (
        VersionedOutput(spark, f"{output_dir}/{name}").write_table(result, csv=True)
        if output_dir
        else result
    )


COMMANDS: dict[str, Callable] = {
    "setup": administration.set_up_store,
    "census": administration.store_census,
    "compact": administration.compact_store,
    "unused-files": storage.unused_files,
    "import-region-counts": imports.import_region_counts,
    "import-legacy": imports.import_legacy_jobs,
    "import-mapping": imports.import_mapping,
    "triage": administration.triage_captures,
    "daily-run": daily_run.run_day,
    "classifieds-run": classifieds_run.run_classifieds_day,
    "classifieds-digests": digests.refresh_digests,
    "board-run": board_run.run_board_day,
    "board-backfill": board_run.backfill_board,
    "board-catch-up": retirement.run_catch_up,
    "board-purge": purging.run_purge,
    "board-rollover": retirement.run_rollover,
    "board-reclaim": storage.retire_and_reclaim,
    "sector-summary": analyses.publish_sector_summary,
    "classified-history": analyses.publish_classified_history,
    "occupation-guide": analyses.publish_occupation_guide,
    "pay-premiums": analyses.publish_pay_premiums,
    "skill-bundles": analyses.publish_skill_bundles,
    "board-features": analyses.publish_board_features,
    "board-summary": analyses.publish_board_summary,
    "category-dummies": analyses.publish_category_dummies,
    "legacy-features": analyses.publish_legacy_features,
    "applicant-forecast": analyses.publish_applicant_forecast,
    "translate": language.translate_backlog,
    "extend-lexicon": language.extend_lexicon,
    "export-urls": exports.export_urls,
    "export-details": exports.export_advert_details,
    "stream-classifieds": ingest.ingest_classified_adverts,
    "stream-board": ingest.ingest_board_adverts,
    "stream-sector-demand": monitors.track_sector_demand,
    "stream-advert-state": monitors.track_advert_state,
    "stream-fetch-health": monitors.track_fetch_health,
    "query": run_query,
}

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings for each job parameter. Unlisted parameters are only available through the Python API.
_OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "store_dir": {"help": "the store, or a plain folder of <table>.parquet"},
    "source_dir": {"help": "a folder of <table>.parquet to load"},
    "captures_dir": {"help": "a folder of Parquet files with captured pages"},
    "output_dir": {"help": "where results are published"},
    "archives_dir": {
        "help": "also read the monthly archive exports in this output folder"
    },
    "archives": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "CSV files of archived observations, or folders of them",
    },
    "files": {"help": "a CSV file, a folder of them, or a pattern"},
    "kind": {"choices": CATEGORY_KINDS},
    "run_date": {**_DATE_ARGUMENT, "help": "the local date of the run"},
    "first_date": {**_DATE_ARGUMENT, "help": "the first run date"},
    "last_date": {**_DATE_ARGUMENT, "help": "the last run date"},
    "seen_on": {**_DATE_ARGUMENT, "help": "the day on which the adverts were observed"},
    "first_new_date": {
        **_DATE_ARGUMENT,
        "help": "adverts posted from this day on are predicted",
    },
    "subregions": {
        "nargs": "+",
        "metavar": "SLUG",
        "help": "redo only these subregions",
    },
    "waves": {"type": int, "help": "the number of parts that are finished one by one"},
    "max_folders": {
        "type": int,
        "help": "tables in more folders than this are rewritten",
    },
    "resume": {
        "action": "store_true",
        "help": "go on with the run that was begun last",
    },
    "rebuild": {"action": "store_true", "help": "start again from the whole tables"},
    "dry_run": {"action": "store_true", "help": "only report what would be done"},
    "only_if_better": {
        "action": "store_true",
        "help": "store nothing unless the model beats its baseline",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobpanel", description="Labour-market analytics over online job adverts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                is_required = parameter.default is parameter.empty
                kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **kwargs,
                    **_OPTIONS[parameter.name],
                )
            elif parameter.name == "pace":
                subparser.add_argument(
                    "--files-per-batch", type=int, help="the most files in one batch"
                )
                subparser.add_argument(
                    "--interval",
                    help="keep running, with a batch this often, like '10 minutes'",
                )
    return parser


@scratch_tables()
def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command, show the first rows of its result, and clean up scratch tables."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jobpanel").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(arguments))
    job = COMMANDS[options.pop("command")]
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    result = job(spark or build_session(), **options)
    if result is not None:
        result.show(50, truncate=60)
