"""Command-line interface. Each function in ``COMMANDS`` is a subcommand, and its parameters are the options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark import plans
from mealspark.constants import (
    DEFAULT_MODEL,
    DEFAULT_PLATE_CM,
    FRAME_SCALE,
    IMAGE_FOLDER,
    PAGE_SIZE,
)
from mealspark.functions.paths import has_photo_extension
from mealspark.jobs import compaction, corrections, ingest, maintenance, meals, photos
from mealspark.learning.network_training import TrainingPlan, train_network
from mealspark.operators import dashboard, gallery, payloads
from mealspark.operators.detections import of_model
from mealspark.operators.uploads import assign_photos
from mealspark.session import build_session
from mealspark.sources.inputs import input_path, read_input, read_inputs, stream_input
from mealspark.sources.meal_log import read_meal_log, write_meal_log
from mealspark.sources.photo_files import list_files
from mealspark.sources.results import ResultTable, read_results
from mealspark.sources.tables import save_table
from mealspark.streaming import alerts, matching, results, sessions, totals
from mealspark.vision.networks import PublishedNetwork
from mealspark.vision.segmenters import Model

_MAX_DISPLAY_ROWS = 200
_OPTION_HELP = {
    "tables": "folder with the input tables, each as <name>.parquet",
    "target": "folder of the table to write or read",
    "log": "folder of CSV meal log files",
    "photo_root": "folder to which the log's image paths are relative",
    "overlays": "folder of the table of photo statuses and overlays",
    "quarantine": "folder of the table of refused rows",
    "state": "folder in which the stream remembers its progress",
    "remember": "how long after its arrival a row is still known as a repeat, such as '30 days'; by default for good",
    "interval": "keep running and look for new files this often, e.g. '1 minute'",
    "networks": "folder of published networks; without it the model is the colour-key stand-in",
    "segmenter": "module:function that returns your own segmenter",
    "frame_scale": "how many of the camera's pixels one pixel of these photos spans; 1 for photos at full size",
    "patches_per_region": "how many pixels of each training region the network learns from",
    "load_id": "name of this load; a rerun with the same name replaces it instead of doubling it",
    "output": "store the rows as Parquet here instead of printing the first ones",
}


def _save_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        save_table(df, output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=48)


def _load_model_and_labels(
    spark: SparkSession,
    tables: str,
    name: str,
    networks: str | None,
    segmenter: str | None,
) -> tuple[Model | str, DataFrame]:
    if networks:
        network = PublishedNetwork(spark, networks, name)
        return network.model(), network.class_names()
    model = Model(name, pkgutil.resolve_name(segmenter)) if segmenter else name
    return model, read_input(spark, tables, "class_names")


def _read_item_inputs(
    spark: SparkSession, tables: str, log: str | None, target: str
) -> list[DataFrame]:
    quarantine = ResultTable(spark, target).quarantine
    meal_log = (
        read_meal_log(spark, log, quarantine)
        if log
        else read_input(spark, tables, "meal_log")
    )
    return [
        meal_log,
        *read_inputs(spark, tables, "detections", "class_names", "food_catalogue"),
    ]


def process_photos(
    spark,
    log,
    photo_root,
    tables,
    target,
    overlays,
    model=DEFAULT_MODEL,
    networks=None,
    segmenter=None,
    frame_scale=FRAME_SCALE,
    load_id=None,
):
    """Segment each logged photo, store its overlay and append its items to the result table."""
    model, class_names = _load_model_and_labels(
        spark, tables, model, networks, segmenter
    )
    catalogue = read_input(spark, tables, "food_catalogue")
    meals.process_photos(
        log,
        photo_root,
        class_names,
        catalogue,
        target,
        overlays,
        model,
        load_id,
        frame_scale,
    )


def process_log(spark, tables, target, log=None, model=DEFAULT_MODEL, load_id=None):
    """Compute items from a model's stored detections and append them to the result table."""
    meals.process_log(
        *_read_item_inputs(spark, tables, log, target), target, model, load_id
    )


def switch_model(spark, tables, target, model, log=None):
    """Rebuild the results with a model and make it the active model for reports."""
    meals.switch_model(*_read_item_inputs(spark, tables, log, target), target, model)


def merge_corrections(spark, tables, target, log=None, model=DEFAULT_MODEL):
    """Replace the stored items of corrected meals."""
    corrections.merge_corrections(
        *_read_item_inputs(spark, tables, log, target), target, model
    )


def clear(spark, target):
    """Truncate the result table, preserving its schema."""
    print(
        "Cleared."
        if ResultTable(spark, target).clear()
        else "There is no result table to clear."
    )


def compact(spark, target, file_megabytes=compaction.TARGET_FILE_BYTES // 2**20):
    """Compact the small files that batch and streaming jobs have written to the result table."""
    table = ResultTable(spark, target)
    for model in sorted(table.models()):
        files_before, files_after = compaction.compact(
            table.of_model(model), file_megabytes * 2**20
        )
        print(f"{model}: {files_before:,} files before, {files_after:,} after.")


def analyze(
    spark,
    photo_root,
    tables,
    overlays,
    folder=IMAGE_FOLDER,
    plate_cm=DEFAULT_PLATE_CM,
    model=DEFAULT_MODEL,
    networks=None,
    segmenter=None,
    frame_scale=FRAME_SCALE,
    output=None,
):
    """Detect foods and estimate nutrients for each photo in a folder, without a meal log or result table."""
    model, class_names = _load_model_and_labels(
        spark, tables, model, networks, segmenter
    )
    catalogue = read_input(spark, tables, "food_catalogue")
    foods = photos.analyze_folder(
        photo_root,
        class_names,
        catalogue,
        overlays,
        folder,
        model,
        plate_cm,
        frame_scale,
    )
    _save_or_show(foods, output)


def pack_photos(spark, photo_root, target, folder="data"):
    """Pack all files under a folder into a photos table, which is much cheaper to scan than small files."""
    photos.pack_photos(spark, photo_root, folder, target)


def segment(
    spark,
    tables,
    target,
    model=DEFAULT_MODEL,
    networks=None,
    segmenter=None,
    frame_scale=FRAME_SCALE,
):
    """Run a model on the photos table and store its detections."""
    model, class_names = _load_model_and_labels(
        spark, tables, model, networks, segmenter
    )
    photos.store_detections(
        read_input(spark, tables, "photos"), class_names, target, model, frame_scale
    )


def export_overlays(spark, overlays, photo_root, model=DEFAULT_MODEL):
    """Export a model's stored overlays to the file paths that the gallery expects."""
    print(
        f"Wrote {photos.export_overlays(of_model(spark.read.parquet(overlays), model), photo_root):,} overlays."
    )


def take_uploads(spark, tables, photo_root, log, quarantine):
    """Store valid uploads as files and append them to the meal log."""
    ingest.take_in_uploads(
        read_input(spark, tables, "uploads"), photo_root, log, quarantine
    )


def screen_log(spark, log, quarantine, output=None):
    """Parse raw log files strictly and quarantine invalid lines."""
    _save_or_show(ingest.validate_log_folder(spark, log, quarantine), output)


def trial_log(spark, tables, photo_root, log):
    """Append the logged meals to a trial log, assigning photos from the image folder round-robin."""
    files = list_files(spark, photo_root, IMAGE_FOLDER).filter(
        has_photo_extension(F.col("image_path"))
    )
    write_meal_log(assign_photos(read_input(spark, tables, "meal_log"), files), log)


def show_dashboard(spark, target):
    """Print the headline metrics and the foods with the most calories."""
    items = dashboard.with_display_columns(read_results(spark, target))
    _save_or_show(dashboard.build_headline_metrics(items).drop("figure"))
    _save_or_show(dashboard.calories_by_food(items).orderBy(F.desc("calories")))


def show_gallery(spark, target, shown=0, page_size=PAGE_SIZE):
    """Print the next page of processed meals with their items."""
    items = gallery.with_gallery_columns(
        dashboard.with_display_columns(read_results(spark, target))
    )
    page_items = gallery.gallery_items(
        gallery.gallery_page(items, shown, page_size), items
    )
    _save_or_show(page_items.orderBy("entry_no", "row_id").drop("row_id"))


def export_json(spark, tables, target, items_per_part=payloads.ITEMS_PER_PART):
    """Write each stored meal's items as JSON arrays of bounded length."""
    save_table(
        payloads.items_to_parts(
            read_input(spark, tables, "nutrition_history"), items_per_part
        ),
        target,
    )


def migrate(spark, tables, target):
    """Migrate the legacy nutrition history to a typed table organized by day."""
    maintenance.migrate_history(read_input(spark, tables, "nutrition_history"), target)


def undo_reruns(spark, tables, target):
    """Write the legacy nutrition history without the duplicates appended by reruns."""
    maintenance.deduplicate_reruns(
        read_input(spark, tables, "nutrition_history"), target
    )


def restate(spark, tables, target):
    """Write the legacy nutrition history with nutrients recomputed from the current catalogue."""
    maintenance.restate_history(
        *read_inputs(spark, tables, "nutrition_history", "food_catalogue"), target
    )


def update_catalogue(spark, tables, target, quarantine):
    """Merge the change feed into the food catalogue."""
    maintenance.update_catalogue(
        *read_inputs(spark, tables, "food_catalogue", "catalogue_changes"),
        target,
        quarantine,
    )


def train(
    spark,
    tables,
    networks,
    model,
    base=None,
    epochs=TrainingPlan.max_epochs,
    patience=TrainingPlan.patience,
    patches_per_region=TrainingPlan.patches_per_region,
    frame_scale=FRAME_SCALE,
):
    """Train a segmentation network, or fine-tune the given base network, and publish it."""
    training_inputs = read_inputs(spark, tables, "hand_labels", "photos")
    base_network = PublishedNetwork(spark, networks, base) if base else None
    plan = TrainingPlan(
        epochs, patience, patches_per_region=patches_per_region, frame_scale=frame_scale
    )
    _save_or_show(
        train_network(
            *training_inputs,
            PublishedNetwork(spark, networks, model),
            plan,
            base_network,
        )
    )


def publish_network(spark, tables, networks, model):
    """Copy a network from the networks table into a folder of published networks."""
    PublishedNetwork(spark, networks, model).publish_from(
        read_input(spark, tables, "networks")
    )


def follow_log(spark, log, tables, target, state, model=DEFAULT_MODEL, interval=None):
    """Append items from the log files added since the last run."""
    lookups = input_path(tables, "detections"), *read_inputs(
        spark, tables, "class_names", "food_catalogue"
    )
    results.start_meal_log_stream(
        log, *lookups, target, state, model, interval
    ).awaitTermination()


def follow_photos(
    spark,
    log,
    photo_root,
    tables,
    target,
    overlays,
    state,
    model=DEFAULT_MODEL,
    networks=None,
    segmenter=None,
    frame_scale=FRAME_SCALE,
    interval=None,
):
    """Segment the photos referenced by log files added since the last run, and append their items."""
    model, class_names = _load_model_and_labels(
        spark, tables, model, networks, segmenter
    )
    inputs = log, photo_root, class_names, read_input(spark, tables, "food_catalogue")
    results.start_meal_photo_stream(
        *inputs, target, overlays, state, model, interval, frame_scale
    ).awaitTermination()


def follow_uploads(
    spark,
    tables,
    target,
    outcomes,
    state,
    photo_root=None,
    model=DEFAULT_MODEL,
    networks=None,
    segmenter=None,
    frame_scale=FRAME_SCALE,
    interval=None,
    remember=None,
):
    """Validate and segment new uploads, and store their items and outcomes."""
    model, class_names = _load_model_and_labels(
        spark, tables, model, networks, segmenter
    )
    inputs = (
        stream_input(spark, tables, "uploads"),
        class_names,
        read_input(spark, tables, "food_catalogue"),
    )
    options = model, interval, frame_scale, photo_root, remember
    results.start_upload_stream(
        *inputs, target, outcomes, state, *options
    ).awaitTermination()


def follow_food_totals(spark, tables, target, state, interval=None, remember=None):
    """Incrementally update calorie totals by food from new JSON payloads."""
    item_payloads = stream_input(spark, tables, "item_payloads")
    totals.follow_food_totals(
        item_payloads, target, state, interval, remember
    ).awaitTermination()


def follow_hours(spark, tables, target, state, interval=None, remember=None):
    """Incrementally update the hourly meal logging metrics."""
    meal_log = stream_input(spark, tables, "meal_log")
    totals.follow_hourly_logging(
        meal_log, target, state, interval, remember
    ).awaitTermination()


def follow_sessions(
    spark,
    tables,
    target,
    state,
    gap_seconds=sessions.SESSION_GAP_SECONDS,
    interval=None,
):
    """Incrementally update each user's meal sessions."""
    meal_log = stream_input(spark, tables, "meal_log")
    sessions.follow_sessions(
        meal_log, target, state, gap_seconds, interval
    ).awaitTermination()


def follow_alerts(
    spark, tables, target, state, budget=alerts.DAILY_BUDGET, interval=None
):
    """Incrementally update the daily calorie alerts."""
    items = stream_input(spark, tables, "nutrition_history")
    alerts.follow_calorie_alerts(
        items, target, state, budget, interval
    ).awaitTermination()


def follow_matches(spark, tables, target, state, interval=None):
    """Match log rows with photo files as both arrive."""
    meal_log = stream_input(spark, tables, "meal_log")
    photo_stream = stream_input(spark, tables, "photos")
    matching.follow_photo_matches(
        meal_log, photo_stream, target, state, interval
    ).awaitTermination()


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`mealspark.plans` that take a ``data_dir``, keyed by name."""
    prefix = f"{plans.__name__}."
    modules = map(
        importlib.import_module,
        (info.name for info in pkgutil.iter_modules(plans.__path__, prefix)),
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def query(spark, name, tables, output=None):
    """Run a predefined query by name."""
    _save_or_show(get_named_queries()[name](spark, tables), output)


COMMANDS = (
    process_photos,
    process_log,
    switch_model,
    merge_corrections,
    clear,
    compact,
    analyze,
    pack_photos,
    segment,
    export_overlays,
    take_uploads,
    screen_log,
    trial_log,
    show_dashboard,
    show_gallery,
    export_json,
    migrate,
    undo_reruns,
    restate,
    update_catalogue,
    train,
    publish_network,
    follow_log,
    follow_photos,
    follow_uploads,
    follow_food_totals,
    follow_hours,
    follow_sessions,
    follow_alerts,
    follow_matches,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parameters without defaults become required options; types are inferred from defaults."""
    parser = argparse.ArgumentParser(
        prog="mealspark", description="Meal-photo nutrition analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                type=(
                    str
                    if required or parameter.default is None
                    else type(parameter.default)
                ),
                choices=sorted(get_named_queries()) if name == "name" else None,
                help=_OPTION_HELP.get(name),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mealspark").setLevel(logging.INFO)
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
