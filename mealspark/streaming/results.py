"""Streams that append items to the result table. Each micro-batch is one named load, which is overwritten on replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.constants import DEFAULT_MODEL, FRAME_SCALE
from mealspark.distributed.joins import filter_by_keys
from mealspark.distributed.workspace import materialize
from mealspark.functions.numbers import exact_total
from mealspark.functions.paths import annotated_path
from mealspark.jobs.photos import export_overlays, overlay_table, segment_and_draw
from mealspark.operators.catalogue import validate_catalogue
from mealspark.operators.detections import (
    DETECTION_KEY,
    filter_confident,
    of_model,
    require_model,
)
from mealspark.operators.items import (
    to_result_rows,
    estimate_items,
    measure_outlines,
    estimate_outline_nutrition,
)
from mealspark.operators.uploads import assign_upload_ids, screen_uploads
from mealspark.schemas import DETECTIONS, DOUBLE, INT, LONG, MEAL_LOG, STRING, record
from mealspark.sources.inputs import stream_table
from mealspark.sources.loads import LOAD_COLUMN, LoadTable
from mealspark.sources.meal_log import (
    parse_log_files,
    quarantine_rejected,
    stream_files,
)
from mealspark.sources.photo_files import read_files
from mealspark.sources.results import ResultTable
from mealspark.streaming.ledger import BatchLog
from mealspark.streaming.runner import (
    deduplicate_stream,
    start_stream,
    parse_stream_id,
    with_heartbeat,
)
from mealspark.vision.segmentation import explode_detections, segment_photos
from mealspark.vision.segmenters import Model, resolve_model


def _load_valid_meals(files: DataFrame, quarantine: str, change_id: str) -> DataFrame:
    return quarantine_rejected(
        materialize(parse_log_files(files), "meal-log"), quarantine, change_id
    )


def start_meal_log_stream(
    log_folder: str,
    detections_path: str,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    state_folder: str,
    model_name: str = DEFAULT_MODEL,
    interval: str | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the result table at ``target`` from CSV log files and Parquet detection files.

    Either input may arrive first. Each outline is measured once, on arrival. Each micro-batch joins new meals with all
    outlines, and new outlines with previous meals, on ``image_path``. Redelivered detections are deduplicated.
    Malformed log records go to the ``quarantine`` table, which defaults to the result table's quarantine path.
    """
    spark = catalogue.sparkSession
    require_model(class_names, model_name)
    validate_catalogue(catalogue)
    results = ResultTable(spark, target)
    outline_stream = measure_outlines(
        filter_confident(
            of_model(stream_table(spark, detections_path, DETECTIONS), model_name)
        )
    )
    outline_state = BatchLog(
        spark, f"{state_folder}/outlines", outline_stream.schema, "image_path"
    )
    meal_state = BatchLog(spark, f"{state_folder}/meals", MEAL_LOG, "image_path")

    def process_batch(batch: DataFrame, change_id: str) -> None:
        is_outline = F.col("model_name").isNotNull()
        new_meals = _load_valid_meals(
            batch.filter(~is_outline), quarantine or results.quarantine, change_id
        )
        image_paths = new_meals.select("image_path").union(
            batch.filter(is_outline).select("image_path")
        )
        known_outlines = outline_state.earlier(image_paths, change_id)
        new_outlines = (
            batch.filter(is_outline)
            .select(*outline_stream.columns)
            .join(known_outlines, list(DETECTION_KEY), "left_anti")
        )
        new_meal_matches = new_meals.join(
            new_outlines.unionByName(known_outlines), "image_path"
        )
        late_matches = meal_state.earlier(new_outlines, change_id).join(
            new_outlines, "image_path"
        )
        items = estimate_outline_nutrition(
            new_meal_matches.unionByName(late_matches), class_names, catalogue
        )
        results.append(to_result_rows(items), model_name, change_id)
        meal_state.record(new_meals, change_id)
        outline_state.record(new_outlines, change_id)

    input_stream = stream_files(spark, log_folder).unionByName(
        outline_stream, allowMissingColumns=True
    )
    return start_stream(input_stream, state_folder, process_batch, interval)


def _any_photo_exists(meals: DataFrame, photo_root: str) -> bool:
    paths = meals.select("image_path").distinct()
    return not (
        meals.isEmpty()
        or read_files(paths, photo_root).select("modified_at").dropna().isEmpty()
    )


def start_meal_photo_stream(
    log_folder: str,
    photo_root: str,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    overlay_target: str,
    state_folder: str,
    model: Model | str = DEFAULT_MODEL,
    interval: str | None = None,
    frame_scale: float = FRAME_SCALE,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Run the full pipeline on each new CSV file in ``log_folder``, producing the same final table as the batch job.

    A photo is segmented when it is first logged, and later meals reuse its detections. Meals whose photo is missing
    stay pending and are retried on every start and after every ``interval``, even if no new log files arrive.
    """
    spark = catalogue.sparkSession
    model = resolve_model(model, class_names)
    validate_catalogue(catalogue)
    results = ResultTable(spark, target)
    pending_table = LoadTable(spark, f"{state_folder}/waiting", MEAL_LOG)
    detection_columns = "model_name", "image_path", "detections"

    def process_batch(batch: DataFrame, change_id: str) -> None:
        # Pending meals are written last, so a batch that has committed them is complete.
        if not pending_table.begin(change_id):
            return
        pending_meals = pending_table.read()
        if batch.isEmpty() and not _any_photo_exists(pending_meals, photo_root):
            return
        meals = _load_valid_meals(
            batch, quarantine or results.quarantine, change_id
        ).union(pending_meals)
        is_previous_batch = F.col(LOAD_COLUMN).startswith(
            parse_stream_id(change_id)
        ) & (F.col(LOAD_COLUMN) != change_id)
        previous_detections = (
            overlay_table(spark, overlay_target)
            .scan()
            .filter(is_previous_batch)
            .select(*detection_columns)
        )
        known_detections = materialize(
            filter_by_keys(previous_detections, meals, "image_path"), "known-photos"
        )
        new_paths = (
            meals.select("image_path")
            .dropna()
            .distinct()
            .join(known_detections, "image_path", "left_anti")
        )
        photos = read_files(materialize(new_paths, "new-photos"), photo_root).filter(
            F.col("content").isNotNull()
        )
        segmented = segment_and_draw(
            photos, model, overlay_target, frame_scale, change_id
        )
        export_overlays(segmented, photo_root)
        detections = known_detections.unionByName(segmented.select(*detection_columns))
        items = estimate_items(
            meals, explode_detections(detections), class_names, catalogue
        )
        results.append(to_result_rows(items), model.name, change_id)
        unmatched_meals = meals.dropna(subset="image_path").join(
            detections, "image_path", "left_anti"
        )
        pending_table.rewrite(
            change_id,
            ["current"],
            unmatched_meals.withColumn(LOAD_COLUMN, F.lit("current")),
        )

    return start_stream(
        with_heartbeat(stream_files(spark, log_folder)),
        state_folder,
        process_batch,
        interval,
    )


def outcome_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the table that records each upload's outcome: 'rejected', 'error', 'empty' or 'ok'."""
    return LoadTable(
        spark,
        path,
        record(upload_id=LONG, outcome=STRING, n_items=INT, calories=DOUBLE),
    )


def start_upload_stream(
    uploads: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    outcomes_target: str,
    state_folder: str,
    model: Model | str = DEFAULT_MODEL,
    interval: str | None = None,
    frame_scale: float = FRAME_SCALE,
    photo_root: str | None = None,
    dedup_retention: str | None = None,
) -> StreamingQuery:
    """Validate and segment a stream of uploads, writing their items and one outcome per ``upload_id``.

    Uploads are deduplicated before inference, which costs far more than the deduplication shuffle. The photos
    themselves are not saved; the intake job stores them at the paths the items reference. If ``photo_root`` is set,
    the overlays the items reference are written there. For ``dedup_retention``, see :func:`deduplicate_stream`.
    """
    spark = uploads.sparkSession
    model = resolve_model(model, class_names)
    validate_catalogue(catalogue)
    is_valid = F.col("reject_reason").isNull()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        if photo_root:
            export_overlays(
                batch.withColumn("annotated_path", annotated_path(F.col("image_path"))),
                photo_root,
            )
        detections = explode_detections(
            batch, "upload_id", "image_id", "user_id", "meal_time", "plate_diameter_cm"
        )
        items = estimate_outline_nutrition(
            measure_outlines(detections), class_names, catalogue
        )
        ResultTable(spark, target).append(to_result_rows(items), model.name, change_id)
        totals = items.groupBy("upload_id").agg(
            F.count("*").cast("int").alias("n_items"),
            exact_total(F.col("calories")).alias("calories"),
        )
        outcome = (
            F.when(is_valid, F.col("photo_status"))
            .otherwise("rejected")
            .alias("outcome")
        )
        outcomes = (
            batch.select("upload_id", outcome)
            .join(totals, "upload_id", "left")
            .fillna(0)
        )
        outcome_table(spark, outcomes_target).append(outcomes, change_id)

    validated_uploads = assign_upload_ids(
        screen_uploads(deduplicate_stream(uploads, ["upload_id"], dedup_retention))
    )
    photos = validated_uploads.withColumn("content", F.when(is_valid, F.col("content")))
    segmented = segment_photos(
        photos, model, draw=bool(photo_root), frame_scale=frame_scale
    )
    return start_stream(segmented, state_folder, process_batch, interval)
