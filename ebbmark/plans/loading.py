"""Load jobs for the data folder's landed responses, and their individual steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from ebbmark.jobs import ingest
from ebbmark.jobs.load import LoadFailed, LoadReport, Milestone, run_load
from ebbmark.operators import dimension, facts, marks, responses
from ebbmark.plans.workspace import read_facts, create_shallow_clone
from ebbmark.session import checkpointed, run_concurrently, staged
from ebbmark.sources.data_folder import DataFolder
from ebbmark.warehouse.warehouse import Warehouse

# Use a fixed as-of date for the checks so that results don't depend on the system clock.
LOAD_DAY = date(2025, 6, 30)

STARTING_TABLES = ("fact_observations", "dim_series", "load_runs")


def _load(
    data: DataFolder,
    warehouse: Warehouse | None = None,
    today: date = LOAD_DAY,
    **options,
) -> tuple[Warehouse, LoadReport]:
    warehouse = warehouse or create_shallow_clone(data, *STARTING_TABLES)
    return warehouse, run_load(
        warehouse, data.delivery, data.catalog, today=today, **options
    )


def _validation_outcomes(responses_df: DataFrame) -> DataFrame:
    """Validate the responses and checkpoint the result without the observations column."""
    return checkpointed(
        responses.validate_observations(responses_df).drop("observations")
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load, which reads each series from its high-water mark onward, and return the fact table."""
    warehouse, _ = _load(DataFolder(spark, data_dir))
    return read_facts(warehouse)


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, which ignores high-water marks to pick up historical revisions, and return the fact table."""
    warehouse, _ = _load(DataFolder(spark, data_dir), backfill=True)
    return read_facts(warehouse)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into a new warehouse and return a summary of each series."""
    data = DataFolder(spark, data_dir)
    warehouse, _ = _load(data, create_shallow_clone(data))
    summary_df = facts.summarise_series(warehouse.raw.read(), warehouse.facts.read())
    return dimension.with_series_attributes(
        summary_df, warehouse.dim.read(), "title", "category"
    )


def requested_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the requested series and return their fact rows."""
    data = DataFolder(spark, data_dir)
    warehouse, _ = _load(data, series=data.requested_series)
    return responses.filter_by_series(read_facts(warehouse), data.requested_series)


def dry_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a load would accept, reject and read for each run, without writing any data."""
    data = DataFolder(spark, data_dir)
    _, report = _load(
        data, create_shallow_clone(data, "fact_observations"), dry_run=True
    )
    return report.runs


def scheduled_refresh(
    spark: SparkSession, data_dir: str, today: date = LOAD_DAY
) -> DataFrame:
    """Run the weekly job and return each economy's failed check count, regime and regime change flag."""
    _, report = _load(DataFolder(spark, data_dir), today=today, restamp=True)
    failures_df = report.checks.groupBy("economy").agg(
        count_if(~col("passed")).cast("int").alias("failed_checks")
    )
    return failures_df.join(report.regimes, "economy").selectExpr(
        "economy",
        "failed_checks",
        "composite_score",
        "macro_regime",
        "previous_regime",
        "coalesce(macro_regime != previous_regime, false) AS regime_changed",
    )


def failed_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and query the quarantine table via SQL for failed catalogued series, with endpoint and reason."""
    data = DataFolder(spark, data_dir)
    warehouse, _ = _load(data)
    return responses.failure_report(
        warehouse.sql("SELECT * FROM quarantine"), data.catalog
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the raw append, rerun the load and return a summary of each series."""

    def fail_after_raw_append(milestone: Milestone) -> None:
        if milestone is Milestone.RAW_APPENDED:
            raise InterruptedError("stopped on purpose after the raw append")

    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data, *STARTING_TABLES)
    try:
        _load(data, warehouse, on_milestone=fail_after_raw_append)
    except LoadFailed as exc:
        if not isinstance(exc.__cause__, InterruptedError):
            raise
    recovered_warehouse, _ = _load(data, Warehouse(spark, warehouse.root))
    return facts.summarise_series(
        recovered_warehouse.raw.read(), recovered_warehouse.facts.read()
    ).drop("first_date")


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return its run log entries, one for each run in the responses."""
    _, report = _load(DataFolder(spark, data_dir))
    return report.runs.drop("macro_regime")


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each observations response and quarantine the rejected ones."""
    data = DataFolder(spark, data_dir)
    validated_df = _validation_outcomes(data.observation_responses)
    ingest.quarantine(create_shallow_clone(data), observations=validated_df)
    return validated_df.select(
        "response_id", "run_id", "series_id", "outcome", "observation_count"
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed observations from accepted responses, dropping missing-value markers and non-numeric values."""
    validated_df = responses.validate_observations(
        DataFolder(spark, data_dir).observation_responses
    )
    return responses.numeric_observations(
        responses.explode_observations(validated_df)
    ).drop("vintage_date", "run_id")


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified rows that an incremental load appends to the raw log, with their run and vintage."""
    data = DataFolder(spark, data_dir)
    validated_df = staged(
        marks.validate_for_load(
            data.observation_responses, data.catalog, data.facts
        ).where("is_wanted")
    )
    incremental_df = marks.get_incremental_observations(validated_df)
    append_result = ingest.append_raw(
        create_shallow_clone(data), validated_df, incremental_df
    )
    append_result.report()
    return append_result.appended.select(
        *responses.explode_observations(incremental_df).columns
    )


def metadata_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metadata response into one record. Rejected responses get a null record and are quarantined."""
    data = DataFolder(spark, data_dir)
    validated_df = staged(responses.validate_metadata(data.metadata_responses))
    ingest.quarantine(create_shallow_clone(data), metadata=validated_df)
    return validated_df.select(
        "response_id",
        col("series_id").alias("requested_id"),
        responses.is_accepted().alias("accepted"),
        "record.*",
    )


def dim_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched metadata of catalogued series into the series dimension and return the updated table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data, "dim_series")
    validated_df = staged(
        responses.validate_metadata(
            responses.filter_by_series(data.metadata_responses, data.catalog)
        )
    )
    run_concurrently(
        spark,
        lambda: ingest.merge_dimension(warehouse, validated_df, data.catalog),
        lambda: ingest.quarantine(warehouse, metadata=validated_df),
    )
    return warehouse.dim.read()


def metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to title, units and other attributes, for which the dimension merge keeps no history."""
    data = DataFolder(spark, data_dir)
    return dimension.attribute_changes(
        staged(responses.validate_metadata(data.metadata_responses)), data.dim
    )


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogued series with the start date for its next fetch."""
    data = DataFolder(spark, data_dir)
    return marks.fetch_plan(data.catalog, data.facts)


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued series to retry because their latest response was rejected."""
    data = DataFolder(spark, data_dir)
    return responses.failing_series(
        _validation_outcomes(
            responses.filter_by_series(data.observation_responses, data.catalog)
        )
    )


def pending_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a backfill would insert or update, flagging those dated before the high-water mark."""
    data = DataFolder(spark, data_dir)
    validated_df = staged(
        responses.validate_observations(
            responses.filter_by_series(data.observation_responses, data.catalog)
        )
    )
    return facts.pending_changes(
        data.facts,
        facts.build_fact_updates(responses.explode_observations(validated_df)),
    )
