"""Landing, cleaning and enriching trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tripgap.jobs import daily_trips, enrichment, landing
from tripgap.operators import trips
from tripgap.plans.inputs import Inputs, create_scratch_table
from tripgap.runtime import new_work_dir
from tripgap.sources.lookup_csv import write_lookup_csv
from tripgap.sources.tables import trip_paths
from tripgap.sources.trip_files import MonthRange


def land_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each month that has a download meeting the minimum size, and return a landing report.

    Trips are written unchanged, partitioned by source file month. A month is skipped if all its downloads are under
    10 MB, because such files are error pages or truncated. One row per month.
    """
    inputs = Inputs(spark, data_dir)
    return landing.land_months(
        create_scratch_table(spark, "landed_trips"),
        inputs.trip_layouts,
        inputs.table("trip_files"),
    )


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips cast to a common schema, regardless of each month's source schema.

    Every raw row appears once with its values unchanged, so downstream steps only need to handle one schema.
    """
    return Inputs(spark, data_dir).raw_trips.drop("file_month")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with valid timestamps, locations, passenger counts, distances and amounts.

    Thresholds come from ``CleaningRules``. Null and NaN values fail validation. Duplicates are not removed.
    """
    return Inputs(spark, data_dir).clean_trips.drop("file_month")


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips, add pickup and dropoff cells, write them partitioned by pickup date and read them back.

    One row per clean trip with both zones in the lookup: the original columns, both cells, and the pickup weekday and
    hour. All supply and demand analyses are built on these rows.
    """
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "trip_enrichment")
    write_lookup_csv(
        inputs.lookup.select("location_id", "h3_res8"), f"{work_dir}/lookup"
    )
    table = enrichment.enrich_trip_files(
        spark,
        trip_paths(data_dir),
        f"{work_dir}/lookup",
        f"{work_dir}/enriched_trips",
        inputs.rules.cleaning,
    )
    return table.read().drop(daily_trips.DAY_COLUMN)


def _quarter_range(month: str) -> MonthRange:
    start_month = (int(month[5:]) - 1) // 3 * 3 + 1
    return MonthRange(
        f"{month[:4]}-{start_month:02d}", f"{month[:4]}-{start_month + 2:02d}"
    )


def enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, backfill enrichment by quarter, newest first, then reprocess the latest quarter.

    Each run overwrites only the rows from its own file months. One row per file month, pickup date and pickup cell,
    with the trip count, passenger and fare totals, and the number of trips with an airport fee.
    """
    inputs = Inputs(spark, data_dir)
    landing_table = create_scratch_table(spark, "landed")
    enriched_table = create_scratch_table(spark, "backfill")
    lookup_path = new_work_dir(spark, "lookup")
    write_lookup_csv(inputs.lookup, lookup_path)
    landing.land_months(landing_table, inputs.trip_layouts, inputs.table("trip_files"))
    quarters = sorted(set(map(_quarter_range, landing_table.parts)), reverse=True)
    for quarter in quarters + quarters[:1] or [MonthRange()]:
        enrichment.enrich_months(
            enriched_table,
            landing_table.path,
            lookup_path,
            quarter,
            inputs.rules.cleaning,
        )
    group_keys = (
        "file_month",
        col(daily_trips.DAY_COLUMN).alias("pickup_date"),
        col(trips.PICKUP_CELL).alias("h3_cell"),
    )
    return (
        enriched_table.read()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("fare_amount").alias("fare_usd"),
            expr(
                "count_if(airport_fee > 0 AND NOT isnan(airport_fee)) AS airport_fee_trips"
            ),
        )
    )


def enriched_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the enriched trips one month at a time, then compact the resulting small files.

    One row per pickup date in the compacted table, with its trip count, distinct pickup cells, total fares, file
    counts before and after compaction, and final size.
    """
    inputs = Inputs(spark, data_dir)
    table = create_scratch_table(spark, "compaction")
    months = sorted(
        month for (month,) in inputs.raw_trips.select("file_month").distinct().collect()
    )
    for month in months or [None]:
        daily_trips.append(
            table, inputs.enriched_trips.filter(col("file_month") == month)
        )
    compaction_stats = daily_trips.compact(table)
    daily_totals = (
        table.read()
        .groupBy(daily_trips.DAY_COLUMN)
        .agg(
            count("*").alias("trip_count"),
            count_distinct(trips.PICKUP_CELL).alias("pickup_cells"),
            F.sum("fare_amount").alias("fare_usd"),
        )
    )
    return daily_totals.join(
        compaction_stats, daily_trips.DAY_COLUMN
    ).withColumnRenamed(daily_trips.DAY_COLUMN, "pickup_date")


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``staged_trips`` view, with the twelve enriched columns that the models use.

    One row per enriched trip. The view decouples the models from the source column names.
    """
    trips.stage_trips(Inputs(spark, data_dir).enriched_trips).createOrReplaceTempView(
        "staged_trips"
    )
    return spark.table("staged_trips")


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips dropped by enrichment and return their validated columns with all rejection reasons.

    ``reasons`` lists each failed cleaning rule, or is ``unmapped`` for a clean trip with no match in the lookup.
    Quarantined and enriched trips together account for all raw trips.
    """
    inputs = Inputs(spark, data_dir)
    table = create_scratch_table(spark, "trip_quarantine")
    quarantined_df = enrichment.quarantine_trips(
        table, inputs.raw_trips, inputs.lookup, inputs.rules.cleaning
    )
    validated_columns = [
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    ]
    return quarantined_df.select(
        "file_month",
        trips.PICKUP_TIME,
        trips.DROPOFF_TIME,
        *validated_columns,
        "reasons",
    )
