"""Input datasets: one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema

SCHEMAS = {
    "ticks": schema.TICK_SCHEMA,
    "new_ticks": schema.TICK_SCHEMA,
    "api_responses": schema.RESPONSE_SCHEMA,
    "fetch_batches": schema.FETCH_BATCH_SCHEMA,
    "tracked_coins": schema.TRACKED_COIN_SCHEMA,
    "monitor_runs": schema.MONITOR_RUN_SCHEMA,
}


def get_table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_location(data_dir, name))
