"""Missing catalog metadata filled from the deliveries, so that requests that could not load without it do.

Declarations that are complete stay as they are. A column without a usable type gets the one its feed's values suggest, a
delimited target without columns gets all those its feed suggests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.casts import LOADABLE_TYPES
from landfall.functions.text import norm
from landfall.operators import catalog as cat
from landfall.operators import requests as req
from landfall.operators.proposals import as_catalog_columns, propose_columns
from landfall.plans.curated import Warehouse
from landfall.plans.ledgers import Ledgers
from landfall.plans.load import load_requests
from landfall.session import materialize, new_run_dir
from landfall.sources.landing import Landing


def repaired_columns(specs: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """All rows of ``columns``, those of the targets in ``specs`` completed; ``repaired`` marks what was added or given a type.

    A feed with several targets is read with the settings of each in turn.
    """
    targets = specs.select("tableid").distinct()
    proposed = None
    for tableid in [row[0] for row in targets.orderBy("tableid").collect()]:
        own = specs.where(F.col("tableid") == tableid)
        one = as_catalog_columns(propose_columns(own, files, lines), own)
        proposed = one if proposed is None else proposed.unionByName(one)
    if proposed is None:
        return columns.withColumn("repaired", F.lit(False))
    proposed = materialize(proposed)
    suggested = proposed.select("tableid", "column_id", F.col("column_datatype").alias("new_type"), F.col("date_format").alias("new_format"))
    declared = columns.join(F.broadcast(targets.withColumn("wanted", F.lit(True))), "tableid", "left").join(
        suggested, ["tableid", "column_id"], "left")
    unusable = F.coalesce("wanted", F.lit(False)) & ~F.coalesce(norm("column_datatype").isin(*LOADABLE_TYPES), F.lit(False))
    completed = declared.withColumn("repaired", unusable).withColumns({
        "column_datatype": F.when(unusable, F.coalesce("new_type", F.lit("STRING"))).otherwise(F.col("column_datatype")),
        "date_format": F.when(unusable, F.coalesce("new_format", F.lit(""))).otherwise(F.col("date_format"))})
    added = proposed.join(columns.select("tableid").distinct(), "tableid", "left_anti").withColumn("repaired", F.lit(True))
    return completed.select(*columns.columns, "repaired").unionByName(added)


def repair_and_load(spark: SparkSession, wh: Warehouse, t: Landing, status: DataFrame, ledgers: Ledgers, clock: datetime) -> DataFrame:
    """Complete the catalog for every request that has targets but isn't ready, then load those requests.

    One row per request and target: ``refid``, ``tableid``, ``repaired_columns``, ``rows_loaded``, ``status``. The completed columns are
    kept below the warehouse in the shape of ``catalog_columns``. A request with a target that still has no columns fails.
    """
    waiting = cat.metadata_readiness(t.ingest_requests, t.catalog_tables, t.catalog_columns).where("not ready and target_count > 0")
    requests = materialize(t.ingest_requests.join(waiting.select(F.col("refid").alias("unique_id")), "unique_id", "left_semi"))
    specs = materialize(cat.resolve_load_specs(requests, t.catalog_tables, t.catalog_datasets))
    # A target's feed may have deliveries that other requests loaded or will load; they count as evidence too.
    feeds = cat.resolve_load_specs(t.ingest_requests, t.catalog_tables, t.catalog_datasets).join(specs.select("tableid").distinct(), "tableid", "left_semi")
    columns = materialize(repaired_columns(materialize(feeds), t.landed_files, t.landed_lines, t.catalog_columns))
    columns.drop("repaired").write.parquet(f"{new_run_dir(spark, 'repaired')}/catalog_columns")
    t = Landing(spark, t.root, t.text_root)
    t.catalog_columns = columns.drop("repaired")
    summary = load_requests(spark, wh, t, status, ledgers, clock, requests=requests).summary
    changed = columns.where("repaired").groupBy("tableid").agg(F.countDistinct("column_id").cast("int").alias("repaired_columns"))
    loaded = summary.where("tableid is not null").select("refid", "tableid", "rows_loaded", "status")
    return specs.select("refid", "tableid").join(changed, "tableid", "left").join(loaded, ["refid", "tableid"], "left").select(
        "refid", "tableid", F.coalesce("repaired_columns", F.lit(0)).alias("repaired_columns"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"), F.coalesce("status", F.lit(req.FAILED_METADATA)).alias("status"))
