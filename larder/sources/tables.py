"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips footer-based inference and makes a drifted
file fail loudly instead of silently changing a report's types. Parquet column
pruning and filter pushdown still apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "us_cities": _schema(("city_id", _L), ("city_name", _S), ("state_abbr", _S), ("geo_location", POINT)),
    "recipe_tags": _schema(("tag_id", _L), ("tag_property", _S)),
    "grocery_stores": _schema(("store_id", _L), ("store_name", _S), ("geo_location", POINT)),
    "customer_data": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("customer_city", _S), ("customer_state", _S), ("updated_at", _TS),
    ),
    "customer_survey": _schema(("customer_id", _L), ("tag_id", _L), ("is_active", T.BooleanType())),
    "supplier_info": _schema(("supplier_id", _L), ("supplier_name", _S), ("supplier_city", _S), ("supplier_state", _S)),
    "chef_profile": _schema(("chef_id", _S), ("chef_name", _S), ("chef_email", _S)),
    "recipe": _schema(
        ("recipe_id", _L), ("chef_id", _S), ("recipe_name", _S), ("minutes", _L), ("step_count", _L),
        ("ingredient_count", _L), ("ingredients", T.ArrayType(_S)), ("steps", T.ArrayType(_S)),
        ("tag_list", T.ArrayType(_S)), ("description", _S),
    ),
    "website_activity": _schema(("session_id", _S), ("event_timestamp", _TS), ("event_details", _S)),
    "customer_lost_orders": _schema(("order_id", _L), ("customer_id", _L), ("recipe_id", _L), ("ordered_at", _TS)),
    "grocery_customers": _schema(("customer_id", _L), ("address_geo_location", POINT)),
    "grocery_purchases": _schema(
        ("purchase_id", _L), ("customer_id", _L), ("store_id", _L), ("total_spend", _MONEY),
        ("specialty_spend", _MONEY), ("purchased_at", _TS),
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", T.IntegerType()), ("c_acctbal", T.DoubleType()),
        ("c_mktsegment", _S),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", T.DoubleType()),
        ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", T.IntegerType()),
        ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
    ),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", T.IntegerType()),
        ("p_retailprice", T.DoubleType()),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(path) and store.getFileStatus(path).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Read one input table as a stream of Parquet files, oldest file first.

    The table is ``<name>.parquet`` in ``root``: a folder of part files, to
    which more may come, or one file. ``pattern`` selects files right in
    ``root`` instead. A micro-batch takes all files that are there, or
    ``files_per_trigger`` at most.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not pattern and _is_folder(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(root)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash the rows over the cluster by ``keys`` when the scan yields fewer splits than cores.

    A Parquet row group is the smallest unit a scan can split, so a table
    stored as one large row group is read by one or two tasks. For per-row work
    as heavy as JSON parsing, one shuffle that spreads the rows costs less than
    leaving most cores idle. Hashing (unlike round-robin) needs no sort to stay
    deterministic on retry; ``keys`` should be close to unique per row. Inputs
    of many files already have enough splits and pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df
