"""Fleet, hub and delivery files (multi-line JSON) and path documents (JSON
lines), read into the same shapes as the operational tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terraroute import schemas
from terraroute.session import ensure_package_on_workers


def _zero_byte_files(spark: SparkSession, path: str) -> list[str]:
    """Files under ``path`` (a file, folder or glob) with no bytes at all."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    statuses = fs.globStatus(p) or []
    empty = []
    for st in statuses:
        if st.isDirectory():
            it = fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next()
                name = f.getPath().getName()
                if f.getLen() == 0 and not name.startswith((".", "_")):
                    empty.append(f.getPath().toString())
        elif st.getLen() == 0:
            empty.append(st.getPath().toString())
    return empty


def require_content(spark: SparkSession, path: str) -> None:
    """Fail when a file under ``path`` has no bytes at all.

    Spark skips such files, which would turn a broken upload into missing rows.
    """
    empty = _zero_byte_files(spark, path)
    if empty:
        raise ValueError(f"empty file(s): {', '.join(empty[:5])}")


def _read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    require_content(spark, path)
    df = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return df.withColumn("manifest_id", F.col("_metadata.file_name"))


def read_fleet_files(spark: SparkSession, path: str) -> DataFrame:
    """Fleet files ({"drones": [...]}) as barn_manifests rows; the file name is
    the manifest id."""
    schema = T.StructType([T.StructField("drones", T.ArrayType(schemas.FLEET_DRONE))])
    return _read_json_files(spark, path, schema).select("manifest_id", "drones")


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivery files ({"deliveries": [...]}) as delivery_manifests rows.
    A zero-byte file is an error rather than an empty list."""
    schema = T.StructType([T.StructField("deliveries", T.ArrayType(schemas.DELIVERY))])
    return _read_json_files(spark, path, schema).select("manifest_id", "deliveries")


def read_hub_file(spark: SparkSession, path: str) -> DataFrame:
    """A hub file ({"name", "lat", "lon"}); fails when empty or incomplete."""
    df = _read_json_files(spark, path, schemas.PLACE).select("name", "lat", "lon")
    rows = df.limit(2).collect()
    if not rows or rows[0]["lat"] is None or rows[0]["lon"] is None:
        raise ValueError(f"hub file {path} has no usable hub")
    return df


#: What each kind of file holds, and the key of its list.
_FILES = {
    "hub": (schemas.PLACE, None),
    "fleet": (T.StructType([T.StructField("drones", T.ArrayType(schemas.FLEET_DRONE))]), "drones"),
    "deliveries": (T.StructType([T.StructField("deliveries", T.ArrayType(schemas.DELIVERY))]), "deliveries"),
}


def _complete(value: Column, kind: T.DataType) -> Column:
    """Whether a value lacks no field at any depth."""
    present = value.isNotNull()
    for field in kind.fields if isinstance(kind, T.StructType) else []:
        present = present & _complete(value[field.name], field.dataType)
    return present


def import_json_files(spark: SparkSession, folders: dict[str, str], store: str, name_column: str | None = None) -> DataFrame:
    """Load hub, fleet and delivery files into tables and report what each file held.

    ``folders`` gives a path per kind ('hub', 'fleet', 'deliveries'); each file
    is one JSON object. Files are called by their name, or by the partition
    column ``name_column`` when the folder has one. The tables ``store``/<kind>
    keep the file and, for lists, the position from 0.

    One row per file: ``status`` is 'unreadable' (not such an object), 'no_list'
    (its list's key is absent), 'no_coordinates' (a hub without lat or lon) or
    'ok', which an empty list is too; ``records`` counts what it lists, and
    ``complete`` those that lack no field. A file without any bytes is an error.
    """
    ensure_package_on_workers(spark)
    reports = []
    for kind, path in folders.items():
        require_content(spark, path)
        schema, key = _FILES[kind]
        columns = f"value string, `{name_column}` string" if name_column else "value string"
        texts = spark.read.schema(columns).text(path, wholetext=True)
        name = F.col(name_column) if name_column else F.col("_metadata.file_name")
        parsed = F.from_json("value", T.StructType([*schema.fields, T.StructField("_broken", T.StringType())]),
                             {"columnNameOfCorruptRecord": "_broken"})
        found = texts.select(name.alias("file"), parsed.alias("found"))
        broken = F.col("found._broken").isNotNull()
        if key:
            listed, whole = F.col("found")[key], partial(_complete, kind=schema[key].dataType.elementType)
            status = F.when(listed.isNull(), "no_list")
            records, complete = F.size(listed), F.size(F.filter(listed, lambda record: whole(record)))
            rows = found.where(~broken).select("file", F.posexplode(listed).alias("pos", "record")).select("file", "pos", "record.*")
        else:
            status = F.when(F.col("found.lat").isNull() | F.col("found.lon").isNull(), "no_coordinates")
            records, complete = F.lit(1), _complete(F.col("found"), schema).cast("int")
            rows = found.where(~broken).select("file", *[F.col("found")[f] for f in schema.names])
        rows.write.parquet(f"{store.rstrip('/')}/{kind}")
        count = lambda n: F.when(broken, 0).otherwise(F.greatest(n, F.lit(0))).cast("long")
        reports.append(found.select(F.lit(kind).alias("kind"), "file", F.when(broken, "unreadable").otherwise(F.coalesce(status, F.lit("ok"))).alias("status"),
                                    count(records).alias("records"), count(complete).alias("complete")))
    return reduce(DataFrame.unionByName, reports)


def deliveries_scan(manifests: DataFrame) -> DataFrame:
    """One row per listed delivery with its position from 0; null and empty
    lists give no rows, null members are kept."""
    e = manifests.select("manifest_id", F.posexplode("deliveries").alias("pos", "d"))
    return e.select("manifest_id", F.col("pos").cast("int").alias("pos"),
                    F.col("d.pickup").alias("pickup"), F.col("d.dropoff").alias("dropoff"))


def read_path_documents(spark: SparkSession, path: str) -> DataFrame:
    """Path documents in either form: the legacy single document per file
    ({"path", "transform"}, identified by its file name) or JSON lines that
    carry route, drone and leg ids."""
    schema = T.StructType([
        T.StructField("route_id", T.StringType()),
        T.StructField("drone_id", T.StringType()),
        T.StructField("leg", T.IntegerType()),
        T.StructField("doc_path", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("path", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("transform", T.ArrayType(T.DoubleType())),
    ])
    df = spark.read.schema(schema).json(path)
    return df.withColumn("doc_path", F.coalesce(F.col("doc_path"), F.col("_metadata.file_path")))
