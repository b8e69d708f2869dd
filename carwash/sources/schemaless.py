"""Documents without a declared schema, whose fields may change type from one to the next.

Every document is landed as a VARIANT, which keeps each value with its own JSON type. No schema is inferred and
no column has to fit all documents, so nothing is lost or turned into text. Lines that aren't valid JSON are
kept as they are, in a column of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.sources import tables

# JSON names of the types that Spark reports; every other number is a 'number'.
JSON_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def land_json_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Land JSON lines as ``(document, malformed)``, replacing the table. Blank lines are no documents."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    document = F.try_parse_json("value")
    return tables.managed_table_sink(lines.select(document.alias("document"), F.when(document.isNull(), F.col("value")).alias("malformed")), table)


def field_types(documents: DataFrame, column: str = "document") -> DataFrame:
    """``(field, type, n_documents)``: in how many documents each field holds each type.

    Fields of an object are named ``object.field`` and counted as well, to any depth; elements of arrays are not
    opened. Each level is one pass that counts where the rows are.
    """
    spark = documents.sparkSession
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[kind]
    level = documents.select(F.lit("").alias("path"), F.col(column).alias("value")).where(F.col("value").isNotNull())
    found = None
    while True:
        fields = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("inner")))
        level = fields.where("key IS NOT NULL").select(F.concat("path", "key").alias("field"), F.col("inner").alias("value"))
        counts = level.groupBy("field", F.coalesce(named, F.lit("number")).alias("type")).agg(F.count(F.lit(1)).alias("n_documents"))
        found = counts if found is None else found.unionByName(counts)
        level = level.where(kind == "OBJECT").select(F.concat("field", F.lit(".")).alias("path"), "value")
        if level.isEmpty():
            return found
