"""CSV seeds: a header line, then one record per line; empty fields are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallyspark.functions.text import parse_flag


def load_seed(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True
) -> DataFrame:
    """Load a CSV seed with a header into a typed table.

    With a schema, every field must parse (``FAILFAST``): one malformed record
    fails the whole load. Boolean columns are read as text and parsed with the
    same rule as staging (true/t/yes/y/1, false/f/no/n/0, any case), so a flag
    such as ``yes`` loads and an unknown word fails. Without a schema the
    types are inferred, which costs an extra pass over the file.

    ``path`` is a file or a folder of files, each with its own header. Quoted
    fields may span lines by default (``multi_line``), which makes each file one
    task: deliver a large export as a folder of many files, or turn this off
    where no field holds a line break, and Spark splits large files too.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", multi_line)
    reader = reader.option("quote", '"').option("escape", '"').option("nullValue", "")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    as_text = StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, BooleanType) else f.dataType, True) for f in schema]
    )
    raw = reader.schema(as_text).csv(path)
    cols = []
    for f in schema:
        if isinstance(f.dataType, BooleanType):
            cols.append(parse_flag(raw[f.name], f.name).alias(f.name))
        else:
            cols.append(raw[f.name])
    return raw.select(*cols)
