"""Tables as comma-separated text, and such text as typed tables.

Files have their column names in the first line.  Text is quoted where it needs
to be, a quote in it is doubled, and line ends in it stay as they are.  A null
is nothing between two commas, an empty text is two quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "encoding": "UTF-8"}
BROKEN = "_broken_record"
# No text field holds this: it only tells the parser's nulls from empty text.
_NOTHING = "\x00"
# A file is read by one task, so large tables are written as many files.
RECORDS_PER_FILE = 250_000


def write_csv(table: DataFrame, path: str) -> None:
    """Write the table as text files below ``path``, in place of earlier ones.  Every value is written with all of its digits."""
    text = table.select(*[F.col(f.name).cast("string").alias(f.name) for f in table.schema])
    text.write.mode("overwrite").options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def _typed(name: str, kind: T.DataType) -> tuple[Column, Column]:
    """The field as its type, and whether it has a value that doesn't fit."""
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text, F.lit(False)
    value = text.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.DecimalType):  # a cast rounds digits that the type has no room for
        fits &= F.coalesce(text.try_cast(T.DecimalType(38, min(38 - kind.precision + kind.scale, 18))) == value, F.lit(False))
    return value, text.isNotNull() & ~fits


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the files below ``path``, with the columns of ``schema`` and ``_broken_record``.

    A record with too few or too many fields, or with a value that doesn't fit
    its column, has its text in ``_broken_record`` and nulls in the columns; for
    all others ``_broken_record`` is null.  Each file is read by one task, since
    text may hold line ends.
    """
    fields = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(BROKEN, T.StringType())])
    records = spark.read.schema(fields).options(**FORMAT, nullValue=_NOTHING, emptyValue="", multiLine="true", mode="PERMISSIVE",
                                                columnNameOfCorruptRecord=BROKEN, enforceSchema="true").csv(path)
    typed = {f.name: _typed(f.name, f.dataType) for f in schema}
    unfit = F.lit(False)
    for _, wrong in typed.values():
        unfit |= wrong
    as_text = F.to_csv(F.struct(*schema.names), {**{k: v for k, v in FORMAT.items() if k not in ("header", "lineSep", "encoding")}, "nullValue": ""})
    records = records.withColumn(BROKEN, F.coalesce(F.col(BROKEN), F.when(unfit, as_text)))
    return records.select(*[F.when(F.col(BROKEN).isNull(), value).alias(name) for name, (value, _) in typed.items()], BROKEN)
